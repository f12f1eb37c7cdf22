"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Similar fingerprints are found with a binary trie joined with itself: pairs
of nodes are walked down together, the bits in which they differ add up,
and a pair is dropped once it exceeds the budget. Spark deals the tries out:
two fingerprints within ``k`` bits agree on one of k + 1 blocks of their
bits, and on one of k + 1 parts of the rest, so each such choice of bits is
a key, and the fingerprints of one key form one trie. Only distinct
fingerprints take part; copies never meet as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tidemark.llm.common import documents, look_up, numbered, utf8, without, written

BITS = 64
SEED = 42
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number.

    A-Z count as a-z; words are parted by ASCII white space. A bit is set if
    it is set in more than half of the shingles' hashes. Fewer words than a
    shingle make one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in spans])
    octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8)[:, ::-1]  # lowest bits first
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(counts * 2 > len(octets), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """id and fingerprint of every row of ``docs`` (id, text)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in utf8(texts)], pa.int64())

    return docs.select("id", simhash("text").alias("fingerprint"))


def _key_masks(max_bits: int) -> list[int]:
    """The choices of bits on one of which two fingerprints must agree."""
    masks = []
    parts = max_bits + 1
    for block in np.array_split(np.arange(BITS), parts):
        rest = np.setdiff1d(np.arange(BITS), block)
        for part in np.array_split(rest, parts):
            masks.append(sum(1 << int(b) for b in (*block, *part)))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def trie_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``values`` (uint64) at most ``max_bits`` apart.

    Each ``starts[i]:ends[i]`` is one trie: distinct values in ascending
    order. A node is a range of values with the same leading bits.
    """
    found_a, found_b = [], []
    a0, a1 = starts.copy(), ends.copy()
    b0, b1 = starts.copy(), ends.copy()
    apart = np.zeros(len(starts), np.int64)
    for bit in range(BITS - 1, -1, -1):
        if not len(a0):
            break
        zeros = np.concatenate(([0], np.cumsum(((values >> np.uint64(bit)) & np.uint64(1)) == 0)))
        a_mid, b_mid = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]
        same = a0 == b0
        cross = ~same
        pairs = [
            (a0, a_mid, b0, b_mid, apart, slice(None)),
            (a_mid, a1, b_mid, b1, apart, slice(None)),
            (a0, a_mid, b_mid, b1, apart + 1, slice(None)),
            (a_mid, a1, b0, b_mid, apart + 1, cross),
        ]
        a0, a1, b0, b1, apart = (np.concatenate([p[i][p[5]] for p in pairs]) for i in range(5))
        same = a0 == b0
        alive = (a1 > a0) & (b1 > b0) & (apart <= max_bits) & (~same | (a1 - a0 > 1))
        single = alive & (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
        found_a.append(i[near])
        found_b.append(j[near])
        alive &= ~single
        a0, a1, b0, b1, apart = (x[alive] for x in (a0, a1, b0, b1, apart))
    return np.concatenate([*found_a, starts[:0]]), np.concatenate([*found_b, starts[:0]])


def _stars(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the least node that the pairs connect it to."""
    least = np.arange(size)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, least):
            return least
        least = new


def _links(max_bits: int):
    """Links within the tries of a task. The rows come sorted by choice, key
    and fingerprint; a trie that goes on in the next batch is carried over.
    A link joins a node to the least one it is connected with in its trie,
    which keeps the components and gives at most one link a row."""

    def join(choice, key, value, node) -> Iterator[pa.RecordBatch]:
        new = np.flatnonzero((choice[1:] != choice[:-1]) | (key[1:] != key[:-1])) + 1
        starts, ends = np.concatenate(([0], new)), np.concatenate((new, [len(key)]))
        several = ends - starts > 1
        a, b = trie_pairs(value, starts[several], ends[several], max_bits)
        if len(a):
            used = np.unique(np.concatenate((a, b)))
            order = used[np.argsort(node[used])]
            rank = np.zeros(len(node), np.int64)
            rank[order] = np.arange(len(order))
            least = _stars(rank[a], rank[b], len(order))
            linked = least != np.arange(len(order))
            ids = node[order]
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[least[linked]])], ["node", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            new[2] = new[2].view(np.uint64)
            rows = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            choice, key = rows[0], rows[1]
            if not len(key):
                continue
            last = int(np.flatnonzero((choice != choice[-1]) | (key != key[-1]))[-1]) + 1 if (choice[0], key[0]) != (choice[-1], key[-1]) else 0
            if last:
                yield from join(*[x[:last] for x in rows])
            held = [x[last:] for x in rows]
        if held is not None:
            yield from join(*held)

    return run


def near_links(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links between the nodes of ``groups`` (fingerprint, node; one row a
    fingerprint) that connect all fingerprints within ``max_bits``."""
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_key_masks(max_bits))])
    dealt = groups.select(F.explode(keys).alias("k"), "fingerprint", "node").select("k.choice", "k.key", "fingerprint", "node")
    # tries need unsigned order: non-negative numbers first
    tries = dealt.repartition("choice", "key").sortWithinPartitions("choice", "key", F.col("fingerprint") < 0, "fingerprint")
    return tries.mapInArrow(_links(max_bits), "node long, to long").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (the least node connected to it) of every node
    that ``links`` (node, to; node > to) connects to a smaller one.

    Large stars and small stars alternate: each node passes its least
    neighbour on to the larger ones, then to the smaller ones, until all
    nodes of a component point at its least node.
    """
    links, before = written(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, to))")).first()
        if state == before or not state[0]:
            return links.select("node", F.col("to").alias("component"))
        before = state
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select(F.col("node").alias("to"), F.least("node", "low").alias("low"))
        large = links.join(least, "to").select("node", F.col("low").alias("to"))
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("l"))
        links = written(small.select("l.*").where("node > to").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """id, fingerprint (16 hex digits) and component_id of every row of
    ``docs`` (id, text): the least id reachable over fingerprints at most
    ``max_bits`` apart, itself included.

    Null, empty and blank texts have fingerprint 0 and link like any other.
    No rows give no rows; rows that repeat an id repeat in the result.
    """
    rows = written(fingerprints(docs, shingle), "fingerprints")
    groups = rows.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("rows"))
    groups = written(groups, "fingerprint-groups")
    joined = components(near_links(groups.where(F.col("node").isNotNull()), max_bits))
    lookups = (
        groups.join(joined, "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component"), "rows", "node")
        .where((F.col("rows") > 1) | (F.col("component") != F.col("node")))
        .select("fingerprint", "component")
    )
    return look_up(rows, lookups, "fingerprint", "id").select(
        "id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group, all columns: the one with the
    least id. Rows may lack or repeat ids."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("id"), "doc.text"), shingle, max_bits).select(F.col("id").alias("row"), "component_id")
    groups = written(groups.join(rows.select("row", "doc.doc_id"), "row"), "near-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("keep_row")
    several = groups.groupBy("component_id").agg(first, F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    fates = look_up(groups, several.select("component_id", "keep_row"), "component_id", "row")
    return without(rows, fates.where(F.col("row") != F.col("keep_row")), "near-duplicates")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and group: three-word shingles,
    at most two bits apart."""
    groups = near_duplicates(documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text"), 3, 2)
    return groups.withColumnRenamed("id", "doc_id")
