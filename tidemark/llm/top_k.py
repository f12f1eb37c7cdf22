"""Exact nearest vectors by inner product, over a bit-sliced index.

A block of vectors is kept as bitmaps: for each attribute one for each of its
leading bits, with a bit a vector. A query adds up the slices of all
attributes with bitmap arithmetic, which gives every vector of the block a
rough score, itself in slices. Going from the most significant slice downward
finds the best rough scores. How far a rough score can be off is known, so
only vectors near the boundary are scored exactly, and no other can be among
the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import written
from tidemark.sources.tables import read_table

# Bits kept of each attribute and of each weight of a query.
SLICES = 6
WEIGHT_BITS = 5
BLOCK = 1 << 16
QUERY_BYTES = 8 << 20


def vectors_of(lists: pa.Array, length: int) -> np.ndarray:
    """Integer lists as rows of one matrix; short ones end in zeros."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    if length and (lengths == length).all():
        return flat.reshape(-1, length)
    rows = np.zeros((len(lengths), max(length, int(lengths.max(initial=0)))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = flat
    return rows[:, :length]


def added(levels: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of many bitmaps: ``levels[i]`` are stacks of those that count
    2^i. Three bitmaps of a level become one of it and a carry to the next."""
    total = []
    while levels:
        stack = np.concatenate(levels[0])
        levels = levels[1:]
        while len(stack) > 1:
            third = len(stack) // 3
            if third:
                a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                half = a ^ b
                carry = (a & b) | (half & c)
                stack = np.concatenate((half ^ c, stack[3 * third :]))
            else:
                carry, stack = stack[:1] & stack[1:], stack[:1] ^ stack[1:]
            levels = levels or [[]]
            levels[0].append(carry)
        total.append(stack[0])
    return total


class BitSlicedBlock:
    """The index of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray):
        self.ids, self.rows, self.vectors = ids, rows, vectors
        self.low = vectors.min(axis=0)
        offset = vectors - self.low
        self.shift = max(0, int(offset.max(initial=0)).bit_length() - SLICES)
        leading = offset >> self.shift
        rest = offset - (leading << self.shift)
        self.mean, self.rest_mean = leading.mean(axis=0), rest.mean(axis=0)
        self.spread = np.sqrt(((leading - self.mean) ** 2).sum(axis=1).max())
        self.rest_spread = np.sqrt(((rest - self.rest_mean) ** 2).sum(axis=1).max())
        padded = np.zeros((vectors.shape[1], -(-len(ids) // 64) * 64), np.uint8)
        padded[:, : len(ids)] = leading.T
        plain = np.stack([np.packbits(padded >> i & 1, axis=1, bitorder="little").view(np.uint64) for i in range(SLICES)])
        self.slices = np.stack((plain, ~plain))  # of each number, and of what it lacks to the greatest one
        self.all = np.packbits(np.arange(padded.shape[1]) < len(ids), bitorder="little").view(np.uint64)

    def best(self, query: np.ndarray, k: int, least: float) -> np.ndarray:
        """Which vectors may be among the ``k`` best for a query and score
        ``least`` or more. None that does is left out."""
        size = np.abs(query)
        shift = max(0, int(size.max(initial=0)).bit_length() - WEIGHT_BITS)
        weight = (size + (1 << shift >> 1)) >> shift
        sign = (query < 0).astype(np.int64)
        levels: list[list[np.ndarray]] = [[] for _ in range(SLICES + WEIGHT_BITS + 1)]
        for i in range(WEIGHT_BITS + 1):
            used = np.flatnonzero(weight >> i & 1)
            if len(used):
                for j, part in enumerate(self.slices[sign[used], :, used].swapaxes(0, 1)):
                    levels[i + j].append(part)
        first = next((i for i, level in enumerate(levels) if level), None)
        if first is None:  # a query of zeros scores every vector alike
            return np.arange(len(self.ids))
        last = max(i for i, level in enumerate(levels) if level)
        empty = np.zeros((1, len(self.all)), np.uint64)
        total = added([level or [empty] for level in levels[first : last + 1]])
        # A vector's score is ``base + unit * sum``, give or take ``error``.
        unit = 2.0 ** (self.shift + shift + first)
        off = query - np.where(sign, -weight, weight) * 2.0**shift
        lack = (sign * weight).sum() * ((1 << SLICES) - 1) / 2.0**first
        base = query @ self.low + 2.0**self.shift * (off @ self.mean) + query @ self.rest_mean - unit * lack
        error = 2.0**self.shift * np.linalg.norm(off) * self.spread + np.linalg.norm(query) * self.rest_spread
        error = error * (1 + 1e-9) + 1e-9 * abs(base) + 1
        bound = max(self.largest(total, k) - 2 * error / unit, (least - base - error) / unit)
        chosen = self.at_least(total, int(np.floor(bound)))
        return np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little"))

    def largest(self, total: list[np.ndarray], k: int) -> int:
        """The ``k``-th largest sum: 0 if there are fewer."""
        among, value = self.all, 0
        for part in reversed(total):
            ones = among & part
            count = int(np.bitwise_count(ones).sum())
            value *= 2
            if count >= k:
                among, value = ones, value + 1
            else:
                among, k = among & ~part, k - count
        return value

    def at_least(self, total: list[np.ndarray], bound: int) -> np.ndarray:
        """The bitmap of the vectors whose sum is ``bound`` or more."""
        if bound <= 0:
            return self.all
        if bound >> len(total):
            return np.zeros_like(self.all)
        above, equal = np.zeros_like(self.all), self.all
        for i in range(len(total) - 1, -1, -1):
            if bound >> i & 1:
                equal = equal & total[i]
            else:
                above, equal = above | (equal & total[i]), equal & ~total[i]
        return above | equal


class Search:
    """The best vectors found so far for each of some queries."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, k: int):
        self.rows, self.vectors, self.k = rows, vectors, k
        nothing = np.zeros(0, np.int64)
        self.found = [(nothing, nothing)] * len(rows)

    def add(self, block: BitSlicedBlock) -> None:
        for i, (row, query) in enumerate(zip(self.rows, self.vectors)):
            ids, scores = self.found[i]
            least = scores[-1] if len(scores) == self.k else -np.inf
            places = block.best(query, self.k + 1, least)  # the query itself may be one of them
            places = places[block.rows[places] != row]
            ids = np.concatenate((ids, block.ids[places]))
            scores = np.concatenate((scores, block.vectors[places] @ query))
            best = np.lexsort((ids, -scores))[: self.k]
            self.found[i] = ids[best], scores[best]

    def result(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self.rows), 10_000):
            found = self.found[start : start + 10_000]
            query = np.repeat(self.rows[start : start + 10_000], [len(ids) for ids, _ in found])
            ids, scores = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "id", "score"])


def _search(rows: np.ndarray, vectors: np.ndarray, k: int):
    """Searches the vectors of a task, a block at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, held, count = Search(rows, vectors, k), [], 0

        def index() -> BitSlicedBlock:
            return BitSlicedBlock(*(np.concatenate(column) for column in zip(*held)))

        for batch in batches:
            if batch.num_rows:
                numbers = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "row")]
                held.append((*numbers, vectors_of(batch.column("vector"), vectors.shape[1])))
                count += batch.num_rows
            if count >= BLOCK:
                search.add(index())
                held, count = [], 0
        if held:
            search.add(index())
        yield from search.result()

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each row of
    ``vectors`` (id, vector of whole numbers) for which ``is_query`` holds.

    Returns query_id, rank (from 1), id and score; of equal scores the
    smaller id comes first. Every other row is a candidate, also one with the
    same id or vector; fewer rows give fewer results. Rows without an id or a
    vector take no part; short vectors count as ending in zeros. Scores must
    fit 64 bits. Queries are taken in blocks of about ``QUERY_BYTES``, each of
    which is sent to every task; the vectors are read once for each block.
    """
    rows = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    rows = written(rows.select(F.monotonically_increasing_id().alias("row"), "id", "vector", is_query.alias("asks")), "vectors")
    queries = rows.where("asks").select("row", F.col("id").alias("query_id"), "vector")
    size = queries.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("length")).first()
    length = size["length"] or 0
    blocks = size["rows"] * length * 8 // QUERY_BYTES + 1
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow()
        numbers = part.column("row").to_numpy()
        search = _search(numbers, vectors_of(part.column("vector").combine_chunks(), length), k)
        best = rows.select("id", "row", "vector").mapInArrow(search, "query long, id long, score long")
        found = best if found is None else found.unionByName(best)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(queries.select(F.col("row").alias("query"), "query_id"), "query").select("query_id", "rank", "id", "score")


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null
    or has a null, infinite or undefined component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 1024).alias("vector"))
    return top_k(vectors, F.col("id") % 100 == 0, 10).withColumnRenamed("id", "vec_id")
