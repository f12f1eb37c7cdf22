"""Shards of near-equal size that keep similar documents together.

The rows are points in a space of metadata (text length, lines, share of
non-ASCII bytes). A k-d tree cuts the space: every node is split at the
weighted median of its widest dimension until each leaf holds the target
number of bytes. The medians are found on the cluster: each pass sums bytes
over at most 65,536 bins a node, and only the bin that holds the median is
looked at more closely in the next pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents, written

# A position orders the rows of a dimension: LEVELS steps of its range, then
# GROUP_BITS bits of the group's hash, so equal groups share a position.
LEVELS = 1 << 15
GROUP_BITS = 47
POSITION_BITS = 62
BIN_BITS = 16
# A bin this small a part of a leaf is not cut any finer.
FINE = 0.002
# Runs in which the rows of a shard are numbered.
SLOT_RUNS = 256


def _positions(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """One 62-bit position a dimension; null values come first."""
    edges = rows.agg(*[f(F.col(d).cast("double")).alias(f"{d}_{n}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]).first()
    tail = F.shiftrightunsigned(F.xxhash64("group"), 64 - GROUP_BITS)
    at = []
    for d in dimensions:
        low, high = edges[f"{d}_low"], edges[f"{d}_high"]
        width = (high - low) if low is not None and high > low else 1.0
        level = F.floor((F.col(d).cast("double") - F.lit(low or 0.0)) / F.lit(width) * (LEVELS - 2)) + 1
        level = F.coalesce(level, F.lit(0)).cast("long")
        at.append(F.shiftleft(level, GROUP_BITS) + tail)
    return rows.select("id", "group", "size", F.array(*at).alias("at"))


def _of_node(values: list) -> Column:
    """The value of each row's node, from a list with one value a node."""
    return F.array(*map(F.lit, values))[F.col("node")]


def _cuts(rows: DataFrame, leaves: list[int], dimensions: int, leaf_bytes: float) -> list[tuple[int, int, float]]:
    """Where to cut each node: dimension, position, and the part of the rows
    at that very position that goes left. Nodes with one leaf aren't cut."""
    level = lambda i: F.shiftright(F.col("at")[i], GROUP_BITS)
    widths = [(F.max(level(i)) - F.min(level(i))).alias(f"w{i}") for i in range(dimensions)]
    spans = {s.node: s for s in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *widths).collect()}
    cuts, dims, starts = [(0, 0, 0.0)] * len(leaves), [0] * len(leaves), [0] * len(leaves)
    before, wanted = [0] * len(leaves), [0.0] * len(leaves)
    pending = {n for n, count in enumerate(leaves) if count > 1 and n in spans}
    for n in pending:
        dims[n] = max(range(dimensions), key=lambda i: spans[n][f"w{i}"])
        wanted[n] = spans[n].bytes * (leaves[n] // 2) / leaves[n]
    known = POSITION_BITS
    while pending:
        shift = max(0, known - BIN_BITS)
        position = F.col("at")[_of_node(dims)]
        crossing = (
            rows.where(_of_node([n in pending for n in range(len(leaves))]))
            .where(F.shiftright(position, known) == F.shiftright(_of_node(starts), known))
            .groupBy("node", F.shiftright(position, shift).alias("bin"))
            .agg(F.sum("size").alias("bytes"), F.min(position).alias("least"), F.max(position).alias("most"))
            .withColumn("end", _of_node(before) + F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")))
            .where(F.col("end") >= _of_node(wanted))
            .groupBy("node")
            .agg(F.min(F.struct("bin", "bytes", "least", "most", "end")).alias("c"))
            .select("node", "c.*")
        )
        for c in crossing.collect():
            begin = c.end - c.bytes
            if c.least == c.most and c.bytes > leaf_bytes:
                cuts[c.node] = (dims[c.node], c.least, (wanted[c.node] - begin) / c.bytes)
            elif c.least == c.most or c.bytes <= FINE * leaf_bytes:
                with_bin = wanted[c.node] - begin > c.end - wanted[c.node]
                cuts[c.node] = (dims[c.node], c.most + 1 if with_bin else c.least, 0.0)
            else:
                starts[c.node], before[c.node] = c.bin << shift, begin
                continue
            pending.discard(c.node)
        known = shift
    return cuts


def kd_shards(rows: DataFrame, dimensions: list[str], target_bytes: float) -> DataFrame:
    """Deal rows into shards of about ``target_bytes``.

    ``rows`` has ``id``, ``size`` (bytes), ``group`` and the numeric
    ``dimensions``. Returns id, size, group, shard (from 0) and slot (from 0
    in each shard, without gaps). The number of shards is the total size
    over the target, rounded up. Rows of one group stay together, unless the
    group alone is larger than a shard; then its rows are dealt out in the
    needed proportion. No rows give no shards; null metadata sorts first.
    """
    placed = written(_positions(rows, dimensions), "shard-points").withColumn("node", F.lit(0))
    total = placed.agg(F.sum("size")).first()[0] or 0
    leaves = [max(1, math.ceil(total / target_bytes - 1e-9))]
    target = total / leaves[0]
    while max(leaves) > 1:
        cuts = _cuts(placed, leaves, len(dimensions), target)
        position = F.col("at")[_of_node([c[0] for c in cuts])]
        cut, part = _of_node([c[1] for c in cuts]), _of_node([c[2] for c in cuts])
        chance = F.pmod(F.xxhash64("id", F.lit(len(leaves)), "node"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        left = (position < cut) | ((position == cut) & (chance < part))
        # a cut node is followed by its two halves, any other by itself
        halves = [[n // 2, n - n // 2] if n > 1 else [n] for n in leaves]
        first = [sum(map(len, halves[:i])) for i in range(len(halves))]
        right = _of_node([int(len(h) > 1) for h in halves])
        placed = written(placed.withColumn("node", _of_node(first) + F.when(left, 0).otherwise(right)), "shard-points")
        leaves = [n for half in halves for n in half]
    return _with_slots(placed.select("id", "size", "group", F.col("node").alias("shard")))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard. The rows are numbered within runs
    dealt by id, and each run starts where the one before it ends."""
    rows = written(rows.withColumn("run", F.pmod(F.xxhash64("id"), F.lit(SLOT_RUNS)).cast("int")), "shard-rows")
    runs = rows.groupBy("shard", "run").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")
    starts = runs.select("shard", "run", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "run"]).select("id", "size", "group", "shard", (F.col("start") + F.col("place")).alias("slot"))


def document_metadata(docs: DataFrame) -> DataFrame:
    """id, size, group and the text's shape. All of it comes from the text
    alone, so copies of a text are the same point."""
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.octet_length(text).cast("long")
    return docs.select(
        F.col("doc_id").alias("id"),
        (length + 1).alias("size"),
        F.struct(F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("hash")).alias("group"),
        F.log2(length + 1).alias("length"),
        F.log2(length - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).alias("lines"),
        ((length - F.char_length(text)) / (length + 1)).alias("non_ascii"),
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in ``shards`` shards of near-equal bytes, copies of a
    text together. A null text has no bytes; each row adds one byte."""
    points = document_metadata(documents(spark, data_dir))
    total = points.agg(F.sum("size")).first()[0] or 1
    placed = kd_shards(points, ["length", "lines", "non_ascii"], total / shards)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("group.crc").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
