"""Exact deduplication by partitioned hash tables.

Texts are equal when they are identical without ASCII white space. Each task
first merges the copies it reads itself, so a text that a third of all rows
share leaves every task only once. The distinct contents are then hashed
into buckets, and a task fills a hash table with its bucket, comparing whole
contents. Contents that a full table has no room for are written out and
partitioned again by another hash, until every bucket fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidemark.llm.common import documents, look_up, numbered, utf8, without, written

WHITE_SPACE = b" \t\n\v\f\r"
TABLE_BYTES = 96 << 20

GROUPS = pa.schema([("content", pa.binary()), ("digest", pa.binary()), ("rows", pa.int64()), ("chars", pa.int64()), ("id", pa.int64()), ("row", pa.int64())])
GROUPS_DDL = "content binary, digest binary, rows long, chars long, id long, row long"


def contents(texts: pa.Array) -> list[bytes]:
    """The texts without white space, as UTF-8; null counts as empty."""
    return [t.translate(None, WHITE_SPACE) for t in utf8(texts)]


@F.arrow_udf(BinaryType())
def content_digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(c).digest() for c in contents(texts)], pa.binary())


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (characters, id, row): one with an id, then more characters, then the smaller id, then the smaller row."""
    rank = lambda x: (x[1] is None, -x[0], x[1] or 0, x[2])
    return a if rank(a) <= rank(b) else b


def _merge(table: dict, content: bytes, rows: int, best: tuple) -> None:
    seen = table.get(content)
    table[content] = (rows, best) if seen is None else (seen[0] + rows, _better(seen[1], best))


def _groups(table: dict, settled: bool) -> Iterator[pa.RecordBatch]:
    """The table's groups: with their content, or settled with its digest."""
    items = list(table.items())
    for start in range(0, len(items), 2000):
        part = items[start : start + 2000]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([None if settled else c for c, _ in part], pa.binary()),
                pa.array([hashlib.sha256(c).digest() if settled else None for c, _ in part], pa.binary()),
                pa.array([rows for _, (rows, _) in part], pa.int64()),
                pa.array([best[0] for _, (_, best) in part], pa.int64()),
                pa.array([best[1] for _, (_, best) in part], pa.int64()),
                pa.array([best[2] for _, (_, best) in part], pa.int64()),
            ],
            schema=GROUPS,
        )


def _merge_own_copies(table_bytes: int):
    """Merge the copies within a task; a full table is passed on and begun anew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            chars = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
            for content, *best in zip(contents(batch.column("text")), chars, batch.column("id").to_pylist(), batch.column("row").to_pylist()):
                if content not in table:
                    held += len(content)
                _merge(table, content, 1, tuple(best))
                if held > table_bytes:
                    yield from _groups(table, settled=False)
                    table, held = {}, 0
        yield from _groups(table, settled=False)

    return run


def _fill_bucket(table_bytes: int):
    """Settle a bucket's groups; contents that find the table full pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            left_over = {}
            for row in batch.to_pylist():
                content, best = row["content"], (row["chars"], row["id"], row["row"])
                if content in table or not table or held + len(content) <= table_bytes:
                    held += 0 if content in table else len(content)
                    _merge(table, content, row["rows"], best)
                else:
                    _merge(left_over, content, row["rows"], best)
            yield from _groups(left_over, settled=False)
        yield from _groups(table, settled=True)

    return run


def content_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct content of ``docs`` (row, id, text): digest,
    rows, and the id and row of the one to keep."""
    pending = docs.select("row", "id", "text").mapInArrow(_merge_own_copies(table_bytes), GROUPS_DDL)
    settled, level = None, 0
    while True:
        buckets = pending.repartition(F.xxhash64("content", F.lit(level)))
        step = written(buckets.mapInArrow(_fill_bucket(table_bytes), GROUPS_DDL), "content-groups")
        done = step.where(F.col("digest").isNotNull()).select("digest", "rows", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"))
        settled = done if settled is None else settled.unionByName(done)
        pending = step.where(F.col("digest").isNull())
        if pending.isEmpty():
            return settled
        level += 1


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The fate of every row of ``docs`` (id, text): id, digest of its
    content, group_size, keep_id and kept.

    Of equal texts the one with the most characters stays, then the one with
    the smallest id. Null and blank texts equal the empty text. Rows that
    repeat both id and text share their fate. A row without an id stands for
    others only if none of them has one. No rows give no rows.
    """
    rows = docs.select("id", content_digest("text").alias("digest"))
    copies = content_groups(docs.withColumn("row", F.lit(0).cast("long")), table_bytes).where(F.col("rows") > 1)
    keep_id = F.coalesce("keep_id", "id")
    return look_up(rows, copies, "digest", "id").select(
        "id",
        "digest",
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        keep_id.alias("keep_id"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns. The
    same one stays as in ``exact_duplicates``; rows may lack or repeat ids."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc.doc_id").alias("id"), F.col("doc.text").alias("text"))
    copies = content_groups(texts).where(F.col("rows") > 1).select("digest", "keep_row")
    fates = look_up(texts.select("row", content_digest("text").alias("digest")), copies, "digest", "row")
    return without(rows, fates.where(F.col("row") != F.col("keep_row")), "duplicates")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    fates = exact_duplicates(documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text"))
    return fates.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
