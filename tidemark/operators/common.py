"""Small row-set operators shared by the jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_valid(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every required column present, and the others; a row that
    misses a field is set aside instead of failing its batch."""
    present = F.lit(True)
    for name in required:
        present = present & F.col(name).isNotNull()
    return df.where(present), df.where(~present)


def stamp(df: DataFrame, column: str, at: datetime | None = None) -> DataFrame:
    """Fill a load-time column: the query's current time, or ``at`` when a
    fixed time is wanted (repeatable outputs)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def dedup(df: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """One row per key. With ``order_by`` the survivor is the row that sorts
    first, so reruns keep the same row; without it, any one row."""
    if not order_by:
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys and c not in order_by]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order_by, *others)).alias("row"))
    return first.select(*keys, *[F.col(f"row.{c}").alias(c) for c in order_by + others]).select(*df.columns)


def chronological(df: DataFrame, column: str) -> DataFrame:
    """Rows in ascending order of a month or window start."""
    return df.orderBy(F.col(column).asc())
