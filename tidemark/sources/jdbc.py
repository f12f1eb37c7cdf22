"""Appending the log's new rows to a keyed relational table over JDBC.

A key already in the table is skipped, not an error, and the rest of the
batch is still written; any other failure fails the write, so the batch is
retried. The stored keys are read through a pushed-down projection of the
key columns, and only the new rows are sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_jdbc_if_absent(
    rows: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    properties: dict[str, str] | None = None,
    stamp: dict[str, F.Column] | None = None,
) -> int:
    """Append the rows whose key the database table does not hold yet;
    returns how many were sent. One writer at a time, as for the Parquet log."""
    spark = rows.sparkSession
    props = dict(properties or {})
    stored = spark.read.jdbc(url, table, properties=props).select(*keys)
    new = rows.join(stored, keys, "left_anti")
    for name, expr in (stamp or {}).items():
        new = new.withColumn(name, expr)
    new = new.persist()
    try:
        count = new.count()
        if count:
            new.write.jdbc(url, table, mode="append", properties=props)
        return count
    finally:
        new.unpersist()
