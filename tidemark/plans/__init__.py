"""Whole jobs over a folder of tables.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds the
tables as ``<name>.parquet`` (``raw_events``, ``event_messages``,
``api_pages``, ``history_rows``, ``window_aggregates``). Jobs that write
(loads, streams, exports) write below the session's checkpoint folder and
return what they wrote, read back.
"""

from pathlib import Path


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the job of that name returns, over views
    named after the tables; used to test the Spark jobs."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()
