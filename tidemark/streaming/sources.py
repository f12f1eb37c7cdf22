"""Streaming sources: the message topic and the folder of landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import API_PAGES, MESSAGES


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream of (message_id, received_at, value).

    ``fmt="kafka"`` subscribes with the given options (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``); received_at is the broker time and
    message_id combines the partition (high bits) with the offset, unique
    across partitions. Offsets order arrivals within a partition only, so
    "earliest copy" follows arrival strictly on a one-partition topic.
    Otherwise ``path`` is a folder of landed messages in that file format.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**{"startingOffsets": "earliest", **(options or {})}).load()
        return raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("message_id"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(MESSAGES).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(as_stream_path(path)).select("message_id", "received_at", "value")


def as_stream_path(path: str) -> str:
    """A path the file stream source accepts whether ``path`` is one file or
    a folder of files: the last character becomes a one-letter glob class,
    which matches the same single entry."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_pages(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed API pages as a stream, each file read once."""
    reader = spark.readStream.schema(API_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_path(path))


def read_page_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """API responses landed as raw JSON files, one array of events per file:
    one row per event with the fields messages need, the file it came from
    and the file's modification time as the fetch time."""
    from tidemark.schemas import PAGE_EVENT

    reader = spark.readStream if streaming else spark.read
    df = reader.schema(PAGE_EVENT).option("multiLine", "true").json(path)
    return df.select(
        F.col("_metadata.file_path").alias("page"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
        F.col("created_at").alias("event_created_at"),
    )
