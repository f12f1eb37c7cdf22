"""Landed API pages to a duplicate-free topic of flat event messages.

Consecutive polls repeat most events. Each micro-batch of pages is
flattened, reduced to each id's earliest appearance, and published only
for ids never published before, with no regard to event time and however
late a repeat comes. The published table is both the topic folder and the
dedup state: it survives restarts, and a page landed again publishes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.functions.events import encode_message
from tidemark.operators.pages import first_appearances, flatten_page_events
from tidemark.sources.tables import KeyedTable, spread_for_cpu

# One published message per event id, with where it first appeared.
PUBLISHED = StructType(
    [
        StructField("event_id", StringType()),
        StructField("page_id", LongType()),
        StructField("position", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("message_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}


def messages_of_pages(pages: DataFrame, first_id: int = 0) -> DataFrame:
    """Each id's first appearance in these pages, as a published message.

    Message ids rise with fetch time, page and position, gaps included,
    from ``first_id`` on. They number the messages and aren't made from the
    page's id, which may be any number."""
    firsts = first_appearances(flatten_page_events(pages))
    return firsts.orderBy("fetched_at", "page_id", "position").select(
        "event_id",
        "page_id",
        "position",
        "fetched_at",
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("message_id"),
        F.col("fetched_at").alias("received_at"),
        encode_message().alias("value"),
    )


def publish_pages_batch(batch: DataFrame, batch_id: int, published: KeyedTable) -> int:
    if batch.isEmpty():
        return 0
    last_id = published.read().agg(F.max("message_id")).first()[0]
    return published.insert_if_absent(messages_of_pages(spread_for_cpu(batch), 0 if last_id is None else last_id + 1))


def start_page_ingest(
    pages: DataFrame,
    published: KeyedTable,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the pages-to-topic query; ``pages`` is a stream of API pages
    landing in fetch order."""
    writer = (
        pages.writeStream.foreachBatch(lambda df, batch_id: publish_pages_batch(df, batch_id, published))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def dedup_stream(events: DataFrame, arrival: str = "received_at", horizon: str = "1 hour") -> DataFrame:
    """Drop repeated event ids seen within ``horizon`` of arrival time, with
    state bounded by that horizon rather than by event time, so months-old
    events still pass once. Repeats later than the horizon pass again; the
    published-table dedup above has no such limit."""
    return events.withWatermark(arrival, horizon).dropDuplicatesWithinWatermark(["event_id"])


def publish_to_kafka(messages: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Publish keyless JSON messages to a Kafka topic (needs the Kafka
    connector on the classpath)."""
    messages.select("value").write.format("kafka").option("topic", topic).options(**options).save()
