"""Jobs over landed API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import feed
from tidemark.operators import pages as pg
from tidemark.plans.growth import summary_of_log
from tidemark.plans.live import ingest_topic, log_table, window_table
from tidemark.schemas import API_PAGES, MESSAGE_JSON
from tidemark.session import run_folder, use_utc
from tidemark.sources.exports import export_csv
from tidemark.sources.tables import KeyedTable, read_table, spread_for_cpu, table_path
from tidemark.streaming.pages import PUBLISHED, start_page_ingest
from tidemark.streaming.live import wait_for_all
from tidemark.streaming.sources import read_pages, read_topic
from tidemark.streaming.windows import start_window_stream


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spread_for_cpu(read_table(spark, data_dir, "api_pages", API_PAGES))


def flatten_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.flatten_page_events(api_pages(spark, data_dir))


def stateful_page_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event id's first appearance across the landed pages, as the page
    ingest stream keeps it in its published table."""
    folder = run_folder(spark, "page-dedup")
    published = publish_pages(spark, table_path(data_dir, "api_pages"), folder).read()
    return published.select("event_id", "page_id", "position", "fetched_at")


def first_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same answer as a plain batch job over the pages table."""
    return pg.stateful_page_dedup(api_pages(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks in polling after which events may be missing."""
    return feed.feed_gaps(api_pages(spark, data_dir))


def publish_pages(spark: SparkSession, landed: str, folder: str) -> KeyedTable:
    """Run the page ingest stream over the pages in ``landed`` until drained;
    the returned table is the published topic. A later run goes on from its
    checkpoint below ``folder``."""
    use_utc(spark)
    published = KeyedTable(spark, f"{folder}/topic", PUBLISHED, ["event_id"])
    query = start_page_ingest(
        read_pages(spark, landed),
        published,
        f"{folder}/checkpoint-pages",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return published


def page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages published from the landed pages, decoded back to their
    five fields (the time as the text the API sent)."""
    folder = run_folder(spark, "page-ingest")
    published = publish_pages(spark, table_path(data_dir, "api_pages"), folder).read()
    fields = F.from_json("value", MESSAGE_JSON)
    return published.select(fields.alias("m")).select(
        "m.event_id", "m.event_type", "m.actor_login", "m.repo_name", "m.event_created_at"
    )


def pages_to_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages to topic, topic to log, log to the growth summary, which is
    also written for export."""
    folder = run_folder(spark, "pages-report")
    published = publish_pages(spark, table_path(data_dir, "api_pages"), folder)
    events = log_table(spark, data_dir, folder)
    ingest_topic(spark, published.path, events, folder)
    summary = summary_of_log(events.read())
    export_csv(summary, f"{folder}/export", ["activity_month"])
    return summary


def count_windows(spark: SparkSession, landed: str, folder: str, files_per_batch: int | None = None) -> KeyedTable:
    """Count the messages landed since the last run per 10-minute window;
    returns the table of finished windows. With ``files_per_batch``, the stream
    takes that many files at a time, oldest first, and finishes the windows
    they close before the next."""
    use_utc(spark)
    windows = window_table(spark, folder)
    messages = read_topic(spark, landed, max_files_per_trigger=files_per_batch)
    wait_for_all([start_window_stream(messages, windows, f"{folder}/checkpoint-windows", trigger={"availableNow": True})])
    return windows


def count_published_windows(spark: SparkSession, landed: str, folder: str) -> KeyedTable:
    """Publish the pages landed since the last run and count their messages
    per 10-minute window; returns the table of finished windows.

    The window stream reads the very messages that the page stream published.
    Both go on from their checkpoints below ``folder``, so a run that is
    repeated publishes no event and emits no window twice."""
    return count_windows(spark, publish_pages(spark, landed, folder).path, folder)
