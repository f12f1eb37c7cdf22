"""The full timeline: stored log, history backfill and live ingest in one
keyed log, and the growth report over it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import month_of
from tidemark.operators import reports
from tidemark.plans.growth import event_log, summary_of_log
from tidemark.plans.history import backfill, history_rows
from tidemark.plans.live import ingest_topic, log_table, topic
from tidemark.plans.storage import register_views
from tidemark.session import run_folder, use_utc
from tidemark.sources.exports import export_csv, read_csv_export
from tidemark.sources.tables import KeyedTable, table_path
from tidemark.streaming.ingest import QUARANTINE, ingest_batch


def merged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill then live ingest into one log, one writer at a time; the
    whole log afterwards. A key both loads bring keeps the backfill's row."""
    use_utc(spark)
    folder = run_folder(spark, "timeline")
    events = log_table(spark, data_dir, folder)
    backfill(spark, history_rows(spark, data_dir), events, folder)
    ingest_topic(spark, table_path(data_dir, "event_messages"), events, folder)
    return events.read()


def merge_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_log(spark, data_dir)


def history_and_live_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly growth summary over the full timeline."""
    return summary_of_log(merged_log(spark, data_dir))


def growth_delta_after_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts that change once history and live events reach the log."""
    before = summary_of_log(event_log(spark, data_dir))
    after = summary_of_log(merged_log(spark, data_dir))
    return reports.growth_delta(before, after)


def refresh_growth_report(spark: SparkSession, messages: DataFrame, run: int, events: KeyedTable, quarantine: KeyedTable, reports_root: str) -> str:
    """Load some messages into the log and publish the growth report anew,
    as the registered summary view now reads; returns the report's folder.
    Loading the same messages again adds nothing."""
    ingest_batch(messages, run, events, quarantine)
    return export_csv(spark.table("monthly_growth_summary"), reports_root, ["activity_month"])


def live_growth_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the topic one arrival month at a time, publish the growth report
    after each, and return all reports as they were published.

    The views are registered once, before the first load, over the log that
    the loads append to. The reports lie below ``folder``/reports, where
    ``read_current_export`` finds the newest."""
    use_utc(spark)
    folder = folder or run_folder(spark, "growth-refresh")
    events = log_table(spark, data_dir, folder)
    quarantine = KeyedTable(spark, f"{folder}/quarantine", QUARANTINE, ["message_id"])
    register_views(spark, table_path(data_dir, "raw_events"), events.path)
    schema = spark.table("monthly_growth_summary").schema
    messages = topic(spark, data_dir)
    month = month_of("received_at")
    published = []
    for run, (loaded,) in enumerate(messages.select(month.alias("month")).distinct().orderBy("month").collect()):
        report = refresh_growth_report(spark, messages.where(month == F.lit(loaded)), run, events, quarantine, f"{folder}/reports")
        published.append(read_csv_export(spark, report, schema).select(F.lit(loaded).alias("loaded_month"), "*"))
    nothing = spark.table("monthly_growth_summary").limit(0).select(F.lit(None).cast("date").alias("loaded_month"), "*")
    return reduce(DataFrame.unionByName, published or [nothing])
