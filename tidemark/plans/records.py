"""Stored records of every contributor, kept current load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidemark.functions.events import month_of
from tidemark.operators import growth as g
from tidemark.operators.records import contributor_records as records_of
from tidemark.plans.live import log_table, topic
from tidemark.session import run_folder, use_utc
from tidemark.sources.exports import export_csv
from tidemark.sources.tables import KeyedTable
from tidemark.streaming.ingest import QUARANTINE, ingest_batch

ACTIVITY = StructType([StructField("user_id", StringType()), StructField("activity_month", DateType())])


class ActivityStore:
    """The months each contributor was active in, stored below ``folder``.

    The log is read once, when the store is made. After that ``update``
    follows the files appended to the log, as a stream with a checkpoint: each
    event is read once, and months already stored are skipped. So an update
    that fails or runs twice leaves nothing out and adds nothing twice."""

    def __init__(self, spark: SparkSession, events: KeyedTable, folder: str):
        self.spark, self.events, self.folder = spark, events, folder
        self.table = KeyedTable(spark, f"{folder}/activity", ACTIVITY, ACTIVITY.names)
        if events.snapshot is not None and self.table.read().isEmpty():
            self.table.insert_if_absent(g.user_activity(events.snapshot))

    def update(self) -> None:
        """Take in what was appended to the log since the last update."""
        appended = self.spark.readStream.schema(self.events.schema).parquet(self.events.path)
        query = (
            appended.writeStream.foreachBatch(lambda batch, _: self.table.insert_if_absent(g.user_activity(batch)))
            .option("checkpointLocation", f"{self.folder}/checkpoint-activity")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def records(self) -> DataFrame:
        return records_of(self.table.read())

    def growth_summary(self) -> DataFrame:
        """The monthly growth summary, without the log."""
        return g.monthly_growth_summary(g.sparse_growth_classification(self.table.read()))


def load_and_publish(messages: DataFrame, run: int, store: ActivityStore, quarantine: KeyedTable, reports: str) -> str:
    """Load messages into the log, bring the records up to date and publish
    the growth report from them; returns the report's folder."""
    ingest_batch(messages, run, store.events, quarantine)
    store.update()
    return export_csv(store.growth_summary(), reports, ["activity_month"])


def contributor_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the topic one arrival month at a time, with the records and the
    growth report (below ``folder``/reports) current after each; returns the
    records after the last."""
    use_utc(spark)
    folder = folder or run_folder(spark, "contributor-records")
    store = ActivityStore(spark, log_table(spark, data_dir, folder), folder)
    quarantine = KeyedTable(spark, f"{folder}/quarantine", QUARANTINE, ["message_id"])
    messages, month = topic(spark, data_dir), month_of("received_at")
    for run, (loaded,) in enumerate(messages.select(month.alias("month")).distinct().orderBy("month").collect()):
        # as a range of times, so that files of other months are skipped
        start, end = (F.add_months(F.lit(loaded).cast("date"), n).cast("timestamp") for n in (0, 1))
        arrived = messages.where((F.col("received_at") >= start) & (F.col("received_at") < end))
        load_and_publish(arrived, run, store, quarantine, f"{folder}/reports")
    return store.records()
