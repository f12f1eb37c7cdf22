"""Jobs over the history export: placeholder events and the backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as hist
from tidemark.plans.live import log_table
from tidemark.schemas import HISTORY
from tidemark.session import run_folder, use_utc
from tidemark.sources.tables import KeyedTable, read_table

# The repository's name before it was renamed; history rows predate the
# rename, so their placeholder events carry it.
HISTORICAL_REPO_NAME = "arbor-labs/canopy"


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "history_rows", HISTORY)


def history_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.history_to_events(history_rows(spark, data_dir), HISTORICAL_REPO_NAME)


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected history rows with their reason, written to a quarantine
    folder and read back from it."""
    folder = run_folder(spark, "history-rejects")
    hist.history_rejects(history_rows(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder).select("user_id", "activity_month", "reason")


def backfill_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.backfill_event_id(history_rows(spark, data_dir))


def backfill(spark: SparkSession, history: DataFrame, events: KeyedTable, folder: str) -> DataFrame:
    """Load history into the log, skipping ids already stored; rejected rows
    go to ``folder``/rejects. Returns one row: prepared, rejected, inserted
    and total. Must not run at the same time as another writer of the log."""
    checked = hist.checked_history(history)
    hist.history_rejects(history).write.mode("append").parquet(f"{folder}/rejects")
    rows = hist.history_to_events(history, HISTORICAL_REPO_NAME)
    inserted = events.insert_if_absent(rows, stamp={"ingested_at": F.current_timestamp()})
    total = events.read().select(F.count(F.lit(1))).scalar()
    return checked.agg(
        F.count_if(F.col("reason").isNull()).alias("prepared"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    ).select("prepared", "rejected", F.lit(inserted).cast("bigint").alias("inserted"), total.alias("total"))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history export into the log; returns the appended rows."""
    use_utc(spark)
    folder = run_folder(spark, "backfill")
    events = log_table(spark, data_dir, folder)
    backfill(spark, history_rows(spark, data_dir), events, folder)
    return events.appended()


def backfill_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one backfill run did: rows prepared, rejected, inserted, and the
    log's size afterwards."""
    use_utc(spark)
    folder = run_folder(spark, "backfill")
    events = log_table(spark, data_dir, folder)
    return backfill(spark, history_rows(spark, data_dir), events, folder)
