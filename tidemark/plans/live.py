"""Jobs over the live topic, the stored log and the window table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import month_of
from tidemark.operators import messages as msg
from tidemark.operators import corrections, reports, spans
from tidemark.operators import windows as win
from tidemark.plans.growth import event_log
from tidemark.schemas import EVENT_LOG, MESSAGES, WINDOWS
from tidemark.session import run_folder, use_utc
from tidemark.sources.tables import KeyedTable, read_table, spread_for_cpu, table_path
from tidemark.sources.versions import new_version
from tidemark.streaming.ingest import BATCH_REPORT, QUARANTINE, start_log_ingest
from tidemark.streaming.live import run_live, wait_for_all
from tidemark.streaming.sources import read_topic
from tidemark.streaming.windows import start_window_stream


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic as a batch table, spread over the cores before its
    JSON is decoded."""
    use_utc(spark)
    return spread_for_cpu(read_table(spark, data_dir, "event_messages", MESSAGES))


def stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "window_aggregates", WINDOWS)


def log_table(spark: SparkSession, data_dir: str, folder: str) -> KeyedTable:
    """The event log: the stored snapshot plus rows this run appends,
    appended rows laid out by event month."""
    return KeyedTable(
        spark,
        f"{folder}/events",
        EVENT_LOG,
        ["event_id"],
        snapshot=event_log(spark, data_dir),
        partition=("event_month", month_of("event_created_at")),
    )


def window_table(spark: SparkSession, folder: str, snapshot: DataFrame | None = None) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/windows",
        WINDOWS,
        ["window_start", "window_end"],
        snapshot=snapshot,
    )


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic read as a stream (each landed file once)."""
    return read_topic(spark, table_path(data_dir, "event_messages"))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.parse_messages(topic(spark, data_dir))


def reject_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages with their reason, written to a quarantine folder
    and returned as stored there."""
    folder = run_folder(spark, "quarantine")
    quarantine = KeyedTable(spark, folder, QUARANTINE, ["message_id"])
    quarantine.insert_if_absent(msg.reject_invalid_messages(topic(spark, data_dir)))
    return quarantine.read()


def dedup_events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.dedup_events_by_id(topic(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.duplicate_message_report(topic(spark, data_dir), event_log(spark, data_dir))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.ingest_quality_report(topic(spark, data_dir), event_log(spark, data_dir))


def live_batch_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.live_batch_load_counts(topic(spark, data_dir), event_log(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.encode_messages(event_log(spark, data_dir))


def window_counts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.window_counts(topic(spark, data_dir), exact=True)


def window_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct actors per window; 0 where no message names one."""
    return win.window_counts(topic(spark, data_dir), exact=False)


def active_users_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actors per hour, per day and over the last day, from windows
    stored with sketches of their actors."""
    stored = KeyedTable(spark, run_folder(spark, "window-sketches"), spans.WINDOW_SKETCHES, ["window_start"])
    stored.insert_if_absent(spans.window_sketches(topic(spark, data_dir)))
    return spans.active_users_by_span(stored.read())


def correct_windows(spark: SparkSession, landed: str, folder: str) -> DataFrame:
    """Run the window stream over the messages landed since the last run, then
    write the windows it has lost messages of, corrected, to a table of their
    own; the stream's windows stay as they are. Returns the corrected windows.

    ``folder``/accounts-*/ gets one row with what became of all messages."""
    use_utc(spark)
    windows = window_table(spark, folder)
    stream = start_window_stream(read_topic(spark, landed, max_files_per_trigger=1), windows, f"{folder}/checkpoint-windows", trigger={"availableNow": True})
    wait_for_all([stream])
    messages = spread_for_cpu(spark.read.schema(MESSAGES).parquet(landed))
    accounts = corrections.window_accounts(messages, windows.read(), corrections.open_windows(spark, f"{folder}/checkpoint-windows"))
    version = new_version(folder, "accounts")
    accounts.write.parquet(f"{version}/windows")
    accounts = spark.read.schema(accounts.schema).parquet(f"{version}/windows")
    corrections.message_account(accounts).write.parquet(f"{version}/messages")
    corrections.corrected_windows(accounts).write.parquet(f"{version}/corrected")
    return spark.read.parquet(f"{version}/corrected")


def late_dropped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.late_dropped_messages(topic(spark, data_dir))


def ingest_topic(spark: SparkSession, topic_path: str, events: KeyedTable, folder: str) -> None:
    """Drain a landed topic (a folder or file of messages) into the log with
    the live ingest query, until no message is left."""
    quarantine = KeyedTable(spark, f"{folder}/quarantine", QUARANTINE, ["message_id"])
    report = KeyedTable(spark, f"{folder}/batches", BATCH_REPORT, ["batch_id"])
    query = start_log_ingest(
        read_topic(spark, topic_path),
        events,
        f"{folder}/checkpoint-events",
        quarantine,
        report,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def live_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the keyed log; returns the appended rows."""
    use_utc(spark)
    folder = run_folder(spark, "live-ingest")
    events = log_table(spark, data_dir, folder)
    ingest_topic(spark, table_path(data_dir, "event_messages"), events, folder)
    return events.appended()


def replay_windows(spark: SparkSession, data_dir: str, windows: KeyedTable) -> int:
    """Write the windows a live run over the landed topic emits. The messages
    are decoded once and kept (memory, then disk) until that is done.

    The replay reads them in several stages at the same time. A pass of its own
    decodes them first, else each executor would decode what it doesn't hold."""
    timed = win.timed_messages(topic(spark, data_dir)).drop("message_id", "event_id").persist()
    try:
        timed.count()
        return windows.insert_if_absent(win.replay_timed(timed), stamp={"computed_at": F.current_timestamp()})
    finally:
        timed.unpersist()


def live_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windows the live stream emits over the landed topic, with its
    30-second batches and 10-minute watermark, written to a new window
    table and read back."""
    use_utc(spark)
    folder = run_folder(spark, "live-windows")
    windows = window_table(spark, folder)
    replay_windows(spark, data_dir, windows)
    return windows.read()


def window_sink_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored window table after the live windows are added to it;
    stored bounds win."""
    use_utc(spark)
    folder = run_folder(spark, "window-sink")
    windows = window_table(spark, folder, snapshot=stored_windows(spark, data_dir))
    replay_windows(spark, data_dir, windows)
    return windows.read()


def live_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last day of the window table as a live run leaves it."""
    return reports.recent_activity(window_sink_insert_if_absent(spark, data_dir))


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last day of stored windows, for the live-activity chart."""
    return reports.recent_activity(stored_windows(spark, data_dir))


def live_stream_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both live queries over the landed topic until it is drained;
    returns the window table they leave."""
    use_utc(spark)
    folder = run_folder(spark, "live")
    events = log_table(spark, data_dir, folder)
    windows = window_table(spark, folder, snapshot=stored_windows(spark, data_dir))
    quarantine = KeyedTable(spark, f"{folder}/quarantine", QUARANTINE, ["message_id"])
    queries = run_live(
        topic_stream(spark, data_dir),
        events,
        windows,
        f"{folder}/checkpoints",
        quarantine,
        trigger={"availableNow": True},
    )
    wait_for_all(queries)
    return windows.read()

