"""Live windows corrected for the messages that came too late for them.

The window stream emits each window once and then drops what still comes for
it. Every message with an event time was emitted in a window, waits in one
that is still open, or was dropped, so the dropped ones follow from a plain
count over the stored topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import count_windows, timed_messages


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stopped window stream still holds in its state:
    window_start and open_events."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.window.start").alias("window_start"), F.col("value.count").alias("open_events"))


def window_accounts(messages: DataFrame, emitted: DataFrame, still_open: DataFrame) -> DataFrame:
    """Every window of ``messages`` with its bounds, total_events,
    unique_active_users (approximate), and how many of its messages were
    emitted, are still open and came late: emitted_events, open_events and
    late_events. ``emitted`` is the stream's window table."""
    counted = count_windows(timed_messages(messages), exact=False)
    emitted = emitted.select("window_start", F.col("total_events").alias("emitted_events"))
    known = counted.join(emitted, "window_start", "left").join(still_open, "window_start", "left").fillna(0, ["emitted_events", "open_events"])
    return known.withColumn("late_events", F.col("total_events") - F.col("emitted_events") - F.col("open_events"))


def corrected_windows(accounts: DataFrame) -> DataFrame:
    """The windows that lost messages as late, with all their messages."""
    late = accounts.where(F.col("late_events") > 0)
    return late.select("window_start", "window_end", "emitted_events", "late_events", "total_events", "unique_active_users")


def message_account(accounts: DataFrame) -> DataFrame:
    """One row: how many messages were emitted, are still open and were late,
    and how many had an event time."""
    sums = {"emitted": "emitted_events", "still_open": "open_events", "late": "late_events", "timed": "total_events"}
    return accounts.agg(*[F.coalesce(F.sum(column), F.lit(0)).alias(name) for name, column in sums.items()])
