"""Live activity per 10-minute event-time window, in batch form.

``window_counts`` is the plain batch count. ``stream_replay`` computes
exactly what the live window stream emits from a topic when each 30-second
trigger slot of arrival is one micro-batch: the watermark before a batch is
the greatest event time of all earlier batches minus the delay; a message
whose window ends at or before it is dropped as late; a window is emitted
once the final watermark reaches its end. It serves to rebuild or audit the
window table from the retained topic without replaying it batch by batch.

Scale notes. Counts are two-level aggregations (window and actor, then
window) or HyperLogLog sketches, both combined map-side, so one crowded
window spreads over many tasks. The watermark needs a running maximum over
trigger slots: it is taken over per-slot maxima (one row per slot, however
many messages), first within each day of slots and then across days, so no
task ever holds more than one day of slots plus one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.windows import total_events, unique_users
from tidemark.operators.messages import arrival_slot, decoded

SLOTS_PER_DAY = 2880


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def timed_messages(messages: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Messages whose event time parses, whatever their other fields, with
    the bounds of their tumbling window."""
    d = decoded(messages).where(F.col("event_created_at").isNotNull())
    w = F.window("event_created_at", size)
    return d.select(
        "message_id",
        "received_at",
        "event_id",
        "actor_login",
        "event_created_at",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
    )


def count_windows(rows: DataFrame, exact: bool, rsd: float = 0.05) -> DataFrame:
    """total_events and distinct non-null actors per window."""
    if exact:
        per_actor = rows.groupBy("window_start", "window_end", "actor_login").agg(
            F.count(F.lit(1)).alias("n")
        )
        counted = per_actor.groupBy("window_start", "window_end").agg(
            F.sum("n").cast("bigint").alias("total_events"),
            F.count("actor_login").alias("unique_active_users"),
        )
    else:
        counted = rows.groupBy("window_start", "window_end").agg(
            total_events().alias("total_events"),
            unique_users("actor_login", exact=False, rsd=rsd).alias("unique_active_users"),
        )
    return counted.select("window_start", "window_end", "total_events", "unique_active_users")


def window_counts(messages: DataFrame, exact: bool = True, size: str = "10 minutes") -> DataFrame:
    """Every message with an event time, counted per window; no watermark,
    no dedup, bots and every event type included."""
    return count_windows(timed_messages(messages, size), exact).orderBy("window_start")


def slot_maxima(timed: DataFrame, seconds: int = 30) -> DataFrame:
    """The greatest event time of each trigger slot holding timed messages."""
    return timed.groupBy(arrival_slot("received_at", seconds).alias("slot")).agg(
        F.max("event_created_at").alias("slot_max")
    )


def slot_watermarks(timed: DataFrame, delay: str = "10 minutes", seconds: int = 30) -> DataFrame:
    """Per trigger slot holding timed messages: ``watermark``, in force
    before that slot's batch (null for the first), and ``final_mark``, the
    watermark after the last batch.

    The running maximum is taken within each day of slots (one window
    partition per day) and across days over one row per day, all derived
    from a single aggregation of the topic."""
    per_slot = slot_maxima(timed, seconds).withColumn("day", F.floor(F.col("slot") / SLOTS_PER_DAY))
    by_day = Window.partitionBy("day")
    slots = per_slot.select(
        "slot",
        "day",
        F.max("slot_max").over(by_day.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)).alias("prior_in_day"),
        F.max("slot_max").over(by_day).alias("day_max"),
    )
    days = slots.groupBy("day").agg(F.max("day_max").alias("day_max"))
    days = days.select(
        "day",
        F.max("day_max").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("prior_days"),
        F.max("day_max").over(Window.partitionBy()).alias("last_time"),
    )
    return slots.join(days, "day").select(
        "slot",
        (F.greatest("prior_in_day", "prior_days") - _interval(delay)).alias("watermark"),
        (F.col("last_time") - _interval(delay)).alias("final_mark"),
    )


def with_lateness(timed: DataFrame, delay: str = "10 minutes", seconds: int = 30) -> DataFrame:
    """Timed messages with the watermark before their batch and ``late``."""
    marks = slot_watermarks(timed, delay, seconds)
    rows = timed.withColumn("slot", arrival_slot("received_at", seconds)).join(marks, "slot")
    late = F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark"))
    return rows.withColumn("late", late)


def late_dropped_messages(messages: DataFrame, size="10 minutes", delay="10 minutes", seconds=30) -> DataFrame:
    """Messages the live window stream drops as late."""
    rows = with_lateness(timed_messages(messages, size), delay, seconds)
    return rows.where("late").select(
        "message_id", "received_at", "event_id", "event_created_at", "window_start"
    )


def stream_replay(
    messages: DataFrame,
    size: str = "10 minutes",
    delay: str = "10 minutes",
    seconds: int = 30,
    exact: bool = False,
) -> DataFrame:
    """The windows the live stream emits: on-time messages only, windows
    whose end the final watermark has reached."""
    return replay_timed(timed_messages(messages, size), delay, seconds, exact)


def replay_timed(timed: DataFrame, delay: str = "10 minutes", seconds: int = 30, exact: bool = False) -> DataFrame:
    """``stream_replay`` of decoded messages (``timed_messages``). It reads
    them several times: for the watermarks and for the counts."""
    rows = with_lateness(timed, delay, seconds)
    emitted = rows.where(~F.col("late") & (F.col("window_end") <= F.col("final_mark")))
    return count_windows(emitted, exact)
