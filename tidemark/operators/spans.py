"""Distinct actors over any run of windows.

Distinct counts of windows can't be added up, since someone may be active in
several. So each window is stored with a HyperLogLog sketch of its actors;
sketches of any windows merge into the sketch of all their actors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType, TimestampType

from tidemark.functions.windows import total_events
from tidemark.operators.windows import timed_messages

WINDOW_SKETCHES = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("total_events", LongType()),
        StructField("actors", BinaryType()),
    ]
)

# 2^12 registers: a standard error of about 2%, and at most 4 kB a window.
LOG_REGISTERS = 12


def window_sketches(messages: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Per window of event time its messages and a sketch of their actors.
    Every message with an event time counts; null actors only as messages."""
    windows = timed_messages(messages, size).groupBy("window_start", "window_end")
    return windows.agg(total_events().alias("total_events"), F.hll_sketch_agg("actor_login", LOG_REGISTERS).alias("actors"))


def active_users_by_span(windows: DataFrame) -> DataFrame:
    """Messages and approximate distinct actors per UTC hour, per UTC day and
    over the 24 hours up to the last window's end, from stored windows alone.

    Columns: span (``hour``, ``day`` or ``last_day``), span_start, span_end,
    total_events, unique_active_users. Windows must not cross an hour's end.
    Spans without windows have no row; no windows give no rows."""
    last_end = windows.select(F.max("window_end")).scalar()
    day_before = last_end - F.expr("INTERVAL 24 HOURS")

    def span(name, start, end):
        return F.struct(F.lit(name).alias("span"), start.alias("span_start"), end.alias("span_end"))

    hour, day = F.date_trunc("hour", "window_start"), F.date_trunc("day", "window_start")
    spans = F.array(
        span("hour", hour, hour + F.expr("INTERVAL 1 HOUR")),
        span("day", day, day + F.expr("INTERVAL 24 HOURS")),
        F.when(F.col("window_start") >= day_before, span("last_day", day_before, last_end)),
    )
    rows = windows.select(F.explode(F.array_compact(spans)).alias("s"), "total_events", "actors")
    return rows.groupBy("s.span", "s.span_start", "s.span_end").agg(
        F.sum("total_events").alias("total_events"),
        F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("unique_active_users"),
    )
