"""Topic to window table: events and distinct actors per 10-minute
event-time window, each window written once, when the watermark passes
its end.

Every message with an event time counts, replays, bots and all event types
included. The watermark trails the greatest event time seen in earlier
micro-batches by the delay; rows for a window that has already ended before
it are dropped (they still reach the log through the ingest query). State
holds only open windows and survives restarts in the checkpoint.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tidemark.functions.windows import total_events, unique_users
from tidemark.operators.messages import decoded
from tidemark.schemas import WINDOW_COLUMNS
from tidemark.sources.tables import KeyedTable

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}

# Parts of the stream's state. Every batch writes a file for each, and the
# state is small: one row per open window, however many messages it has.
STATE_PARTS = 8

# Late messages are told by the watermark after the batch before. By default
# Spark takes the one before that, and a finished window would still grow.
PROMPT_WATERMARK = ("spark.sql.streaming.statefulOperator.allowMultiple", "false")


def windowed_activity(
    messages: DataFrame,
    size: str = "10 minutes",
    delay: str = "10 minutes",
    exact: bool = False,
    rsd: float = 0.05,
) -> DataFrame:
    """Per tumbling window: total_events and unique_active_users.

    Works on a stream (append mode emits finished windows) or a batch.
    ``exact`` counts distinct actors with a set instead of a sketch."""
    timed = decoded(messages).where(F.col("event_created_at").isNotNull())
    return (
        timed.withWatermark("event_created_at", delay)
        .groupBy(F.window("event_created_at", size).alias("window"))
        .agg(
            total_events().alias("total_events"),
            unique_users("actor_login", exact, rsd).alias("unique_active_users"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_events",
            "unique_active_users",
        )
    )


def write_windows_batch(batch: DataFrame, batch_id: int, windows: KeyedTable) -> int:
    """Store the windows a micro-batch emitted; stored bounds win."""
    return windows.insert_if_absent(batch, stamp={"computed_at": F.current_timestamp()})


def start_window_stream(
    messages: DataFrame,
    windows: KeyedTable,
    checkpoint: str,
    size: str = "10 minutes",
    delay: str = "10 minutes",
    exact: bool = False,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the topic-to-window-table query."""
    activity = windowed_activity(messages, size, delay, exact)
    writer = (
        activity.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: write_windows_batch(df, batch_id, windows))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    # a query keeps the settings its session has when it starts
    conf = messages.sparkSession.conf
    parts = ("spark.sql.shuffle.partitions", str(min(int(conf.get("spark.sql.shuffle.partitions")), STATE_PARTS)))
    before = [(key, conf.get(key)) for key, _ in (parts, PROMPT_WATERMARK)]
    try:
        for setting in (parts, PROMPT_WATERMARK):
            conf.set(*setting)
        return writer.start()
    finally:
        for setting in before:
            conf.set(*setting)


class LateRows(StreamingQueryListener):
    """Tells whether a window query has dropped messages as late, over its
    whole run. Spark counts them after a first aggregation, so late messages
    of one window may count as one; ``tidemark.operators.corrections`` has
    their exact number. Register it with ``spark.streams.addListener`` before
    the query starts; Spark reports to it shortly after each micro-batch."""

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.id)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def of(self, query: StreamingQuery) -> int:
        return self.dropped[str(query.id)]


__all__ = ["WINDOW_COLUMNS", "start_window_stream", "windowed_activity", "write_windows_batch", "LateRows"]
