"""Bursts: runs of one contributor's events in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import BACKFILL_ID_PREFIX
from tidemark.operators.growth import contribution_events

GAP_SECONDS = 600


def contribution_bursts(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Runs of two or more contributions of a user, each at most
    ``gap_seconds`` after the one before.

    Placeholders of the history load have no real time and are left out.
    Events within one span of the clock as long as the gap always belong
    together. So they are first summed per user and span, and only those sums
    are put in order: a user's rows there grow with time, not with events."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    real = contribution_events(events).where(~F.col("event_id").startswith(BACKFILL_ID_PREFIX))
    spans = real.groupBy(
        F.col("actor_login").alias("user_id"),
        F.floor(F.unix_micros("event_created_at") / F.lit(gap_seconds * 1_000_000)).alias("span"),
    ).agg(
        F.min("event_created_at").alias("first"),
        F.max("event_created_at").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type").isin("IssueCommentEvent", "PullRequestReviewEvent")).alias("talk"),
    )
    in_order = Window.partitionBy("user_id").orderBy("span")
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + gap, F.lit(True))
    runs = spans.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    return (
        runs.groupBy("user_id", "run")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("events").alias("events"),
            F.sum("talk").alias("comments_and_reviews"),
        )
        .where(F.col("events") > 1)
        .drop("run")
    )
