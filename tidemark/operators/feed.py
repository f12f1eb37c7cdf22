"""Breaks in the polling of an event feed that shows only its newest events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import event_time
from tidemark.operators.pages import flatten_page_events


def feed_gaps(pages: DataFrame) -> DataFrame:
    """Pages that share no event with any page fetched before: whatever
    happened between them may never have been seen.

    Pages are taken by fetched_at, then page_id; errors and pages without an
    event id don't count, and neither does the first page. Columns: page_id,
    fetched_at, last_fetched_at (of the page before), newest_before (the
    latest event time on any earlier page) and oldest_after (the earliest on
    this one). A page landed again is no gap."""
    events = flatten_page_events(pages).select("page_id", "fetched_at", "event_id", event_time("event_created_at").alias("at"))
    times = events.groupBy("page_id", "fetched_at").agg(F.min("at").alias("oldest"), F.max("at").alias("newest"), F.count_distinct("event_id").alias("ids"))
    times = times.where(F.col("ids") > 0)
    first = events.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.min(F.struct("fetched_at", "page_id")).alias("page"))
    first_shown = first.groupBy("page.page_id").agg(F.count(F.lit(1)).alias("ids"))

    # running values within each day, then over one row a day
    rows = times.withColumn("day", F.to_date("fetched_at"))
    within = Window.partitionBy("day").orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("newest_today", F.max("newest").over(within)).withColumn("fetched_today", F.max("fetched_at").over(within))
    days = rows.groupBy("day").agg(F.max("newest").alias("newest"), F.max("fetched_at").alias("fetched"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.max("newest").over(before).alias("newest_earlier"), F.max("fetched").over(before).alias("fetched_earlier"))
    return (
        rows.join(days, "day")
        .withColumn("last_fetched_at", F.coalesce("fetched_today", "fetched_earlier"))
        .where(F.col("last_fetched_at").isNotNull())
        .join(first_shown, ["page_id", "ids"])  # it shows no event that an earlier page has
        .select("page_id", "fetched_at", "last_fetched_at", F.greatest("newest_today", "newest_earlier").alias("newest_before"), F.col("oldest").alias("oldest_after"))
    )
