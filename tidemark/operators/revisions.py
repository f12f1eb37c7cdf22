"""How late events revise growth counts that were once final."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import month_of
from tidemark.functions.growth import STATUSES, active_users, growth_status, status_count
from tidemark.operators.growth import contribution_events

NEVER = "9999-12-01"


def stored_activity(events: DataFrame) -> DataFrame:
    """Each user's active months with ``stored``, the month in which the log
    first showed that activity."""
    return (
        contribution_events(events)
        .groupBy(F.col("actor_login").alias("user_id"), month_of("event_created_at").alias("activity_month"))
        .agg(F.coalesce(F.min(month_of("ingested_at")), F.lit(NEVER).cast("date")).alias("stored"))
    )


def _status(month: Column, known: Callable[[Column], Column]) -> Column:
    """A user's status in ``month``, judged by those entries of ``months``
    that are known."""
    active = lambda test: F.exists("months", lambda m: test(m.activity_month) & known(m)).cast("int")
    return growth_status(active(lambda m: m == month), active(lambda m: m == F.add_months(month, -1)), active(lambda m: m < month))


def growth_revisions(events: DataFrame) -> DataFrame:
    """Per calendar month and status (and ``active``): users as counted from
    the events stored by the month's end, and as counted now.

    Only months in which a user is active or has just stopped can carry a
    status, so no grid of users and months is built. Nobody has churned in a
    month after the last one with activity known by then."""
    activity = stored_activity(events)
    month = F.col("activity_month")
    users = activity.groupBy("user_id").agg(F.collect_list(F.struct("activity_month", "stored")).alias("months"))
    touched = F.flatten(F.transform("months", lambda m: F.array(m.activity_month, F.add_months(m.activity_month, 1))))
    labelled = users.select("months", F.explode(F.array_distinct(touched)).alias("activity_month")).select(
        "activity_month",
        _status(month, lambda m: m.stored <= month).alias("at_close"),
        _status(month, lambda m: F.lit(True)).alias("now"),
    )
    count = lambda status, at: active_users(F.col(at)) if status == "active" else status_count(status, F.col(at))
    statuses = [*STATUSES, "active"]
    counts = labelled.groupBy("activity_month").agg(*[count(s, at).alias(f"{s}_{at}") for s in statuses for at in ("at_close", "now")])

    # one entry per month of storage: the last activity month first seen then
    reach = activity.groupBy("stored").agg(F.min("activity_month").alias("first"), F.max("activity_month").alias("last"))
    calendar = reach.agg(F.collect_list(F.struct("stored", "last")).alias("reach"), F.sequence(F.min("first"), F.max("last"), F.expr("INTERVAL 1 MONTH")).alias("months"))
    spine = calendar.select("reach", F.explode("months").alias("activity_month")).select(
        "activity_month", F.exists("reach", lambda r: (r.stored <= month) & (r.last >= month)).alias("reached")
    )
    users_of = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    at_close = lambda status: F.when(F.col("reached") | (F.lit(status) != "churned"), users_of(f"{status}_at_close")).otherwise(0)
    rows = [F.struct(F.lit(s).alias("status"), at_close(s).alias("users_at_close"), users_of(f"{s}_now").alias("users_now")) for s in statuses]
    return spine.join(counts, "activity_month", "left").select("activity_month", F.inline(F.array(*rows)))
