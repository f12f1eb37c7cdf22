"""Who stays: retention of cohorts, and the risk that a contributor leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import month_of
from tidemark.operators.growth import calendar_bounds, contribution_events, user_months

# How many average contributors each profile's churn rate is mixed with, so
# that a profile few people have had says little.
PRIOR = 20


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Per cohort (users with the same first month) and calendar month from
    then on: how many of the cohort are active, and their share.

    Months without activity have a row with 0. Each cohort's counts form one
    map with an entry a month, so filling the gaps needs no join."""
    _, last = calendar_bounds(activity)
    pairs = user_months(activity).select(F.element_at("months", 1).alias("cohort_month"), F.explode("months").alias("month"))
    counts = pairs.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("users"))
    cohorts = counts.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "users"))).alias("active"))
    months = F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH")))
    users = lambda month: F.coalesce(F.try_element_at("active", month), F.lit(0)).cast("bigint")
    return cohorts.select("cohort_month", "active", months.alias("activity_month")).select(
        "cohort_month",
        "activity_month",
        users(F.col("cohort_month")).alias("cohort_users"),
        users(F.col("activity_month")).alias("active_users"),
        (users(F.col("activity_month")) / users(F.col("cohort_month"))).alias("retention"),
    )


def _active_months(events: DataFrame) -> DataFrame:
    """One row per user and active month: a profile of the user's activity up
    to then, and whether the user is gone the month after."""
    month = F.col("activity_month")
    months = (
        contribution_events(events)
        .groupBy(F.col("actor_login").alias("user_id"), month_of("event_created_at").alias("activity_month"))
        .agg(F.count(F.lit(1)).alias("events"), F.max("event_created_at").alias("last_seen"))
    )
    by_user = Window.partitionBy("user_id").orderBy("activity_month")
    lately = [F.coalesce((F.lag(month, n).over(by_user) >= F.add_months(month, -2)).cast("int"), F.lit(0)) for n in (1, 2)]
    return months.select(
        "user_id",
        "activity_month",
        (lately[0] + lately[1]).alias("months_before"),
        F.least(F.floor(F.log2("events")), F.lit(6)).alias("volume"),
        F.least(F.floor(F.date_diff(F.last_day(month), F.to_date("last_seen")) / 7), F.lit(3)).alias("quiet_weeks"),
        (~F.lead(month).over(by_user).eqNullSafe(F.add_months(month, 1))).alias("churned"),
    )


def churn_risk(events: DataFrame, prior: float = PRIOR) -> DataFrame:
    """How likely each user active in the month before the last one was to be
    gone in the last, and whether that came true.

    The estimate is the share that left, in all earlier months, of users with
    the same profile: months active of the two before, events that month, and
    weeks of silence at its end. Nothing of the last month enters it. Without
    any earlier month to learn from it is 0.5."""
    profile = ["months_before", "volume", "quiet_weeks"]
    cases = _active_months(events)
    latest = cases.select(F.max("activity_month")).scalar()
    before = F.add_months(latest, -1)
    seen = cases.where(F.col("activity_month") < before)
    average = seen.select(F.avg(F.col("churned").cast("int"))).scalar()
    # at most 3 * 7 * 4 profiles
    rates = seen.groupBy(*profile).agg(F.count_if("churned").alias("left"), F.count(F.lit(1)).alias("users"))
    left, users = F.coalesce("left", F.lit(0)), F.coalesce("users", F.lit(0))
    return (
        cases.where(F.col("activity_month") == before)
        .join(F.broadcast(rates), profile, "left")
        .select("user_id", ((left + prior * F.coalesce(average, F.lit(0.5))) / (users + prior)).alias("churn_probability"), "churned")
    )
