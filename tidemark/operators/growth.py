"""Growth accounting: from the event log to a status per contributor and month.

The calendar runs from the first to the last month of human contribution
activity. "Last month" is the previous calendar month, not the user's
previous active month, so a user churns once per gap, in its first month.

Scale notes. Everything starts from ``user_activity``, the distinct
(user, month) pairs: a hash aggregate with map-side combine, so a login that
carries a third of all events still sends one row per month per task. Each
user's active months are then gathered into one sorted array, which holds at
most one entry per calendar month whatever the user's event volume; the
per-user work (grid, look-backs, statuses) is array arithmetic with no
further shuffle, join or window. The calendar bounds are uncorrelated
scalar subqueries, evaluated once and inlined as constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import is_bot, is_contribution, month_of
from tidemark.functions.growth import STATUSES, active_users, growth_status, quick_ratio, status_count
from tidemark.operators.common import chronological

def _one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def contribution_events(events: DataFrame) -> DataFrame:
    """Events that count as human contributions: the five contribution types,
    logins containing "[bot]" (any case) removed. Columns unchanged."""
    return events.where(is_contribution("event_type") & ~is_bot("actor_login"))


def user_activity(events: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_month) pairs of human contributions.

    The login is kept exactly as stored; both names of a renamed repository
    are pooled because ``repo_name`` plays no part."""
    return (
        contribution_events(events)
        .select(
            F.col("actor_login").alias("user_id"),
            month_of("event_created_at").alias("activity_month"),
        )
        .distinct()
    )


def month_bounds(activity: DataFrame) -> DataFrame:
    """One row: the first and last activity month (both null when empty)."""
    return activity.agg(
        F.min("activity_month").alias("min_month"),
        F.max("activity_month").alias("max_month"),
    )


def calendar_bounds(activity: DataFrame) -> tuple[Column, Column]:
    """First and last activity month as scalar subqueries."""
    first = activity.select(F.min("activity_month")).scalar()
    last = activity.select(F.max("activity_month")).scalar()
    return first, last


def month_spine(activity: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last activity month."""
    return month_bounds(activity).select(
        F.explode(F.sequence("min_month", "max_month", _one_month())).alias("activity_month")
    )


def user_months(activity: DataFrame) -> DataFrame:
    """Each user's active months as one ascending array (at most one entry
    per calendar month)."""
    return activity.groupBy("user_id").agg(
        F.array_sort(F.collect_list("activity_month")).alias("months")
    )


def _grid(activity: DataFrame) -> DataFrame:
    first, last = calendar_bounds(activity)
    return user_months(activity).select(
        "user_id",
        "months",
        F.explode(F.sequence(first, last, _one_month())).alias("activity_month"),
        first.alias("first_month"),
    )


def user_month_grid(activity: DataFrame) -> DataFrame:
    """Every user by every calendar month, with ``is_active`` 1 or 0."""
    return _grid(activity).select(
        "user_id",
        "activity_month",
        F.array_contains("months", F.col("activity_month")).cast("int").alias("is_active"),
    )


def activity_lookback(activity: DataFrame) -> DataFrame:
    """The grid plus, per user in calendar order, whether the user was active
    the previous calendar month and in any earlier month (null in the first
    calendar month)."""
    g = _grid(activity)
    month = F.col("activity_month")
    in_first = month == F.col("first_month")
    last_month = F.array_contains("months", F.add_months(month, -1)).cast("int")
    any_before = (F.element_at("months", 1) < month).cast("int")
    return g.select(
        "user_id",
        "activity_month",
        F.array_contains("months", month).cast("int").alias("is_active"),
        F.when(~in_first, last_month).alias("active_last_month"),
        F.when(~in_first, any_before).alias("active_any_month_before"),
    )


def growth_classification(activity: DataFrame, dense: bool = True) -> DataFrame:
    """Status of every user in every calendar month.

    ``dense=True`` returns the whole grid, null statuses included, with
    ``is_active``; ``dense=False`` returns only labelled rows
    (``sparse_growth_classification``)."""
    if not dense:
        return sparse_growth_classification(activity)
    lb = activity_lookback(activity)
    return lb.select(
        "user_id",
        "activity_month",
        "is_active",
        growth_status(
            F.col("is_active"), F.col("active_last_month"), F.col("active_any_month_before")
        ).alias("status"),
    )


def sparse_growth_classification(activity: DataFrame) -> DataFrame:
    """Only the labelled rows of the classification, never building the grid.

    Each active month is new (the user's first), retained (the previous
    calendar month is active too) or resurrected. The month after an active
    month is churned when the user is not active then and it is not past the
    last calendar month. At most two rows per active user-month."""
    _, last = calendar_bounds(activity)
    per_user = user_months(activity)
    exploded = per_user.select(
        "user_id", "months", F.posexplode("months").alias("pos", "activity_month")
    )
    month = F.col("activity_month")
    previous = F.try_element_at("months", F.col("pos"))
    following = F.try_element_at("months", F.col("pos") + 2)
    status = (
        F.when(F.col("pos") == 0, F.lit("new"))
        .when(previous == F.add_months(month, -1), F.lit("retained"))
        .otherwise(F.lit("resurrected"))
    )
    after = F.add_months(month, 1)
    churn = F.when(
        ~following.eqNullSafe(after) & (after <= last),
        F.struct(after.alias("activity_month"), F.lit("churned").alias("status")),
    )
    rows = F.array(F.struct(month.alias("activity_month"), status.alias("status")), churn)
    return (
        exploded.select("user_id", F.explode(rows).alias("row"))
        .where(F.col("row").isNotNull())
        .select("user_id", "row.activity_month", "row.status")
    )


def monthly_growth_summary(classified: DataFrame) -> DataFrame:
    """Per month with any status: counts of each status (0 when absent),
    monthly active users and the Quick Ratio (new + resurrected) / churned,
    null when nobody churned. Rows in ascending month."""
    labelled = classified.where(F.col("status").isNotNull())
    counts = [status_count(s).alias(f"{s}_users") for s in STATUSES]
    summary = labelled.groupBy("activity_month").agg(*counts, active_users().alias("active_users"))
    ratio = quick_ratio(F.col("new_users"), F.col("resurrected_users"), F.col("churned_users"))
    return chronological(
        summary.select(
            "activity_month",
            "new_users",
            "retained_users",
            "resurrected_users",
            "churned_users",
            "active_users",
            ratio.alias("quick_ratio"),
        ),
        "activity_month",
    )


def approx_monthly_active_users(events: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct human contributors per month, straight from the
    log with a HyperLogLog++ sketch (one partial sketch per task and month)."""
    return (
        contribution_events(events)
        .groupBy(month_of("event_created_at").alias("activity_month"))
        .agg(F.approx_count_distinct("actor_login", rsd).alias("active_users"))
        .orderBy("activity_month")
    )


def month_close_growth_update(events: DataFrame, month: str | None = None) -> DataFrame:
    """Statuses for one closing month, from activity up to that month only.

    Equal to the full classification's labelled rows for that month: users
    active in it are new, retained or resurrected; users active the month
    before but not in it are churned. ``month`` defaults to the latest
    activity month; a month past the last one or before the first gives no
    rows."""
    contrib = contribution_events(events).select(
        F.col("actor_login").alias("user_id"), month_of("event_created_at").alias("m")
    )
    latest = contrib.select(F.max("m")).scalar()
    close = F.trunc(F.lit(month).cast("date"), "month") if month else latest
    upto = contrib.where(F.col("m") <= close)
    flags = upto.groupBy("user_id").agg(
        F.max((F.col("m") == close).cast("int")).alias("now"),
        F.max((F.col("m") == F.add_months(close, -1)).cast("int")).alias("last"),
        F.max((F.col("m") < close).cast("int")).alias("before"),
    )
    status = growth_status(F.col("now"), F.col("last"), F.col("before"))
    return (
        flags.where(close <= latest)
        .select("user_id", close.alias("activity_month"), status.alias("status"))
        .where(F.col("status").isNotNull())
    )
