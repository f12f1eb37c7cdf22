"""What is known of each contributor, from the months they were active in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.growth import growth_status
from tidemark.operators.growth import calendar_bounds, user_months


def contributor_records(activity: DataFrame) -> DataFrame:
    """One row per user of ``activity`` (user_id, activity_month; distinct).

    Columns: user_id, first_month, last_month, active_months, comebacks (how
    often the user returned after a month or more away) and status: the
    growth status in the latest month of all, null if the user was active in
    neither that month nor the one before. No activity gives no rows."""
    _, latest = calendar_bounds(activity)
    months = F.col("months")
    first, last = F.element_at(months, 1), F.element_at(months, -1)
    returned = F.filter(months, lambda m, i: (i > 0) & ~F.array_contains(months, F.add_months(m, -1)))
    active, active_before = (F.array_contains(months, m).cast("int") for m in (latest, F.add_months(latest, -1)))
    return user_months(activity).select(
        "user_id",
        first.alias("first_month"),
        last.alias("last_month"),
        F.size(months).cast("bigint").alias("active_months"),
        F.size(returned).cast("bigint").alias("comebacks"),
        growth_status(active, active_before, (first < latest).cast("int")).alias("status"),
    )
