"""Datasets behind the dashboard's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.growth import STATUSES

SUMMARY_COUNTS = {
    "new": "new_users",
    "retained": "retained_users",
    "resurrected": "resurrected_users",
    "churned": "churned_users",
    "active": "active_users",
}


def growth_composition(summary: DataFrame) -> DataFrame:
    """Long form for a diverging bar chart: four rows per month, one per
    status, churn negated; zero counts kept."""
    pairs = ", ".join(
        f"'{s}', {'-' if s == 'churned' else ''}{SUMMARY_COUNTS[s]}" for s in STATUSES
    )
    return summary.select(
        "activity_month", F.expr(f"stack({len(STATUSES)}, {pairs}) AS (status, users)")
    ).select("activity_month", "status", F.col("users").cast("bigint"))


def quick_ratio_trend(summary: DataFrame, break_even: float = 1.0) -> DataFrame:
    """The Quick Ratio against the break-even line: growing above it,
    shrinking below it, break_even on it, null when the ratio is null."""
    q = F.col("quick_ratio")
    line = F.lit(float(break_even))
    return summary.select(
        "activity_month",
        q,
        line.alias("break_even"),
        F.when(q > line, "growing").when(q < line, "shrinking").when(q == line, "break_even").alias("direction"),
    )


def recent_activity(windows: DataFrame, lookback: str = "1 day", as_of=None) -> DataFrame:
    """Windows starting at or after ``as_of - lookback``; ``as_of`` defaults
    to the greatest window end in the table (a scalar subquery)."""
    if as_of is None:
        bound = windows.select(F.max("window_end")).scalar()
    else:
        bound = F.lit(as_of).cast("timestamp")
    return windows.where(F.col("window_start") >= bound - F.expr(f"INTERVAL {lookback}"))


def growth_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly counts that differ between two summaries, a missing month
    counting as zeros: one row per (month, status) that changed."""
    names = list(SUMMARY_COUNTS.values())
    b = before.select("activity_month", *[F.col(n).alias(f"b_{n}") for n in names])
    a = after.select("activity_month", *[F.col(n).alias(f"a_{n}") for n in names])
    both = b.join(a, "activity_month", "full_outer")
    pairs = ", ".join(
        f"'{s}', coalesce(b_{n}, 0L), coalesce(a_{n}, 0L)" for s, n in SUMMARY_COUNTS.items()
    )
    return (
        both.select(
            "activity_month",
            F.expr(f"stack({len(names)}, {pairs}) AS (status, users_before, users_after)"),
        )
        .where(F.col("users_before") != F.col("users_after"))
        .select("activity_month", "status", F.col("users_before").cast("bigint"), F.col("users_after").cast("bigint"))
    )
