"""Expressions of the growth accounting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four statuses a contributor can have in a month.
STATUSES = ["new", "retained", "resurrected", "churned"]
ACTIVE_STATUSES = ["new", "retained", "resurrected"]


def growth_status(is_active: Column, active_last_month: Column, active_any_month_before: Column) -> Column:
    """Status of one (user, calendar month) row; the first rule that holds wins.

    new: active, never active before. retained: active now and last month.
    resurrected: active now, not last month, but some month before.
    churned: inactive now, active last month. Otherwise null.
    """
    return (
        F.when(
            (is_active == 1) & (active_any_month_before.isNull() | (active_any_month_before == 0)),
            F.lit("new"),
        )
        .when((is_active == 1) & (active_last_month == 1), F.lit("retained"))
        .when(
            (is_active == 1)
            & ((active_last_month == 0) | active_last_month.isNull())
            & (active_any_month_before == 1),
            F.lit("resurrected"),
        )
        .when((is_active == 0) & (active_last_month == 1), F.lit("churned"))
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Fractional division as a double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def active_users(status: Column | None = None) -> Column:
    """Monthly active users: the rows that are new, retained or resurrected."""
    s = F.col("status") if status is None else status
    return F.count_if(s.isin(ACTIVE_STATUSES))


def status_count(name: str, status: Column | None = None) -> Column:
    """How many rows have one status; 0, not null, when none does."""
    s = F.col("status") if status is None else status
    return F.count_if(s == name)


def quick_ratio(new: Column, resurrected: Column, churned: Column) -> Column:
    """(new + resurrected) / churned: gains per loss; null when nobody
    churned, 0 when there is only churn. Retained users are not in it."""
    return safe_ratio(new + resurrected, churned)
