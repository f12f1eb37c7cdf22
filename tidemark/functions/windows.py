"""Aggregate expressions of the live activity windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_events() -> Column:
    """Every row of the window: bots, replays and all event types count."""
    return F.count(F.lit(1))


def unique_users(column: str = "actor_login", exact: bool = False, rsd: float = 0.05) -> Column:
    """Distinct non-null actors: a HyperLogLog++ sketch at ``rsd`` relative
    standard deviation, or an exact set (which streams accept, unlike an
    exact distinct count)."""
    if exact:
        return F.size(F.collect_set(column)).cast("bigint")
    return F.approx_count_distinct(column, rsd)
