"""How far chance alone could have moved a month's Quick Ratio."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

DRAWS = 20_000


def ratio_bounds(gained: int, churned: int, users: int, level: float = 0.95, draws: int = DRAWS) -> tuple[float, float]:
    """The range that holds ``level`` of all ratios gained / churned when as
    many users are drawn anew from ``users``, with replacement.

    In one month a user is gained, churned or neither. So the numbers drawn of
    each follow one multinomial distribution, and no user need be touched.
    Draws in which nobody churned have no ratio and don't count."""
    random = np.random.default_rng([gained, churned, users])
    shares = np.array([gained, churned, users - gained - churned]) / users
    drawn = random.multinomial(users, shares, size=draws)
    drawn = drawn[drawn[:, 1] > 0]
    low, high = np.quantile(drawn[:, 0] / drawn[:, 1], [(1 - level) / 2, (1 + level) / 2])
    ratio = gained / churned
    return min(low, ratio), max(high, ratio)


@F.pandas_udf(StructType([StructField("lower", DoubleType()), StructField("upper", DoubleType())]))
def _bounds(gained: pd.Series, churned: pd.Series, users: pd.Series) -> pd.DataFrame:
    rows = zip(gained.tolist(), churned.tolist(), users.tolist())
    return pd.DataFrame([ratio_bounds(*row) if row[1] else (None, None) for row in rows], columns=["lower", "upper"], dtype=float)


def quick_ratio_interval(summary: DataFrame) -> DataFrame:
    """activity_month, quick_ratio, and the 95% interval from lower to upper,
    from the monthly growth summary alone; null where nobody churned.

    Every user is new exactly once, so the new users of all months are all
    users. The window holds one row per month."""
    users = F.sum("new_users").over(Window.partitionBy())
    bounds = _bounds(F.col("new_users") + F.col("resurrected_users"), "churned_users", users)
    return summary.withColumn("bounds", bounds).select("activity_month", "quick_ratio", F.nanvl("bounds.lower", F.lit(None)).alias("lower"), F.nanvl("bounds.upper", F.lit(None)).alias("upper"))
