"""Growth as it would be if only some event types were contributions.

Each type and month gets a Theta sketch of its users. Sketches can be united,
intersected and subtracted, which gives the counts of every selection of types
from one pass over the log, with no shuffle by user. A sketch is exact up to
about ``2 ** log_entries`` users; beyond that, a count is off by about
``sqrt(count * all users so far / 2 ** log_entries)``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import CONTRIBUTION_TYPES, month_of
from tidemark.operators.growth import contribution_events

LOG_ENTRIES = 16


def type_selections() -> list[list[str]]:
    """Every non-empty selection of the contribution types."""
    types = sorted(CONTRIBUTION_TYPES)
    return [list(s) for n in range(1, len(types) + 1) for s in combinations(types, n)]


def monthly_users(events: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """A sketch of the human contributors of each event type and month."""
    months = contribution_events(events).groupBy("event_type", month_of("event_created_at").alias("activity_month"))
    return months.agg(F.theta_sketch_agg("actor_login", log_entries).alias("users"))


def growth_by_selection(monthly: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """Estimated new, retained, resurrected and churned users per selection of
    types and month, from the sketches of ``monthly_users``.

    A selection has its own users, first and last month, and the rows of its
    own growth summary: months with an active or a churned user."""
    selections = F.array(*[F.struct(F.array(*map(F.lit, s)).alias("types"), F.lit("+".join(s)).alias("name")) for s in type_selections()])
    chosen = monthly.select(F.explode(selections).alias("s"), "event_type", "activity_month", "users").where(F.array_contains("s.types", F.col("event_type")))
    active = chosen.groupBy(F.col("s.name").alias("event_types"), "activity_month").agg(F.theta_union_agg("users", log_entries).alias("users"))

    in_order = Window.partitionBy("event_types").orderBy("activity_month")
    month = F.col("activity_month")
    rows = active.select(
        "event_types",
        "activity_month",
        "users",
        F.when(F.lag(month).over(in_order) == F.add_months(month, -1), F.lag("users").over(in_order)).alias("last"),
        F.when(F.lead(month).over(in_order) == F.add_months(month, 1), F.lead("users").over(in_order)).alias("next"),
        F.lead(month).over(in_order).isNull().alias("is_latest"),
        F.theta_union_agg("users", log_entries).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
    )
    # a missing sketch (no month before, nobody next month) stands for nobody
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    less = lambda a, b: F.when(F.col(b).isNull(), a).otherwise(F.theta_difference(a, b))
    users = F.col("users")
    back = less(F.theta_intersection("users", "earlier"), "last")
    gains = F.struct(month.alias("activity_month"), count(less(users, "earlier")).alias("new"), count(F.theta_intersection("users", "last")).alias("retained"), count(back).alias("resurrected"), F.lit(0).cast("bigint").alias("churned"))
    nobody = F.lit(0).cast("bigint")
    losses = F.struct(F.add_months(month, 1).alias("activity_month"), nobody.alias("new"), nobody.alias("retained"), nobody.alias("resurrected"), count(less(users, "next")).alias("churned"))
    # churn shows in the month after, unless the calendar has ended; in a month
    # of its own, everyone of the month before is gone
    both = F.array_compact(F.array(gains, F.when(~F.col("is_latest"), losses)))
    return (
        rows.select("event_types", F.explode(both).alias("g"))
        .groupBy("event_types", "g.activity_month")
        .agg(*[F.sum(f"g.{name}").alias(f"{name}_users") for name in ("new", "retained", "resurrected", "churned")])
    )
