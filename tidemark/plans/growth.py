"""Growth accounting jobs over the stored event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import bursts, intervals, reports, retention, revisions, selections
from tidemark.operators import growth as g
from tidemark.schemas import EVENT_LOG
from tidemark.session import use_utc
from tidemark.sources.tables import read_table


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event log under its fixed schema."""
    use_utc(spark)
    return read_table(spark, data_dir, "raw_events", EVENT_LOG)


def contribution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.contribution_events(event_log(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.user_activity(event_log(spark, data_dir))


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.month_bounds(g.user_activity(event_log(spark, data_dir)))


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.month_spine(g.user_activity(event_log(spark, data_dir)))


def user_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.user_month_grid(g.user_activity(event_log(spark, data_dir)))


def activity_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.activity_lookback(g.user_activity(event_log(spark, data_dir)))


def growth_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.growth_classification(g.user_activity(event_log(spark, data_dir)))


def sparse_growth_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.sparse_growth_classification(g.user_activity(event_log(spark, data_dir)))


def summary_of_log(events: DataFrame) -> DataFrame:
    """The monthly growth summary of any event log."""
    return g.monthly_growth_summary(g.sparse_growth_classification(g.user_activity(events)))


def monthly_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: per month, new, retained, resurrected and churned
    contributors, monthly active users and the Quick Ratio."""
    return summary_of_log(event_log(spark, data_dir))


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.approx_monthly_active_users(event_log(spark, data_dir))


def month_close_growth_update(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return g.month_close_growth_update(event_log(spark, data_dir), month)


def growth_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.growth_composition(monthly_growth_summary(spark, data_dir))


def quick_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quick_ratio_trend(monthly_growth_summary(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new contributors are active later on."""
    return retention.cohort_retention(g.user_activity(event_log(spark, data_dir)))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk of leaving, for each contributor active just before the last month."""
    return retention.churn_risk(event_log(spark, data_dir))


def contribution_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several contributions of one user in quick succession."""
    return bursts.contribution_bursts(event_log(spark, data_dir))


def growth_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth counts as known when each month ended, and as known now."""
    return revisions.growth_revisions(event_log(spark, data_dir))


def quick_ratio_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's Quick Ratio with the range that chance could explain."""
    return intervals.quick_ratio_interval(monthly_growth_summary(spark, data_dir))


def growth_by_contribution_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated growth counts for every selection of contribution types."""
    return selections.growth_by_selection(selections.monthly_users(event_log(spark, data_dir)))
