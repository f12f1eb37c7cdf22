"""The history export: placeholder events for months of past activity.

Each valid history row becomes one ``PushEvent`` at midnight UTC of its
date, under the repository's historical name, with an id hashed from the
raw user and date text, so reloading the same export yields the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import backfill_id, history_date


def checked_history(history: DataFrame) -> DataFrame:
    """History rows with ``reason``: ``missing_user`` (null or empty user,
    checked first), ``bad_date`` (not a real yyyy-m-d date), else null."""
    user = F.col("user_id")
    return history.select(
        "user_id",
        "activity_month",
        F.when(user.isNull() | (user == ""), F.lit("missing_user"))
        .when(history_date("activity_month").isNull(), F.lit("bad_date"))
        .alias("reason"),
    )


def history_rejects(history: DataFrame) -> DataFrame:
    """Rows that cannot become events, each repeat kept, with the reason."""
    return checked_history(history).where(F.col("reason").isNotNull())


def history_to_events(history: DataFrame, repo_name: str, event_type: str = "PushEvent") -> DataFrame:
    """One placeholder event per distinct id over the valid rows."""
    valid = checked_history(history).where(F.col("reason").isNull())
    return valid.select(
        backfill_id("user_id", "activity_month").alias("event_id"),
        F.lit(event_type).alias("event_type"),
        F.col("user_id").alias("actor_login"),
        F.lit(repo_name).alias("repo_name"),
        history_date("activity_month").alias("event_created_at"),
    ).distinct()


def backfill_event_id(history: DataFrame) -> DataFrame:
    """The placeholder id of every distinct (user, date text) pair, valid
    date or not."""
    pairs = history.where(F.col("user_id").isNotNull() & F.col("activity_month").isNotNull())
    return (
        pairs.select("user_id", "activity_month")
        .distinct()
        .withColumn("event_id", backfill_id("user_id", "activity_month"))
    )
