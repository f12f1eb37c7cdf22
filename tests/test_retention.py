"""Churn estimates: what they may depend on, and bursts over long spans."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidemark.operators.bursts import contribution_bursts
from tidemark.operators.retention import churn_risk
from tidemark.plans.growth import event_log


def test_churn_risk(spark, sf01):
    log = event_log(spark, sf01)
    risk = lambda events: {r.user_id: (round(r.churn_probability, 9), r.churned) for r in churn_risk(events).collect()}
    found = risk(log)
    assert found and all(0 <= p <= 1 for p, _ in found.values())
    last = log.where(F.col("event_type") == "PushEvent").select(F.max(F.trunc("event_created_at", "month"))).first()[0]
    # of the last month only one event stays: the estimates don't move
    in_last = F.trunc("event_created_at", "month") == F.lit(last)
    one = log.where(in_last & (F.col("event_type") == "PushEvent") & ~F.col("actor_login").contains("[bot]")).orderBy("event_id").limit(1)
    fewer = risk(log.where(~in_last).unionByName(one))
    assert {u: p for u, (p, _) in fewer.items()} == {u: p for u, (p, _) in found.items()}
    assert sum(c for _, c in fewer.values()) >= len(fewer) - 1
    assert risk(log.limit(0)) == {}


def test_bursts(spark):
    start = datetime(2024, 1, 31, 23, 55, tzinfo=timezone.utc)
    minutes = {"a": [0, 10, 20, 30.5], "b": [0, 0], "c": [5], "d": [9 * i for i in range(300)]}
    rows = [(f"{u}{i}", "PushEvent" if i else "IssueCommentEvent", u, "o/r", start + timedelta(minutes=m)) for u, ms in minutes.items() for i, m in enumerate(ms)]
    rows.append(("bf_1", "PushEvent", "c", "o/r", start + timedelta(minutes=6)))
    events = spark.createDataFrame(rows, "event_id string, event_type string, actor_login string, repo_name string, event_created_at timestamp")
    found = {(r.user_id, r.events, r.comments_and_reviews, r.burst_end - r.burst_start) for r in contribution_bursts(events).collect()}
    assert found == {("a", 3, 1, timedelta(minutes=20)), ("b", 2, 1, timedelta(0)), ("d", 300, 1, timedelta(minutes=9 * 299))}
