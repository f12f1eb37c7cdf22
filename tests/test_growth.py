"""Growth accounting: a hand-made log with known answers, the DuckDB
statement of each query over the test tables, and the laws of the summary."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.operators import growth as g
from tidemark.operators import reports
from tidemark.plans import growth as jobs
from tidemark.schemas import EVENT_LOG

from tests.conftest import rows_of

# A small log: case variants, a bot in capitals, a login that merely
# contains "bot", a non-contribution type, and a gap of several months.
LOG = [
    ("g01", "PushEvent", "ana", "old-org/project", "2024-01-03 09:00:00"),
    ("g02", "IssuesEvent", "ana", "old-org/project", "2024-01-20 09:00:00"),
    ("g03", "PullRequestEvent", "ben", "old-org/project", "2024-01-31 23:59:59"),
    ("g04", "PushEvent", "Deploy[BOT]x", "old-org/project", "2024-01-10 09:00:00"),
    ("g05", "IssueCommentEvent", "ana", "old-org/project", "2024-02-01 00:00:00"),
    ("g06", "PullRequestReviewEvent", "cy", "old-org/project", "2024-02-29 12:00:00"),
    ("g07", "PushEvent", "eve", "old-org/project", "2024-02-10 12:00:00"),
    ("g08", "PushEvent", "ana", "new-org/project", "2024-03-05 12:00:00"),
    ("g09", "PushEvent", "ben", "new-org/project", "2024-03-06 12:00:00"),
    ("g10", "WatchEvent", "dee", "new-org/project", "2024-05-15 12:00:00"),
    ("g11", "PushEvent", "cy", "new-org/project", "2024-07-01 12:00:00"),
    ("g12", "PushEvent", "robot", "new-org/project", "2024-07-02 12:00:00"),
    ("g13", "PushEvent", "Ana", "new-org/project", "2024-07-03 12:00:00"),
    ("g14", "PushEvent", "ci[bot]", "new-org/project", "2024-08-01 12:00:00"),
]

EXPECTED_SUMMARY = [
    ("2024-01-01", 2, 0, 0, 0, 2, None),
    ("2024-02-01", 2, 1, 0, 1, 3, 2.0),
    ("2024-03-01", 0, 1, 1, 2, 2, 0.5),
    ("2024-04-01", 0, 0, 0, 2, 0, 0.0),
    ("2024-07-01", 2, 0, 1, 0, 3, None),
]


def make_log(spark, rows):
    data = [r[:4] + (datetime.fromisoformat(r[4]), datetime(2024, 9, 1)) for r in rows]
    return spark.createDataFrame(data, EVENT_LOG)


def summary_rows(df):
    return [
        (r.activity_month.isoformat(), r.new_users, r.retained_users, r.resurrected_users,
         r.churned_users, r.active_users, r.quick_ratio)
        for r in df.collect()
    ]


def test_small_log_summary(spark):
    log = make_log(spark, LOG)
    assert summary_rows(jobs.summary_of_log(log)) == EXPECTED_SUMMARY


def test_small_log_dense_panel(spark):
    activity = g.user_activity(make_log(spark, LOG))
    assert activity.count() == 10
    dense = g.growth_classification(activity)
    assert dense.count() == 42
    got = {(r.user_id, r.activity_month.month): r.status for r in dense.where("status is not null").collect()}
    assert got == {
        ("ana", 1): "new", ("ana", 2): "retained", ("ana", 3): "retained", ("ana", 4): "churned",
        ("ben", 1): "new", ("ben", 2): "churned", ("ben", 3): "resurrected", ("ben", 4): "churned",
        ("cy", 2): "new", ("cy", 3): "churned", ("cy", 7): "resurrected",
        ("eve", 2): "new", ("eve", 3): "churned",
        ("robot", 7): "new", ("Ana", 7): "new",
    }


def test_late_event_rewrites_history(spark):
    late = LOG + [("g15", "PushEvent", "cy", "old-org/project", "2024-01-20 00:00:00")]
    rows = summary_rows(jobs.summary_of_log(make_log(spark, late)))
    assert rows[0] == ("2024-01-01", 3, 0, 0, 0, 3, None)
    assert rows[1] == ("2024-02-01", 1, 2, 0, 1, 3, 1.0)
    trend = reports.quick_ratio_trend(jobs.summary_of_log(make_log(spark, late)))
    assert trend.where("activity_month = '2024-02-01'").first().direction == "break_even"


def test_empty_and_bots_only(spark):
    bots = make_log(spark, [LOG[3], LOG[13], LOG[9]])
    assert jobs.summary_of_log(bots).count() == 0
    assert g.growth_classification(g.user_activity(bots)).count() == 0
    assert g.month_spine(g.user_activity(bots)).count() == 0
    bounds = g.month_bounds(g.user_activity(bots)).first()
    assert bounds.min_month is None and bounds.max_month is None


def test_sparse_equals_dense_without_nulls(spark, sf01):
    activity = g.user_activity(jobs.event_log(spark, sf01))
    dense = g.growth_classification(activity).where("status is not null").drop("is_active")
    sparse = g.sparse_growth_classification(activity)
    assert dense.exceptAll(sparse).count() == 0
    assert sparse.exceptAll(dense).count() == 0


def test_summary_laws(spark, sf01):
    log = jobs.event_log(spark, sf01)
    summary = summary_rows(jobs.summary_of_log(log))
    by_month = {r[0]: r for r in summary}
    spine = [r.activity_month.isoformat() for r in g.month_spine(g.user_activity(log)).collect()]
    zero = (None, 0, 0, 0, 0, 0, None)
    for m, nxt in zip(spine, spine[1:]):
        a, b = by_month.get(m, zero), by_month.get(nxt, zero)
        assert a[5] == b[2] + b[4]
    users = g.user_activity(log).select("user_id").distinct().count()
    assert sum(r[1] for r in summary) == users
    doubled = log.unionByName(log).orderBy(F.rand(7))
    assert summary_rows(jobs.summary_of_log(doubled)) == summary


def test_month_close_matches_full(spark, sf01):
    log = jobs.event_log(spark, sf01)
    full = g.growth_classification(g.user_activity(log)).where("status is not null")
    for month in [None, "2025-03-01", "2024-01-01"]:
        got = g.month_close_growth_update(log, month)
        target = got.select(F.max("activity_month")).first()[0] if month is None else month
        want = full.where(F.col("activity_month") == F.lit(str(target)).cast("date")).drop("is_active")
        assert sorted(rows_of(got)) == sorted(rows_of(want))
    assert g.month_close_growth_update(log, "2031-01-01").count() == 0


def test_approx_active_users_within_error(spark, sf01):
    log = jobs.event_log(spark, sf01)
    approx = {r.activity_month: r.active_users for r in g.approx_monthly_active_users(log).collect()}
    exact = {r.activity_month: r.active_users for r in jobs.summary_of_log(log).collect() if r.active_users}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= max(0.15 * n, 1)


def test_common_operators(spark):
    from tidemark.operators.common import dedup, split_valid, stamp

    # Made-up rows: a missing login and a repeated key with two versions.
    df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 1, "y"), ("b", 5, None)], "k string, n int, login string"
    )
    valid, rejected = split_valid(df, ["k", "login"])
    assert valid.count() == 2 and rejected.first().k == "b"
    kept = {r.k: (r.n, r.login) for r in dedup(df, ["k"], ["n"]).collect()}
    assert kept == {"a": (1, "y"), "b": (5, None)}
    fixed = stamp(df, "loaded_at", datetime(2024, 1, 1))
    assert {r.loaded_at for r in fixed.collect()} == {datetime(2024, 1, 1)}


def test_month_close_every_month(spark, sf001):
    log = jobs.event_log(spark, sf001)
    activity = g.user_activity(log)
    full = {
        (r.user_id, r.activity_month, r.status)
        for r in g.sparse_growth_classification(activity).collect()
    }
    months = [r.activity_month for r in g.month_spine(activity).collect()]
    for month in months:
        got = {(r.user_id, r.activity_month, r.status) for r in g.month_close_growth_update(log, str(month)).collect()}
        assert got == {row for row in full if row[1] == month}
