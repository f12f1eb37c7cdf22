"""Counts from sketches, stored records and chance intervals against plain
recomputations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.events import CONTRIBUTION_TYPES
from tidemark.operators import growth as g
from tidemark.operators.intervals import ratio_bounds
from tidemark.operators.selections import growth_by_selection, monthly_users
from tidemark.operators.spans import active_users_by_span, window_sketches
from tidemark.plans import growth, live, records
from tidemark.plans.growth import event_log, summary_of_log
from tidemark.schemas import EVENT_LOG, MESSAGES


def near(found, exact, part=0.15):
    return abs(found - exact) <= max(1, part * exact)


def test_distinct_actors_of_every_span(spark, sf01):
    timed = live.parse_messages(spark, sf01).where("event_created_at is not null").select("event_created_at", "actor_login").collect()
    last_end = max(r.event_created_at for r in timed).replace(second=0, microsecond=0)
    last_end += dt.timedelta(minutes=10 - last_end.minute % 10)
    events, actors = defaultdict(int), defaultdict(set)
    for at, actor in timed:
        hour = at.replace(minute=0, second=0, microsecond=0)
        keys = [("hour", hour), ("day", hour.replace(hour=0))] + [("last_day", last_end - dt.timedelta(days=1))] * (at >= last_end - dt.timedelta(days=1))
        for key in keys:
            events[key] += 1
            actors[key] |= {actor} - {None}
    found = live.active_users_by_span(spark, sf01).collect()
    assert {(r.span, r.span_start): r.total_events for r in found} == events
    assert all(near(r.unique_active_users, len(actors[r.span, r.span_start])) for r in found)
    assert all(r.span_end - r.span_start == dt.timedelta(hours=1 if r.span == "hour" else 24) for r in found)


def test_spans_of_many_and_of_no_actors(spark):
    # Made up: 3,000 actors who each post twice, in different windows.
    at = dt.datetime(2026, 7, 3)
    value = '{{"event_created_at": "2026-07-03T{:02}:{:02}:00Z", "actor_login": {}}}'
    rows = [(2 * i + j, at, value.format(5 + j, i % 60, f'"a{i}"')) for i in range(3000) for j in range(2)]
    rows.append((9999, at, value.format(9, 0, "null")))
    spans = active_users_by_span(window_sketches(spark.createDataFrame(rows, MESSAGES))).collect()
    counts = {(r.span, r.span_start.hour): (r.total_events, r.unique_active_users) for r in spans}
    assert counts["hour", 9] == (1, 0)
    assert all(near(counts[key][1], 3000) for key in [("hour", 5), ("hour", 6), ("day", 0), ("last_day", 9)])
    assert counts["day", 0][0] == 6001
    assert active_users_by_span(window_sketches(spark.createDataFrame([], MESSAGES))).collect() == []


def test_every_selection_of_types_is_exact_for_few_users(spark, sf001):
    log = event_log(spark, sf001).cache()
    found = defaultdict(list)
    for r in growth_by_selection(monthly_users(log)).collect():
        found[r.event_types].append(tuple(r)[1:])
    assert len(found) == 31
    for types in [CONTRIBUTION_TYPES, ["PushEvent"], ["IssuesEvent", "PullRequestReviewEvent"], CONTRIBUTION_TYPES[1:4]]:
        summary = summary_of_log(log.where(F.col("event_type").isin(types))).collect()
        assert sorted(found["+".join(sorted(types))]) == [tuple(r)[:5] for r in summary]


def test_estimates_for_many_users(spark):
    rng = random.Random(4)
    rows = [(f"{m}-{u}", "PushEvent", f"u{u}", "o/p", dt.datetime(2026, m, 3), dt.datetime(2026, 7, 1)) for m in (1, 2, 3, 5) for u in range(20_000) if rng.random() < 0.4]
    log = spark.createDataFrame(rows, EVENT_LOG)
    exact = {r.activity_month: r for r in summary_of_log(log).collect()}
    found = [r for r in growth_by_selection(monthly_users(log, 12), 12).collect() if r.event_types == "PushEvent"]
    assert {r.activity_month for r in found} == exact.keys()
    for r in found:
        before = exact.get(r.activity_month.replace(month=max(1, r.activity_month.month - 1)))
        size = max(exact[r.activity_month].active_users, before.active_users)
        assert all(abs(a - b) <= max(3, 0.1 * size) for a, b in zip(tuple(r)[2:], tuple(exact[r.activity_month])[1:5]))


def test_interval_equals_drawing_users_and_covers_the_truth():
    rng = np.random.default_rng(3)
    users = np.array([1] * 40 + [2] * 25 + [0] * 300)  # made up: gained, churned, neither
    drawn = [rng.choice(users, len(users)) for _ in range(4000)]
    low, high = np.quantile([(d == 1).sum() / (d == 2).sum() for d in drawn], [0.025, 0.975])
    found = ratio_bounds(40, 25, 365)
    assert found == pytest.approx((low, high), rel=0.06)
    months = rng.multinomial(365, [40 / 365, 25 / 365, 300 / 365], size=400)
    covered = [a <= 40 / 25 <= b for a, b in (ratio_bounds(int(m[0]), int(m[1]), 365, draws=2000) for m in months)]
    assert 0.91 <= np.mean(covered) <= 0.99


def test_intervals_of_a_log(spark, sf001):
    found = growth.quick_ratio_interval(spark, sf001).collect()
    summary = growth.monthly_growth_summary(spark, sf001).collect()
    assert [r[:2] for r in found] == [(s.activity_month, s.quick_ratio) for s in summary]
    assert all((r.lower, r.upper) == (None, None) if r.quick_ratio is None else 0 <= r.lower <= r.quick_ratio <= r.upper for r in found)
