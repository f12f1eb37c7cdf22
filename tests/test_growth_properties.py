"""Random small logs against a brute-force statement of the status rule,
and the invariance of the summary under repeats and reordering."""

from __future__ import annotations

from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions.events import CONTRIBUTION_TYPES
from tidemark.operators import growth as g
from tidemark.plans.growth import summary_of_log
from tidemark.schemas import EVENT_LOG

# Made-up logins: case variants, bots in any case and position, look-alikes.
LOGINS = ["ana", "Ana", "ben", "robot", "ci[bot]", "x[BOT]y", "bot-o-matic", "zoë"]
TYPES = CONTRIBUTION_TYPES + ["WatchEvent", "ForkEvent"]
MONTHS = [date(2024, m, 1) for m in range(1, 13)] + [date(2025, 1, 1), date(2025, 2, 1)]

events = st.lists(
    st.tuples(st.sampled_from(TYPES), st.sampled_from(LOGINS), st.sampled_from(MONTHS), st.integers(1, 28)),
    min_size=0,
    max_size=25,
)


def spine_of(first, last):
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def brute_force(rows):
    active = {
        (login, month)
        for kind, login, month, _ in rows
        if kind in CONTRIBUTION_TYPES and "[bot]" not in login.lower()
    }
    if not active:
        return {}
    spine = spine_of(min(m for _, m in active), max(m for _, m in active))
    out = {}
    for user in {u for u, _ in active}:
        for i, month in enumerate(spine):
            now = (user, month) in active
            last = None if i == 0 else (user, spine[i - 1]) in active
            before = None if i == 0 else any((user, spine[j]) in active for j in range(i))
            if now and not before:
                status = "new"
            elif now and last:
                status = "retained"
            elif now and before:
                status = "resurrected"
            elif not now and last:
                status = "churned"
            else:
                status = None
            out[(user, month)] = (int(now), status)
    return out


def as_log(spark, rows):
    data = [
        (f"e{i}", kind, login, "o/p", datetime(m.year, m.month, day, 12), datetime(2025, 3, 1))
        for i, (kind, login, m, day) in enumerate(rows)
    ]
    return spark.createDataFrame(data, EVENT_LOG)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_dense_and_sparse_match_brute_force(spark, rows):
    activity = g.user_activity(as_log(spark, rows))
    want = brute_force(rows)
    dense = {(r.user_id, r.activity_month): (r.is_active, r.status) for r in g.growth_classification(activity).collect()}
    assert dense == want
    sparse = {(r.user_id, r.activity_month): r.status for r in g.sparse_growth_classification(activity).collect()}
    assert sparse == {k: v[1] for k, v in want.items() if v[1] is not None}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events.filter(lambda r: len(r) > 0))
def test_summary_ignores_repeats_and_order(spark, rows):
    once = summary_of_log(as_log(spark, rows)).collect()
    twice = summary_of_log(as_log(spark, list(reversed(rows)) + rows)).collect()
    assert once == twice
    want = brute_force(rows)
    assert sum(r.new_users for r in once) == len({u for u, _ in want})
