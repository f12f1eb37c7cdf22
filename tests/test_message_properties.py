"""Message decoding and validation against a brute-force decoder written
with Python's json module, on generated messages."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.messages import decoded
from tidemark.schemas import MESSAGES

FIELDS = ["event_id", "event_type", "actor_login", "repo_name", "event_created_at"]
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$")

# Made-up times: valid forms with offsets and fractions, and broken ones.
TIMES = [
    "2026-07-03T11:53:10Z", "2026-07-03T11:53:10+02:00", "2026-07-03T11:53:10-05:00",
    "2026-07-03 11:53:10", "2026-07-03", "2026-07-03T11:53:10.25Z", "2024-02-29T00:00:00Z",
    "2023-02-29T00:00:00Z", "2026-13-01T00:00:00Z", "07/14/2026 10:00", "nope", "", " 2026-07-03",
    "2026-07-03T11:53Z", "2024-1-1",
]
texts = st.sampled_from(["41000000001", "PushEvent", "ana", "Quillon-Vance", " zoë ", "", "o/p", "ci[bot]"])
field_value = st.one_of(texts, st.integers(0, 10**12), st.none())
objects = st.dictionaries(
    st.sampled_from(FIELDS + ["extra"]),
    field_value,
).map(lambda d: d)
timed_objects = st.builds(
    lambda d, t, keep: {**d, "event_created_at": t} if keep else d,
    objects,
    st.sampled_from(TIMES),
    st.booleans(),
)
# Made-up broken values: truncated JSON, arrays, scalars, empty text.
raw = st.one_of(
    timed_objects.map(json.dumps),
    timed_objects.map(lambda d: json.dumps(d)[: max(1, len(json.dumps(d)) // 2)]),
    st.sampled_from(["[1, 2]", "42", '"text"', "", "{bad", "null"]),
    st.none(),
)


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def brute_force(value):
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 5 + ("not_json",)
    fields = [as_text(obj.get(k)) for k in FIELDS]
    created = fields[4]
    when = None
    if created is not None and ISO.match(created):
        try:
            t = datetime.fromisoformat(created.replace("Z", "+00:00"))
            when = (t if t.tzinfo else t.replace(tzinfo=timezone.utc)).astimezone(timezone.utc).replace(tzinfo=None)
        except ValueError:
            when = None
    if any(f is None for f in fields):
        reason = "missing_field"
    elif when is None:
        reason = "bad_time"
    else:
        reason = None
    return tuple(fields[:4]) + (when, reason)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(raw, min_size=1, max_size=40))
def test_decode_matches_brute_force(spark, values):
    rows = [(i, datetime(2026, 7, 1), v) for i, v in enumerate(values)]
    df = decoded(spark.createDataFrame(rows, MESSAGES)).orderBy("message_id")
    got = [
        (r.event_id, r.event_type, r.actor_login, r.repo_name, r.event_created_at, r.reason)
        for r in df.collect()
    ]
    assert got == [brute_force(v) for v in values]


def test_only_whole_objects_count_and_numbers_keep_their_text(spark):
    good = '{"event_id": 5.10, "event_type": 1e3, "actor_login": "say \\"event_id\\": 7,", "repo_name": -0.50, "event_created_at": "2026-07-03"}'
    # Made up to be broken in ways that a lenient reader accepts.
    broken = [good + ',"x":2', good + ", {}", good + '],"x":[1', good + '],"end":1}', good + '},"end":1}', good + " {}", "[" + good + "]", good[:-1]]
    rows = [(i, datetime(2026, 7, 1), v) for i, v in enumerate([good, " \n" + good + " ", *broken])]
    found = decoded(spark.createDataFrame(rows, MESSAGES)).orderBy("message_id").collect()
    fields = ("5.10", "1e3", 'say "event_id": 7,', "-0.50", None)
    assert [(r.event_id, r.event_type, r.actor_login, r.repo_name, r.reason) for r in found[:2]] == [fields] * 2
    assert [(r.value, r.reason) for r in found[2:]] == [(v, "not_json") for v in broken]
