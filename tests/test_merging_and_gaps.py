"""Merged log files, corrected windows and breaks in polling."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tests.streams import land_messages, message, new_folder
from tidemark.operators.feed import feed_gaps
from tidemark.plans import live
from tidemark.schemas import API_PAGES, EVENT_LOG, MESSAGES
from tidemark.session import run_folder


def log_rows(spark, ids):
    """Made-up events over three months."""
    rows = [(f"{i:07}", "PushEvent", f"user{i % 50}", "o/p", dt.datetime(2026, 1 + i % 3, 5), None) for i in ids]
    return spark.createDataFrame(rows, EVENT_LOG)


def test_late_messages_are_found_and_added_up(spark):
    folder = run_folder(spark, "corrections-test")
    message = lambda i, time, actor: (i, dt.datetime(2026, 7, 3), json.dumps({"event_created_at": f"2026-07-03T{time}Z", "actor_login": actor}))
    # Made up: two late messages for a finished window, one for a window never seen.
    loads = [
        [message(1, "10:01:00", "ana"), message(2, "10:02:00", "bo"), message(3, "12:00:00", "ana")],
        [message(4, "10:03:00", "cy"), message(5, "10:04:00", None), message(6, "09:00:00", None), message(7, "12:01:00", "bo")],
    ]
    for rows in loads:
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        corrected = live.correct_windows(spark, f"{folder}/topic", folder).orderBy("window_start").collect()
    assert [(r.window_start.hour, *r[2:]) for r in corrected] == [(9, 0, 1, 1, 0), (10, 2, 2, 4, 3)]
    stored = live.window_table(spark, folder).read().collect()
    assert [(r.window_start.hour, r.total_events) for r in stored] == [(10, 2)]
    accounts = spark.read.parquet(f"{folder}/accounts-*/messages").orderBy("timed").collect()
    assert [tuple(a) for a in accounts] == [(2, 1, 0, 3), (2, 2, 3, 7)]


def test_windows_finished_by_the_batch_before_take_no_more(spark):
    folder = new_folder(spark, "prompt-watermark")
    # Made up: the second batch comes at once, with a message for a window that the first has finished.
    land_messages(f"{folder}/topic", [
        [message("1", "ana", "2026-07-03T10:01:00Z"), message("2", "ana", "2026-07-03T12:00:00Z")],
        [message("3", "bo", "2026-07-03T10:02:00Z"), message("4", "bo", "2026-07-03T12:01:00Z")],
    ])
    corrected = live.correct_windows(spark, f"{folder}/topic", folder).collect()
    assert [(r.window_start.hour, *r[2:]) for r in corrected] == [(10, 1, 1, 2, 2)]


def gaps(pages):
    """The same rule, one page after another."""
    seen, last, newest, found = set(), None, None, []
    time = lambda text: dt.datetime.fromisoformat(text[:-1]) if text and text.endswith("Z") else None
    for page, fetched, status, _, body in sorted(pages, key=lambda p: (p[1], p[0])):
        events = json.loads(body) if status == 200 and body and body.startswith("[") else []
        ids = {e["id"] for e in events} - {None}
        if not ids:
            continue
        times = [t for t in (time(e["created_at"]) for e in events) if t]
        if last and not ids & seen:
            found.append((page, fetched, last, newest, min(times, default=None)))
        seen, last, newest = seen | ids, fetched, max([newest, *times] if newest else times, default=None)
    return found


def test_gaps_against_one_page_after_another(spark):
    rng, start, pages = random.Random(6), dt.datetime(2026, 7, 1), []
    for i in range(150):
        newest = i * 4 + rng.choice([0, 0, 0, 40])
        events = [{"id": str(newest - k) if rng.random() < 0.95 else None, "created_at": rng.choice(["2026-07-01T%02d:00:00Z" % rng.randint(0, 23), "bad"])} for k in range(rng.randint(0, 6))]
        body = rng.choice([json.dumps(events)] * 8 + [None, '{"message": "rate limited"}'])
        pages.append((i, start + dt.timedelta(hours=rng.choice([i, i, i + 1])), rng.choice([200] * 9 + [304]), None, body))
    pages += [(900 + i, start + dt.timedelta(days=30), 200, None, p[4]) for i, p in enumerate(pages[:3])]  # landed again
    found = feed_gaps(spark.createDataFrame(pages, API_PAGES).repartition(4))
    assert sorted(tuple(r) for r in found.collect()) == sorted(gaps(pages)) != []
    assert feed_gaps(spark.createDataFrame([], API_PAGES)).collect() == []
