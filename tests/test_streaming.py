"""Structured Streaming jobs on small landed topics: lateness, duplicates,
restarts from the checkpoint and replayed batches, checked against the
batch replay of the same topic."""

from __future__ import annotations

import glob
import os
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidemark.operators import windows as win
from tidemark.plans.pages import count_windows
from tidemark.schemas import EVENT_LOG, MESSAGES, WINDOWS
from tidemark.sources.tables import KeyedTable
from tidemark.streaming.pages import PUBLISHED, start_page_ingest
from tidemark.streaming.sources import read_pages, read_topic
from tidemark.streaming.windows import LateRows, start_window_stream

from tests.streams import land_messages, land_pages, message, new_folder

# Four batches with a duplicate, out-of-order, late and months-old events.
BATCHES = [
    [
        message("e0", "ci[bot]", "2024-03-01T08:00:00Z"),
        message("e1", "ana", "2024-06-01T10:00:00Z"),
        message("e2", "ana", "2024-06-01T10:09:59Z"),
        message("e3", "ci[bot]", "2024-06-01T10:10:00Z"),
    ],
    [
        message("e2", "ana", "2024-06-01T10:09:59Z"),
        message("e4", "ben", "2024-06-01T10:05:00Z"),
        message("e5", "ben", "2024-06-01T10:25:00Z"),
    ],
    [message("e6", "cy", "2024-06-01T10:26:00Z")],
    [
        message("e7", "cy", "2024-06-01T10:03:00Z"),
        message("e8", "dee", "2024-06-01T10:12:00Z"),
        message("e9", "dee", "2024-06-01T10:40:00Z"),
        message("e10", "ci[bot]", "2024-04-01T08:00:00Z"),
    ],
]

EXPECTED_WINDOWS = [
    ("2024-03-01 08:00:00", 1, 1),
    ("2024-06-01 10:00:00", 4, 2),
    ("2024-06-01 10:10:00", 2, 2),
    ("2024-06-01 10:20:00", 2, 2),
]


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def window_rows(df):
    return sorted(
        (r.window_start.strftime("%Y-%m-%d %H:%M:%S"), r.total_events, r.unique_active_users)
        for r in df.collect()
    )


def run_windows(spark, topic, windows, checkpoint):
    q = start_window_stream(
        read_topic(spark, topic, max_files_per_trigger=1),
        windows,
        checkpoint,
        exact=True,
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    assert q.exception() is None
    return q


def wait_until(holds, seconds=20):
    """Spark reports a batch's progress a moment after it ends."""
    end = time.monotonic() + seconds
    while not holds():
        assert time.monotonic() < end
        time.sleep(0.1)


def test_window_stream_lateness(spark):
    folder = new_folder(spark, "windows")
    land_messages(f"{folder}/topic", BATCHES)
    windows = KeyedTable(spark, f"{folder}/windows", WINDOWS, ["window_start", "window_end"])
    late = LateRows()
    spark.streams.addListener(late)
    query = run_windows(spark, f"{folder}/topic", windows, f"{folder}/cp")
    assert window_rows(windows.read()) == EXPECTED_WINDOWS
    expected = 2
    wait_until(lambda: late.of(query) == expected)
    spark.streams.removeListener(late)
    topic = spark.read.schema(MESSAGES).parquet(f"{folder}/topic")
    assert window_rows(win.stream_replay(topic, exact=True)) == EXPECTED_WINDOWS
    late = {r.event_id for r in win.late_dropped_messages(topic).collect()}
    assert late == {"e7", "e10"}


def test_window_stream_restart_matches_one_run(spark):
    folder = new_folder(spark, "windows-restart")
    windows = KeyedTable(spark, f"{folder}/windows", WINDOWS, ["window_start", "window_end"])
    land_messages(f"{folder}/topic", BATCHES[:2])
    run_windows(spark, f"{folder}/topic", windows, f"{folder}/cp")
    land_messages(f"{folder}/topic", BATCHES[2:3], first_batch=2, first_id=100)
    run_windows(spark, f"{folder}/topic", windows, f"{folder}/cp")
    land_messages(f"{folder}/topic", BATCHES[3:], first_batch=3, first_id=200)
    run_windows(spark, f"{folder}/topic", windows, f"{folder}/cp")
    assert window_rows(windows.read()) == EXPECTED_WINDOWS
    assert windows.read().count() == windows.read().select("window_start").distinct().count()


PAGE = (
    '[{"id": "1", "type": "PushEvent", "actor": {"id": 7, "login": "ana"},'
    ' "repo": {"name": "new-org/project"}, "payload": {}, "created_at": "2024-06-01T10:00:00Z"},'
    ' {"id": "2", "type": "ForkEvent", "repo": {"name": "new-org/project"},'
    ' "created_at": "2024-06-01T10:01:00Z"}]'
)


def test_raw_page_files(spark):
    from tidemark.streaming.sources import read_page_files

    folder = new_folder(spark, "page-files")
    with open(f"{folder}/page-1.json", "w", encoding="utf-8") as f:
        f.write(PAGE)
    rows = read_page_files(spark, folder).orderBy("event_id").collect()
    assert [(r.event_id, r.actor_login, r.repo_name) for r in rows] == [
        ("1", "ana", "new-org/project"),
        ("2", None, "new-org/project"),
    ]


def test_arrival_time_dedup(spark):
    from tidemark.streaming.pages import dedup_stream

    folder = new_folder(spark, "dedup-stream")
    land_messages(f"{folder}/topic", [BATCHES[0], BATCHES[1]])
    parsed = read_topic(spark, f"{folder}/topic", max_files_per_trigger=1)
    from tidemark.operators.messages import parse_messages

    q = (
        dedup_stream(parse_messages(parsed))
        .writeStream.format("memory")
        .queryName("dedup_arrival")
        .trigger(availableNow=True)
        .option("checkpointLocation", f"{folder}/cp")
        .start()
    )
    q.awaitTermination()
    ids = sorted(r.event_id for r in spark.table("dedup_arrival").collect())
    assert ids == ["e0", "e1", "e2", "e3", "e4", "e5"]


def test_page_ingest_publishes_each_id_once(spark):
    folder = new_folder(spark, "pages")
    t0 = utc("2024-06-01T10:02:00")
    t1 = utc("2024-06-01T10:02:30")
    land_pages(f"{folder}/pages", [(1, t0, 200, PAGE), (2, t0, 304, None)], "a.parquet", 0)
    published = KeyedTable(spark, f"{folder}/topic", PUBLISHED, ["event_id"])

    def run():
        q = start_page_ingest(
            read_pages(spark, f"{folder}/pages", max_files_per_trigger=1),
            published,
            f"{folder}/cp",
            trigger={"availableNow": True},
        )
        q.awaitTermination()
        assert q.exception() is None

    run()
    assert published.read().count() == 2
    # The same page landed again under another name, and an error body.
    land_pages(f"{folder}/pages", [(3, t1, 200, PAGE), (4, t1, 403, '{"message": "rate limited"}')], "b.parquet", 1)
    run()
    rows = published.read().orderBy("event_id").collect()
    assert [(r.event_id, r.page_id, r.position) for r in rows] == [("1", 1, 0), ("2", 1, 1)]
    decoded = spark.read.json(spark.createDataFrame([(r.value,) for r in rows], "value string").rdd.map(lambda r: r.value))
    assert decoded.where(F.col("actor_login").isNull()).count() == 1


def test_live_entry_runs_both_queries(spark):
    from tidemark.streaming.live import run_live, wait_for_any

    folder = new_folder(spark, "live")
    land_messages(f"{folder}/topic", BATCHES)
    events = KeyedTable(spark, f"{folder}/events", EVENT_LOG, ["event_id"])
    windows = KeyedTable(spark, f"{folder}/windows", WINDOWS, ["window_start", "window_end"])
    queries = run_live(
        read_topic(spark, f"{folder}/topic", max_files_per_trigger=1),
        events,
        windows,
        f"{folder}/checkpoints",
        trigger={"availableNow": True},
    )
    for q in queries:
        q.awaitTermination()
    wait_for_any(queries)
    assert events.read().count() == 11
    assert window_rows(windows.read())[1:] == [
        ("2024-06-01 10:00:00", 4, 2),
        ("2024-06-01 10:10:00", 2, 2),
        ("2024-06-01 10:20:00", 2, 2),
    ]


def test_real_stream_matches_replay_on_topic_slice(spark, sf01):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    # The first arrival slots of the topic, each landed as its own batch file.
    table = pq.read_table(os.path.join(sf01, "event_messages.parquet"))
    micros = pc.cast(table["received_at"], "int64")
    slot = pc.divide(micros, 30_000_000)
    slots = sorted(set(slot.to_pylist()))[:30]
    folder = new_folder(spark, "topic-slice")
    os.makedirs(f"{folder}/topic")
    for i, s in enumerate(slots):
        part = table.filter(pc.equal(slot, s)).sort_by("message_id")
        path = f"{folder}/topic/slot-{i:04d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    windows = KeyedTable(spark, f"{folder}/windows", WINDOWS, ["window_start", "window_end"])
    late = LateRows()
    spark.streams.addListener(late)
    query = run_windows(spark, f"{folder}/topic", windows, f"{folder}/cp")
    topic = spark.read.schema(MESSAGES).parquet(f"{folder}/topic")
    assert window_rows(windows.read()) == window_rows(win.stream_replay(topic, exact=True))
    expected = win.late_dropped_messages(topic).count()
    wait_until(lambda: late.of(query) == expected)
    spark.streams.removeListener(late)


def test_windows_of_landed_files_batch_by_batch(spark):
    """One run takes the files in order: late is what earlier files have closed."""
    folder = new_folder(spark, "files-to-windows")
    # Made up: the third message comes a file after its window has ended.
    land_messages(f"{folder}/days", [
        [message("1", "ana", "2026-07-03T10:01:00Z"), message("2", "ana", "2026-07-03T12:00:00Z")],
        [message("3", "bo", "2026-07-03T10:02:00Z"), message("4", "bo", "2026-07-03T12:01:00Z")],
        [message("5", "cy", "2026-07-03T13:00:00Z")],
    ])
    for _ in range(2):  # the second run finds nothing new
        windows = count_windows(spark, f"{folder}/days", folder, files_per_batch=1).read().orderBy("window_start").collect()
        assert [(r.window_start.hour, r.total_events, r.unique_active_users) for r in windows] == [(10, 1, 1), (12, 2, 2)]
