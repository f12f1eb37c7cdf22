"""Malformed input, large pages, hot months and current versions."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.streams import land_messages, land_pages, message, new_folder
from tidemark.functions.events import decode_message, event_time
from tidemark.operators.messages import live_batch_load_counts
from tidemark.operators.pages import flatten_page_events
from tidemark.plans import growth, live, records
from tidemark.plans.pages import pages_to_growth_report, publish_pages, stateful_page_dedup
from tidemark.schemas import API_PAGES, EVENT_LOG, MESSAGES
from tidemark.sources.exports import export_csv, read_current_export
from tidemark.sources.tables import KeyedTable
from tidemark.streaming.pages import messages_of_pages

GOOD = message("7", "ada", "2024-06-01T12:00:00Z")
AT = datetime(2024, 6, 1, tzinfo=timezone.utc)


# Deliberately corrupted texts, made up for this test.
@pytest.mark.parametrize("value", [GOOD + " junk", GOOD + GOOD, GOOD.replace('"', "'"), GOOD[:-1], f"[{GOOD}]", "[1]", "null", "5", "", None])
def test_only_one_whole_object_is_a_message(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(decode_message("value").alias("d")).first().d is None


def test_a_whole_object_is_a_message(spark):
    df = spark.createDataFrame([(" " + GOOD + "\n",), ("{}",)], "value string")
    first, empty = df.select(decode_message("value").alias("d")).collect()
    assert (first.d.event_id, first.d.actor_login) == ("7", "ada")
    assert empty.d is not None and empty.d.event_id is None


def test_time_with_a_line_end_is_no_time(spark):
    df = spark.createDataFrame([("2024-06-01\n",), ("2024-06-01",)], "t string")
    assert [r.t is None for r in df.select(event_time("t").alias("t")).collect()] == [True, False]


def _pages(spark, bodies):
    return spark.createDataFrame([(i, AT, 200, None, b) for i, b in enumerate(bodies)], API_PAGES)


def test_an_odd_element_costs_only_itself(spark):
    event = json.dumps({"id": "1", "type": "PushEvent", "actor": {"login": "ada"}})
    rows = flatten_page_events(_pages(spark, [f"[{event},5,{event}]", f"[{event}] junk", None, "{}"])).orderBy("position").collect()
    assert [(r.page_id, r.position, r.event_id) for r in rows] == [(0, 0, "1"), (0, 1, None), (0, 2, "1")]


def test_long_pages_keep_message_ids_apart(spark):
    bodies = [json.dumps([{"id": f"{p}-{i}"} for i in range(1500)]) for p in range(3)]
    ids = messages_of_pages(_pages(spark, bodies)).select("message_id").distinct()
    assert ids.count() == 4500


def test_pages_of_any_id_are_published_in_order(spark):
    folder = new_folder(spark, "large-page-ids")
    largest = (1 << 63) - 1
    for order, page in enumerate([largest - 1, 5, largest]):
        body = json.dumps([{"id": f"{order}-{i}"} for i in range(3)])
        land_pages(f"{folder}/pages", [(page, AT.replace(hour=order), 200, body)], f"{order}.parquet", order)
        published = publish_pages(spark, f"{folder}/pages", folder)
    rows = published.read().orderBy("message_id").collect()
    assert [r.event_id for r in rows] == [f"{order}-{i}" for order in range(3) for i in range(3)]
    assert len({r.message_id for r in rows}) == 9


def _counted_topic(spark):
    """40 messages of 20 events, and how many rows have been read of them."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    values = [message(str(i % 20), f"user{i}", f"2024-06-01T12:{i:02d}:00Z") for i in range(40)]
    rows = [(i, AT.replace(hour=12, minute=i), value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES).mapInArrow(count, MESSAGES), read


def test_batch_counts_read_each_message_once(spark):
    topic, read = _counted_topic(spark)
    counts = live_batch_load_counts(topic, _events(spark, [5]).withColumn("event_id", F.lit("5"))).collect()
    assert [r.appended for r in counts] == [int(i < 20 and i != 5) for i in range(40)]
    assert read.value == 40


def test_replayed_windows_read_each_message_once(spark, monkeypatch):
    topic, read = _counted_topic(spark)
    monkeypatch.setattr(live, "topic", lambda *_: topic)
    windows = live.window_table(spark, new_folder(spark, "replayed-once"))
    assert live.replay_windows(spark, "", windows) == 2
    assert read.value == 40


def _events(spark, ids):
    return spark.createDataFrame([(f"{i:06d}", "PushEvent", f"user{i}", "o/p", AT, AT) for i in ids], EVENT_LOG)


def test_a_hot_month_has_several_writers(spark):
    folder = new_folder(spark, "hot-month")
    month = ("event_month", F.trunc(F.col("event_created_at").cast("date"), "month"))
    log = KeyedTable(spark, folder, EVENT_LOG, ["event_id"], partition=month, rows_per_writer=100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows meet in one task
    try:
        assert log.insert_if_absent(_events(spark, range(1000))) == 1000
        assert log.insert_if_absent(_events(spark, range(500, 1200))) == 200
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert log.read().count() == 1200
    written = os.listdir(f"{folder}/event_month=2024-06-01")
    assert sum(name.endswith(".parquet") for name in written) > 4


def test_key_range_reaches_the_scan(spark, capsys):
    log = KeyedTable(spark, new_folder(spark, "key-range"), EVENT_LOG, ["event_id"])
    log.insert_if_absent(_events(spark, range(100)))
    log.new_rows(_events(spark, range(10, 20))).explain("formatted")
    assert "GreaterThanOrEqual(event_id,000010)" in capsys.readouterr().out


def test_a_second_export_replaces_the_first(spark):
    root = new_folder(spark, "exports")
    for value in (1, 2):
        df = spark.createDataFrame([(value,)], "n int")
        export_csv(df, root, ["n"])
    assert [r.n for r in read_current_export(spark, root, df.schema).collect()] == [2]


def test_growth_reads_what_the_live_ingest_wrote(spark, sf001):
    folder = new_folder(spark, "live-growth")
    topic = spark.createDataFrame([(1, AT, message("n1", "newcomer", "2026-06-01T12:00:00Z"))], MESSAGES)
    topic.write.parquet(f"{folder}/topic")
    log = live.log_table(spark, sf001, folder)
    live.ingest_topic(spark, f"{folder}/topic", log, folder)
    active = growth.g.user_activity(log.read())
    assert active.where("user_id = 'newcomer'").count() == 1
    assert growth.summary_of_log(log.read()).count() >= growth.monthly_growth_summary(spark, sf001).count()


def _land_topic(spark, name):
    """A folder with an empty log and a topic of more parts than cores, the
    last of which holds nearly all messages."""
    folder = new_folder(spark, name)
    values = [message(str(i), f"user{i % 7}", "2024-06-01T12:00:00Z") for i in range(1000)]
    files = 3 * spark.sparkContext.defaultParallelism
    land_messages(f"{folder}/event_messages.parquet", [[v] for v in values[: files - 1]] + [values[files - 1 :]])
    spark.createDataFrame([], EVENT_LOG).write.parquet(f"{folder}/raw_events.parquet")
    return folder


def _largest_part(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_each_load_of_records_is_dealt_over_the_cores(spark, monkeypatch):
    folder = _land_topic(spark, "uneven-topic")
    loads = []
    monkeypatch.setattr(records, "load_and_publish", lambda messages, *rest: loads.append((messages.count(), _largest_part(messages))))
    spark.conf.set("spark.sql.files.minPartitionNum", 2 * spark.sparkContext.defaultParallelism)  # as many parts as large files have
    try:
        records.contributor_records(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert [n for n, _ in loads] == [1000]
    assert loads[0][1] <= 2 * 1000 / spark.sparkContext.defaultParallelism


def test_messages_are_decoded_before_their_windows_are_replayed(spark, monkeypatch):
    """The replay's stages run at the same time, so they must find them kept."""
    folder, replay, kept = _land_topic(spark, "kept-topic"), live.win.replay_timed, []

    def replay_timed(timed):
        kept.extend(r.numCachedPartitions() == r.numPartitions() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())
        return replay(timed)

    monkeypatch.setattr(live.win, "replay_timed", replay_timed)
    live.replay_windows(spark, folder, live.window_table(spark, folder))
    assert kept and all(kept)


def test_large_page_ids_in_first_appearances(spark):
    folder = new_folder(spark, "large-ids-dedup")
    pages = [(1 << 40, AT, 200, json.dumps([{"id": "a"}, {"id": "b"}])), (5, AT.replace(hour=1), 200, json.dumps([{"id": "b"}, {"id": "c"}]))]
    land_pages(f"{folder}/api_pages.parquet", pages, "0.parquet", 0)
    found = {(r.event_id, r.page_id, r.position) for r in stateful_page_dedup(spark, folder).collect()}
    assert found == {("a", 1 << 40, 0), ("b", 1 << 40, 1), ("c", 5, 1)}


def test_large_page_ids_in_the_growth_report(spark):
    folder = new_folder(spark, "large-ids-report")
    event = {"id": "1", "type": "PushEvent", "actor": {"login": "ada"}, "repo": {"name": "o/p"}, "created_at": "2024-06-01T12:00:00Z"}
    land_pages(f"{folder}/api_pages.parquet", [(1 << 40, AT, 200, json.dumps([event]))], "0.parquet", 0)
    spark.createDataFrame([], EVENT_LOG).write.parquet(f"{folder}/raw_events.parquet")
    assert [(r.activity_month.month, r.new_users) for r in pages_to_growth_report(spark, folder).collect()] == [(6, 1)]
