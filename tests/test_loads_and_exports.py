"""History backfill, exports, encoding, the partitioned log and the live
views, on small rows built here and on the test tables."""

from __future__ import annotations

import glob
import os
from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators import history as hist
from tidemark.operators import messages as msg
from tidemark.operators import windows as win
from tidemark.plans import exports, growth, history, live
from tidemark.plans.history import HISTORICAL_REPO_NAME, backfill
from tidemark.schemas import EVENT_LOG, HISTORY
from tidemark.sources.exports import export_csv, read_csv_export, read_history_csv
from tidemark.sources.tables import KeyedTable

from tests.conftest import  rows_of
from tests.streams import new_folder

HISTORY_CSV = (
    "activity_month,note,user_id\n"
    "2024-01-01,first,ana\n"
    "2024-01-01,exact repeat,ana\n"
    "2024-1-1,unpadded,ana\n"
    "2024-01-15,mid-month,ben\n"
    "2024-02-01,non-ASCII,zoë\n"
    "2024-02-30,bad date,cy\n"
    "2024-02-01,no user,\n"
)


def test_history_csv_to_events(spark):
    folder = new_folder(spark, "history")
    with open(f"{folder}/history.csv", "w", encoding="utf-8") as f:
        f.write(HISTORY_CSV)
    rows = read_history_csv(spark, f"{folder}/history.csv")
    events = hist.history_to_events(rows, "old-org/project")
    got = {(r.event_id, r.actor_login, r.event_created_at) for r in events.collect()}
    assert got == {
        ("bf_82e26b9a839faadf", "ana", datetime(2024, 1, 1)),
        ("bf_2f5ce252511b179f", "ana", datetime(2024, 1, 1)),
        ("bf_2772f93ea0f65aca", "ben", datetime(2024, 1, 15)),
        ("bf_fc3cae9b340e2d66", "zoë", datetime(2024, 2, 1)),
    }
    rejects = {(r.user_id, r.reason) for r in hist.history_rejects(rows).collect()}
    assert rejects == {("cy", "bad_date"), (None, "missing_user")}

    log = KeyedTable(spark, f"{folder}/events", EVENT_LOG, ["event_id"])
    first = backfill(spark, rows, log, folder).first()
    assert (first.prepared, first.rejected, first.inserted, first.total) == (5, 2, 4, 4)
    second = backfill(spark, rows, log, folder).first()
    assert (second.inserted, second.total) == (0, 4)


def test_history_validity_edges(spark):
    # Made-up rows: blank-padded dates and logins, month names, impossible days.
    rows = spark.createDataFrame(
        [(" ana", "2024-03-01"), ("ana", " 2024-03-01"), ("ana", "Jan 2024"), ("ana", "2023-02-29"),
         ("ana", "2024-02-29"), ("", "2024-03-01"), ("  ", "2024-03-01"), ("ana", None)],
        HISTORY,
    )
    got = {(r.user_id, r.activity_month): r.reason for r in hist.checked_history(rows).collect()}
    assert got[(" ana", "2024-03-01")] is None
    assert got[("ana", " 2024-03-01")] == "bad_date"
    assert got[("ana", "Jan 2024")] == "bad_date"
    assert got[("ana", "2023-02-29")] == "bad_date"
    assert got[("ana", "2024-02-29")] is None
    assert got[("", "2024-03-01")] == "missing_user"
    assert got[("  ", "2024-03-01")] is None
    assert got[("ana", None)] == "bad_date"


def test_backfill_job_reports_whole_export(spark, odd):
    counts = history.backfill_load_counts(spark, odd).first()
    rows = history.history_rows(spark, odd).count()
    assert counts.prepared + counts.rejected == rows
    assert counts.inserted <= counts.prepared
    assert counts.total == live.event_log(spark, odd).count() + counts.inserted


def test_growth_export_dialect(spark, sf001):
    folder = new_folder(spark, "export")
    back = exports.export_growth_csv(spark, sf001, f"{folder}/growth")
    assert sorted(rows_of(back)) == sorted(rows_of(growth.monthly_growth_summary(spark, sf001)))
    files = glob.glob(f"{folder}/growth/export-*/*.csv")
    assert len(files) == 1
    raw = open(files[0], "rb").read()
    lines = raw.split(b"\r\n")
    assert lines[0] == b"activity_month,new_users,retained_users,resurrected_users,churned_users,active_users,quick_ratio"
    assert b"E-" not in raw and b"\n" not in raw.replace(b"\r\n", b"")
    months = [line.split(b",")[0] for line in lines[1:] if line]
    assert months == sorted(months)


def test_small_ratios_stay_plain_decimals(spark):
    folder = new_folder(spark, "export-small")
    df = spark.createDataFrame([(1, 1 / 3000), (2, None), (3, 2.0), (4, 0.0)], "k int, q double")
    written = export_csv(df, folder, ["k"])
    text = open(glob.glob(f"{written}/*.csv")[0], encoding="utf-8").read()
    assert "E" not in text
    back = read_csv_export(spark, written, df.schema)
    assert [r.q for r in back.orderBy("k").collect()] == [1 / 3000, None, 2.0, 0.0]


def test_a_new_export_leaves_the_previous_one(spark, sf001):
    folder = new_folder(spark, "export-twice")
    exports.export_growth_csv(spark, sf001, folder)
    exports.export_growth_csv(spark, sf001, folder)
    written = sorted(glob.glob(f"{folder}/export-*"))
    assert len(written) == 2
    assert all(len(glob.glob(f"{w}/*.csv")) == 1 for w in written)


def test_window_export_cuts_fractions(spark, sf001):
    folder = new_folder(spark, "export-windows")
    back = exports.export_windows_csv(spark, sf001, f"{folder}/w")
    stored = live.stored_windows(spark, sf001).withColumn(
        "computed_at", F.date_trunc("second", "computed_at")
    )
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_encoded_messages_decode_to_the_same_event(spark, odd):
    log = live.event_log(spark, odd)
    encoded = msg.encode_messages(log)
    as_topic = encoded.select(
        F.monotonically_increasing_id().alias("message_id"),
        F.current_timestamp().alias("received_at"),
        "value",
        "event_id",
    )
    parsed = msg.parse_messages(as_topic.drop("event_id"))
    original = log.select("event_id", "event_type", "actor_login", "repo_name", "event_created_at")
    back = parsed.select("event_id", "event_type", "actor_login", "repo_name", "event_created_at")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def open_sql(name):
    from tidemark.plans import expected_sql

    return expected_sql(name)


def _n(v):
    from tests.conftest import _norm

    return _norm(v)


def test_merge_timeline_is_one_row_per_id(spark, odd):
    from tidemark.plans import timeline

    merged = timeline.merge_timeline(spark, odd)
    assert merged.count() == merged.select("event_id").distinct().count()
    stored = live.event_log(spark, odd)
    assert stored.exceptAll(merged).count() == 0
    backfilled = history.history_to_events(spark, odd).join(stored.select("event_id"), "event_id", "left_anti")
    assert backfilled.select("event_id").exceptAll(merged.select("event_id")).count() == 0
    assert HISTORICAL_REPO_NAME in {r.repo_name for r in merged.select("repo_name").distinct().collect()}
