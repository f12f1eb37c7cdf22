"""Helpers that land small topics and page folders, one file per batch."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

BASE_ARRIVAL = datetime(2024, 6, 1, 12, 0, 0, tzinfo=timezone.utc)


def new_folder(spark, name: str) -> str:
    root = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="run-")
    root = root.replace("file:", "")
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)


def message(event_id, actor, created, event_type="PushEvent", repo="o/p"):
    return json.dumps(
        {
            "event_id": event_id,
            "event_type": event_type,
            "actor_login": actor,
            "repo_name": repo,
            "event_created_at": created,
        }
    )


def land_messages(folder: str, batches: list[list[str]], first_batch: int = 0, first_id: int = 1) -> int:
    """Write each batch of message values as its own file, in a 30-second
    arrival slot of its own, with rising modification times. Returns the
    next message id."""
    os.makedirs(folder, exist_ok=True)
    mid = first_id
    for offset, values in enumerate(batches):
        b = first_batch + offset
        arrival = BASE_ARRIVAL + timedelta(seconds=30 * b + 1)
        table = pa.table(
            {
                "message_id": pa.array(range(mid, mid + len(values)), pa.int64()),
                "received_at": pa.array([arrival] * len(values), pa.timestamp("us", tz="UTC")),
                "value": pa.array(values, pa.string()),
            }
        )
        mid += len(values)
        path = os.path.join(folder, f"batch-{b:05d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + b * 10
        os.utime(path, (stamp, stamp))
    return mid


def land_pages(folder: str, pages: list[tuple[int, datetime, int, str | None]], name: str, order: int) -> None:
    """Write API pages (page_id, fetched_at, http_status, body) as one file."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "page_id": pa.array([p[0] for p in pages], pa.int64()),
            "fetched_at": pa.array([p[1] for p in pages], pa.timestamp("us", tz="UTC")),
            "http_status": pa.array([p[2] for p in pages], pa.int32()),
            "etag": pa.array([None] * len(pages), pa.string()),
            "body": pa.array([p[3] for p in pages], pa.string()),
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    stamp = 1_700_000_000 + order * 10
    os.utime(path, (stamp, stamp))
