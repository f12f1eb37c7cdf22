"""Whole-table outputs that replace each other.

Each write goes to a folder of its own, named by its UTC time. The newest
complete one is current; readers find it with ``current_version``. Older
versions stay as they are, so nobody reads half of one and half of another.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def new_version(root: str, kind: str) -> str:
    """The folder for a new version of ``kind`` under ``root``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/{kind}-{stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str, kind: str) -> str:
    """The folder of the newest version. Files become visible when a write
    commits, so a version still being written doesn't count."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{kind}-*")
    folder = F.regexp_extract("path", rf"^(.*/{kind}-[0-9]{{8}}T[0-9]+Z-[0-9a-f]+)/", 1)
    return files.select(F.max(folder)).first()[0]
