"""Landed API pages: flatten to event appearances, keep each id's first.

Only the fields a message needs are declared, so the JSON reader skips
payloads, URLs and ids without building them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tidemark.functions.events import number_texts, whole_json
from tidemark.schemas import PAGE_EVENT

MESSAGE_COLUMNS = ["event_id", "event_type", "actor_login", "repo_name", "event_created_at"]


def flatten_page_events(pages: DataFrame) -> DataFrame:
    """One row per element of each 200 page whose body is a JSON array:
    page_id, fetched_at, position and the five message fields as text."""
    # each element is decoded on its own, so an odd one costs only itself
    elements = whole_json(number_texts("body", ["id", "type", "login", "name", "created_at"]), ArrayType(StringType()))
    texts = pages.where(F.col("http_status") == 200).select(
        "page_id", "fetched_at", F.posexplode(elements).alias("position", "element")
    )
    exploded = texts.select("page_id", "fetched_at", "position", F.from_json("element", PAGE_EVENT).alias("e"))
    return exploded.select(
        "page_id",
        "fetched_at",
        "position",
        F.col("e.id").alias("event_id"),
        F.col("e.type").alias("event_type"),
        F.col("e.actor.login").alias("actor_login"),
        F.col("e.repo.name").alias("repo_name"),
        F.col("e.created_at").alias("event_created_at"),
    )


def first_appearances(appearances: DataFrame) -> DataFrame:
    """Per event id (exact text), the appearance on the earliest page:
    earliest fetched_at, then smaller page_id, then smaller position.
    Appearances without an id are dropped."""
    order = ["fetched_at", "page_id", "position"]
    fields = [c for c in appearances.columns if c not in order and c != "event_id"]
    first = (
        appearances.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(F.struct(*order, *fields)).alias("f"))
    )
    return first.select("event_id", *[F.col(f"f.{c}").alias(c) for c in order + fields])


def stateful_page_dedup(pages: DataFrame) -> DataFrame:
    """event_id, page_id, position and fetched_at of each id's first
    appearance across all pages."""
    return first_appearances(flatten_page_events(pages)).select(
        "event_id", "page_id", "position", "fetched_at"
    )


def page_messages(pages: DataFrame) -> DataFrame:
    """The five message fields of each id's first appearance."""
    return first_appearances(flatten_page_events(pages)).select(*MESSAGE_COLUMNS)
