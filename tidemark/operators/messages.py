"""Live topic messages: decode, validate, deduplicate, account.

A message is valid when it is a JSON object whose five fields are all
present (empty text counts) and whose time parses. Reasons are checked in
order: ``not_json``, then ``missing_field``, then ``bad_time``.

Scale notes. Per-id questions (first copy, repeats) are answered with
aggregations keyed on ``event_id``, which combine map-side, so an id
replayed a million times still ships one partial row per task. Questions
against the stored log join distinct ids to the log's ``event_id`` column
alone; both sides are unique on the key, so the join cannot fan out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import decode_message, encode_message, event_time
from tidemark.schemas import EVENT_FIELDS

TEXT_FIELDS = EVENT_FIELDS[:4]
REASONS = ["not_json", "missing_field", "bad_time"]


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with their five text fields, the parsed event time and the
    reason they are invalid (null when valid).

    Columns: message_id, received_at, value, event_id, event_type,
    actor_login, repo_name, created_text, event_created_at, reason."""
    # The parse sits in a one-element generator so that it runs once per
    # message: filters on the decoded fields cannot be pushed below it and
    # re-evaluate the JSON parse for every field they touch.
    d = F.explode(F.array(decode_message("value")))
    with_struct = messages.select("message_id", "received_at", "value", d.alias("d"))
    is_object = F.col("d").isNotNull()
    fields = [F.when(is_object, F.col(f"d.{n}")).alias(n) for n in TEXT_FIELDS]
    created_text = F.when(is_object, F.col("d.event_created_at"))
    out = with_struct.select(
        "message_id",
        "received_at",
        "value",
        *fields,
        created_text.alias("created_text"),
        event_time(created_text).alias("event_created_at"),
        is_object.alias("is_object"),
    )
    missing = F.lit(False)
    for n in TEXT_FIELDS + ["created_text"]:
        missing = missing | F.col(n).isNull()
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(F.col("event_created_at").isNull(), F.lit("bad_time"))
    )
    return out.withColumn("reason", reason).drop("is_object")


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message: message_id, received_at and the five fields,
    the time as a UTC timestamp (null when it does not parse)."""
    return decoded(messages).select("message_id", "received_at", *EVENT_FIELDS)


def reject_invalid_messages(messages: DataFrame) -> DataFrame:
    """Every invalid message with its first reason; the value unchanged."""
    return (
        decoded(messages)
        .where(F.col("reason").isNotNull())
        .select("message_id", "received_at", "value", "reason")
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages that can become events."""
    return decoded(messages).where(F.col("reason").isNull()).drop("reason", "created_text")


def first_copies(valid: DataFrame, *extra: str) -> DataFrame:
    """One row per event_id: the copy with the smallest message_id, as
    event_id, message_id, the four other fields and any ``extra`` columns."""
    carried = ["message_id", *EVENT_FIELDS[1:], *extra]
    first = valid.groupBy("event_id").agg(F.min(F.struct(*carried)).alias("f"))
    return first.select("event_id", *[F.col(f"f.{c}").alias(c) for c in carried])


def dedup_events_by_id(messages: DataFrame) -> DataFrame:
    """The valid messages reduced to their earliest-received copy per id."""
    return first_copies(valid_messages(messages))


def stored_ids(log: DataFrame) -> DataFrame:
    """The event ids of a stored log, as a one-column DataFrame."""
    return log.select("event_id")


def duplicate_message_report(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Event ids carried by two or more valid messages: copies, distinct raw
    texts, first and last arrival, and whether the log already holds it."""
    dups = (
        valid_messages(messages)
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
    )
    in_log = stored_ids(log).join(dups.select("event_id"), "event_id", "left_semi").withColumn(
        "in_log", F.lit(True)
    )
    return dups.join(in_log, "event_id", "left").select(
        "event_id",
        "copies",
        "distinct_values",
        "first_received",
        "last_received",
        F.coalesce("in_log", F.lit(False)).alias("in_log"),
    )


def _first_copy_accounting(messages: DataFrame, log: DataFrame, bucket: Column) -> DataFrame:
    """Per bucket of arrival: messages, reasons, valid, repeats, ids already
    stored and new events, where a repeat is a valid copy of an id that a
    smaller message_id already carried.

    The topic is read and decoded once: its messages are counted per id and
    bucket, and the bucket of an id's first copy is marked among those counts."""
    valid_id = F.when(F.col("reason").isNull(), F.col("event_id"))
    counts = (
        decoded(messages)
        .groupBy(valid_id.alias("valid_id"), "reason", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("message_id").alias("message_id"))
    )
    place = F.row_number().over(Window.partitionBy("valid_id").orderBy("message_id"))
    # an arrival time that is missing has no bucket to count a first copy in
    first = (place == 1) & F.col("valid_id").isNotNull() & F.col("bucket").isNotNull()
    same_id = F.col("event_id") == F.col("valid_id").outer()
    marked = counts.withColumn("first", first).withColumn("stored", stored_ids(log).where(same_id).exists())

    def messages_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return marked.groupBy("bucket").agg(
        F.sum("n").alias("messages"),
        *[messages_where(F.col("reason").eqNullSafe(r)).alias(r) for r in REASONS],
        messages_where(F.col("reason").isNull()).alias("valid"),
        (messages_where(F.col("reason").isNull()) - F.count_if("first")).alias("repeat_copies"),
        F.count_if(F.col("first") & F.col("stored")).alias("already_stored"),
        F.count_if(F.col("first") & ~F.col("stored")).alias("new_events"),
    )


def ingest_quality_report(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Daily account of the topic by UTC arrival date."""
    acc = _first_copy_accounting(messages, log, F.to_date("received_at"))
    return acc.withColumnRenamed("bucket", "received_date").orderBy("received_date")


def arrival_slot(received_at: Column | str = "received_at", seconds: int = 30) -> Column:
    """The trigger slot a message arrives in: floor(epoch seconds / 30)."""
    col = F.col(received_at) if isinstance(received_at, str) else received_at
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000))


def slot_start(slot: Column, seconds: int = 30) -> Column:
    return F.timestamp_micros(slot * F.lit(seconds * 1_000_000))


def live_batch_load_counts(messages: DataFrame, log: DataFrame, seconds: int = 30) -> DataFrame:
    """Per 30-second trigger slot: messages read, valid, and event ids
    appended (first seen in this slot and not already stored)."""
    acc = _first_copy_accounting(messages, log, arrival_slot("received_at", seconds))
    return acc.select(
        slot_start(F.col("bucket"), seconds).alias("batch_start"),
        "messages",
        "valid",
        F.col("new_events").alias("appended"),
    ).orderBy("batch_start")


def encode_messages(log: DataFrame) -> DataFrame:
    """Each stored event as a flat JSON message (ingested_at not encoded)."""
    return log.select("event_id", encode_message().alias("value"))
