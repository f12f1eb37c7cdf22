"""Expressions over single events: classification, times, ids and JSON."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from tidemark.schemas import CORRUPT_COLUMN, EVENT_FIELDS, MESSAGE_JSON

# The event types that count as a contribution, matched case-sensitively.
CONTRIBUTION_TYPES = [
    "PushEvent",
    "PullRequestEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "PullRequestReviewEvent",
]

# A login is a bot when it contains the five characters "[bot]" in any case.
# The brackets are literal: "robot" is a person, "ci[BOT]x" is not.
BOT_PATTERN = "%[bot]%"

# ISO-8601 date or date-time: 'T' or a space between, seconds required,
# optional fraction, optional Z or +hh:mm / -hh:mm offset.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"

# History dates: four-digit year, month and day in one or two digits.
HISTORY_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Prefix of the placeholder ids made from history rows.
BACKFILL_ID_PREFIX = "bf_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_contribution(event_type: Column | str = "event_type") -> Column:
    """True for the five contribution event types."""
    return _col(event_type).isin(CONTRIBUTION_TYPES)


def is_bot(login: Column | str = "actor_login") -> Column:
    """True when the login contains "[bot]" in any letter case."""
    return _col(login).ilike(BOT_PATTERN)


def month_of(ts: Column | str) -> Column:
    """First day of the (session time zone) calendar month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def event_time(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; anything else, or an impossible
    date, gives null instead of failing the query."""
    t = _col(text)
    return F.when(t.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(t)).cast("timestamp")


def history_date(text: Column | str) -> Column:
    """A history date text (``2024-1-1`` or ``2024-01-01``, day kept) to
    midnight UTC; malformed, blank-padded or impossible dates give null."""
    t = _col(text)
    return F.when(
        t.rlike(HISTORY_DATE_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-M-d"))
    ).cast("timestamp")


def backfill_id(user: Column | str, month_text: Column | str) -> Column:
    """Repeatable id of a history row: ``bf_`` and the first 16 hex digits
    of the SHA-1 of ``backfill-<user>-<month text>``, both texts raw."""
    raw = F.concat(F.lit("backfill-"), _col(user), F.lit("-"), _col(month_text))
    return F.concat(F.lit(BACKFILL_ID_PREFIX), F.substring(F.sha1(raw), 1, 16))


def decode_message(value: Column | str = "value") -> Column:
    """Decode a message into a struct of the five fields as text.

    A JSON number keeps its own text (``5.10`` stays ``5.10``); null or
    absent keys give null; other keys are ignored. The struct is null for a
    value that is not one whole JSON object.
    """
    return whole_json(number_texts(value, EVENT_FIELDS), MESSAGE_JSON)


def number_texts(text: Column | str, keys: list[str]) -> Column:
    """JSON text with the numbers under these keys in quotes. Read as
    numbers, they would be written anew: ``1e3`` as ``1000.0``."""
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    pattern = rf'("(?:{"|".join(keys)})"\s*:\s*)({number})(?=\s*[,}}])'
    t = _col(text).cast("string")
    # most messages hold no number, which is quicker to see than to replace
    return F.when(t.rlike(r'"\s*:\s*-?[0-9]'), F.regexp_replace(t, F.lit(pattern), F.lit('$1"$2"'))).otherwise(t)


def whole_json(text: Column, kind: StructType | ArrayType) -> Column:
    """A text that is exactly one JSON object or array, else null.

    Spark's reader stops after the first value of a text and would accept
    whatever follows it, so the value is read as the only element of an array
    with another field behind it. A text could close that array itself; only
    one that seems to is read a second time, without the array."""
    closes = r"\}\s*\]" if isinstance(kind, StructType) else r"\]\s*\]"

    def value(t: Column) -> Column:
        honest = ~t.rlike(closes) | _once(_wrapped('{"m":', t, ',"end":1}', kind), _is_whole)
        return _once(
            _wrapped('{"m":[', t, '],"end":1}', ArrayType(kind)),
            lambda read: F.when(_is_whole(read) & (F.size(read["m"]) == 1) & honest, F.get(read["m"], F.lit(0))),
        )

    return _once(text, value)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often
    ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _wrapped(before: str, text: Column, after: str, kind: DataType) -> Column:
    schema = StructType([StructField("m", kind), StructField("end", IntegerType()), StructField(CORRUPT_COLUMN, StringType())])
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    return F.from_json(F.concat(F.lit(before), text, F.lit(after)), schema, options)


def _is_whole(read: Column) -> Column:
    """Whether a wrapped text was read to its end, with a value in it."""
    return read["end"].eqNullSafe(1) & read[CORRUPT_COLUMN].isNull() & read["m"].isNotNull()


def encode_message(
    event_id: Column | str = "event_id",
    event_type: Column | str = "event_type",
    actor_login: Column | str = "actor_login",
    repo_name: Column | str = "repo_name",
    event_created_at: Column | str = "event_created_at",
) -> Column:
    """One flat JSON object with the five fields; nulls are written as null.

    A timestamp is written as ISO-8601 UTC with microseconds and ``Z``; a
    text time is written unchanged.
    """
    created = _col(event_created_at)
    fields = [
        _col(event_id).alias("event_id"),
        _col(event_type).alias("event_type"),
        _col(actor_login).alias("actor_login"),
        _col(repo_name).alias("repo_name"),
        created.alias("event_created_at"),
    ]
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"},
    )


__all__ = [
    "BOT_PATTERN",
    "CONTRIBUTION_TYPES",
    "EVENT_FIELDS",
    "backfill_id",
    "decode_message",
    "encode_message",
    "event_time",
    "history_date",
    "is_bot",
    "is_contribution",
    "month_of",
    "whole_json",
]
