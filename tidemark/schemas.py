"""Fixed schemas of the tables and messages the jobs exchange.

Schemas are declared, never inferred: a file that drifts from them is read
as null fields rather than silently changing a column's type.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five fields every event message carries, in this order.
EVENT_FIELDS = ["event_id", "event_type", "actor_login", "repo_name", "event_created_at"]

# The stored event log, one row per event_id; no column is null.
EVENT_LOG = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("actor_login", StringType()),
        StructField("repo_name", StringType()),
        StructField("event_created_at", TimestampType()),
        StructField("ingested_at", TimestampType()),
    ]
)
EVENT_LOG_COLUMNS = [f.name for f in EVENT_LOG.fields]

# The stored window table, one row per (window_start, window_end).
WINDOWS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("total_events", LongType()),
        StructField("unique_active_users", LongType()),
        StructField("computed_at", TimestampType()),
    ]
)
WINDOW_COLUMNS = [f.name for f in WINDOWS.fields]

# A message as it sits on the topic (or in a landed topic folder).
MESSAGES = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

# A landed API response.
API_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("etag", StringType()),
        StructField("body", StringType()),
    ]
)

# The history export: two text columns, found by header name.
HISTORY = StructType(
    [
        StructField("user_id", StringType()),
        StructField("activity_month", StringType()),
    ]
)

# The JSON object inside a message, every field read as text.
MESSAGE_JSON = StructType([StructField(name, StringType()) for name in EVENT_FIELDS])
# Receives texts that are not valid JSON.
CORRUPT_COLUMN = "_corrupt_record"

# The fields of one API event that the messages need; the payload, ids and
# URLs are never read.
PAGE_EVENT = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField("actor", StructType([StructField("login", StringType())])),
        StructField("repo", StructType([StructField("name", StringType())])),
        StructField("created_at", StringType()),
    ]
)
