"""Column expressions: everything here runs inside Spark's generated code,
with no Python in the row path."""

from tidemark.functions.events import (
    BOT_PATTERN,
    CONTRIBUTION_TYPES,
    backfill_id,
    decode_message,
    encode_message,
    event_time,
    history_date,
    is_bot,
    is_contribution,
    month_of,
)
from tidemark.functions.growth import active_users, growth_status, quick_ratio, safe_ratio, status_count
from tidemark.functions.windows import total_events, unique_users

__all__ = [
    "BOT_PATTERN",
    "active_users",
    "quick_ratio",
    "status_count",
    "total_events",
    "unique_users",
    "CONTRIBUTION_TYPES",
    "backfill_id",
    "decode_message",
    "encode_message",
    "event_time",
    "growth_status",
    "history_date",
    "is_bot",
    "is_contribution",
    "month_of",
    "safe_ratio",
]
