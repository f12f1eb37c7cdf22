"""The live entry point: one parsed topic feeding two queries side by side,
the log ingest and the window stream, until either stops or fails."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.tables import KeyedTable
from tidemark.streaming.ingest import start_log_ingest
from tidemark.streaming.windows import start_window_stream


def run_live(
    messages: DataFrame,
    events: KeyedTable,
    windows: KeyedTable,
    checkpoint_root: str,
    quarantine: KeyedTable | None = None,
    report: KeyedTable | None = None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start both live queries over one topic stream; each keeps its own
    checkpoint below ``checkpoint_root``."""
    root = checkpoint_root.rstrip("/")
    ingest = start_log_ingest(
        messages, events, f"{root}/events", quarantine, report, trigger, name=None
    )
    try:
        stream = start_window_stream(messages, windows, f"{root}/windows", trigger=trigger)
    except Exception:
        ingest.stop()
        raise
    return [ingest, stream]


def _watch(queries: list[StreamingQuery], until: Callable[[Iterable[bool]], bool]) -> None:
    """Wait until ``until`` holds for whether each query has ended, or one
    has failed; then stop the rest and raise a failure."""
    try:
        while not until([not q.isActive for q in queries]) and not any(q.exception() for q in queries):
            next(q for q in queries if q.isActive).awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def wait_for_any(queries: list[StreamingQuery]) -> None:
    """Block until one of these queries ends, then stop the others; a failure
    of any surfaces here instead of going unnoticed."""
    _watch(queries, any)


def wait_for_all(queries: list[StreamingQuery]) -> None:
    """Block until all of these queries end. If one fails, the others stop
    and the failure surfaces here."""
    _watch(queries, all)
