"""Structured Streaming jobs: topic to event log, topic to window table,
landed pages to topic, and the entry point running the first two together.

Every sink is a keyed table written through an anti-join on its key, so a
micro-batch that is replayed after a failure or a restart adds nothing; the
checkpoint makes the source resume where the last committed batch ended.
"""
