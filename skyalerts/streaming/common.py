"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_available(writer, path: str | None = None) -> StreamingQuery:
    """Start a stream writer that consumes all available input, and wait for it."""
    q = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q
