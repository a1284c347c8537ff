"""Structured Streaming jobs: continuous ingest and continuously maintained reports."""

from editscope.streaming.jobs import (
    ingest_pages_stream,
    read_ingest_totals,
    read_stream,
    read_top_articles,
    read_yearly_timeline,
    run_available,
    stream_ingest_totals,
    stream_top_articles,
    stream_yearly_timeline,
)

__all__ = [
    "ingest_pages_stream", "read_ingest_totals", "read_stream", "read_top_articles",
    "read_yearly_timeline", "run_available", "stream_ingest_totals", "stream_top_articles",
    "stream_yearly_timeline",
]
