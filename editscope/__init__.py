"""editscope: Spark DataFrame analytics for anonymous wiki revision logs.

The library attributes edits to organisations by address-prefix rules, ingests
landed API response pages into an append-only edit store (in batch or with
Structured Streaming), produces the top-articles and yearly-timeline reports,
and loads, rescales and searches tables of article coordinates.

Every function takes and returns DataFrames built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
