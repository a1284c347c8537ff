"""Landed API response pages: validity, triage and the contributions they list.

A response page is one row with its fetch envelope (run, rule priority,
category, prefix, page number, landing time) and the raw JSON ``body``.
Bodies are parsed once with a fixed schema; a value of the wrong JSON type
(for example ``tags`` given as a plain string) reads as NULL for that field
only, so the rest of the page is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.functions import is_json
from editscope.functions.columns import allow_repeated_keys
from editscope.schemas import BODY_SCHEMA

ENVELOPE = ["run_id", "priority", "category", "prefix", "page_no", "landed_at"]

# Page states, in the order the collector checks them.
CORRUPT, RETRY, ERROR, MORE, LAST = "corrupt", "retry", "error", "more", "last"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``valid``, ``has_error``, ``status`` and the parsed body ``p`` to each page.

    ``status`` is 'corrupt' for a body that is not valid JSON; for a body with
    an ``error`` member, 'retry' when its code or info contains 'maxlag' (case
    matters), else 'error'; otherwise 'more' when a ``continue`` cursor is
    present, else 'last'. Pages that were already parsed are returned as they are.
    """
    if "status" in pages.columns and "p" in pages.columns:
        return pages
    allow_repeated_keys(pages)
    valid = is_json("body")
    has_error = F.coalesce(F.array_contains(F.json_object_keys("body"), "error"), F.lit(False))
    p = F.from_json("body", BODY_SCHEMA)
    out = pages.select(*pages.columns, valid.alias("valid"), has_error.alias("has_error"), p.alias("p"))
    lag = F.col("p.error.code").contains("maxlag") | F.col("p.error.info").contains("maxlag")
    status = (F.when(~F.col("valid"), F.lit(CORRUPT))
              .when(F.col("has_error"), F.when(F.coalesce(lag, F.lit(False)), F.lit(RETRY)).otherwise(F.lit(ERROR)))
              .when(F.col("p.continue").isNotNull(), F.lit(MORE))
              .otherwise(F.lit(LAST)))
    return out.withColumn("status", status)


def contribution_count(parsed: DataFrame) -> Column:
    """Elements of ``query.usercontribs``: 0 when absent, NULL for corrupt pages."""
    return F.when(F.col("valid"), F.coalesce(F.size(F.col("p.query.usercontribs")).cast("bigint"), F.lit(0).cast("bigint")))


def triage_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page with what the collector must do with it."""
    parsed = parse_pages(pages)
    return parsed.select(
        "run_id", "priority", "page_no", "landed_at", "status",
        contribution_count(parsed).alias("n_contribs"),
        F.when(F.col("has_error"), F.col("p.error.code")).alias("code"),
    )


def usable_pages(parsed: DataFrame) -> DataFrame:
    """Pages whose body is valid JSON without an error member."""
    return parsed.filter(F.col("valid") & ~F.col("has_error"))


def contributions(pages: DataFrame) -> DataFrame:
    """One row per listed contribution of every usable page, before any dedup.

    Keeps the envelope, the 0-based list position ``pos`` and the element
    struct ``c``. Pages landed twice give their rows twice; elements without
    a revid are kept (``c.revid`` NULL).
    """
    parsed = usable_pages(parse_pages(pages))
    return parsed.select(*ENVELOPE, F.posexplode(F.col("p.query.usercontribs")).alias("pos", "c"))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Contributions with the page envelope and the main fields, keyless ones included."""
    return contributions(pages).select(
        "run_id", "priority", "category", "page_no", "landed_at", "pos",
        F.col("c.revid").alias("revid"), F.col("c.user").alias("user"),
        F.col("c.title").alias("title"), F.col("c.timestamp").alias("timestamp_text"),
        F.col("c.size").alias("size"),
    )
