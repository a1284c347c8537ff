"""Row-level selections, audits and summaries over the stored edit table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions import diff_url, is_json_array, school_of
from editscope.functions.columns import allow_repeated_keys
from editscope.operators.ordering import number_rows
from editscope.operators.reports import known_schools_only
from editscope.functions.columns import UTC_TEXT_PATTERN, parse_utc

DEFAULT_WIKI_BASE = "https://wiki.example.org/w/index.php"


def edits_by_prefix(edits: DataFrame, prefix: str, ignore_case: bool = True) -> DataFrame:
    """Edits whose address starts with ``prefix``; no trimming or address parsing.

    With ``ignore_case=False`` the test is a plain ``startswith``, which Spark
    pushes to the Parquet scan as a string-prefix filter.
    """
    user = F.col("user")
    if ignore_case:
        cond = F.lower(F.substring(user, 1, len(prefix))) == F.lit(prefix.lower())
    else:
        cond = user.startswith(prefix)
    return edits.filter(user.isNotNull() & cond)


def edits_as_of(edits: DataFrame, cutoff: Column, school: str | None = None) -> DataFrame:
    """Edits made at or before ``cutoff``, optionally of one school (exact text)."""
    out = edits.filter(F.col("timestamp") <= cutoff)
    if school is not None:
        out = out.filter(F.col("school") == F.lit(school))
    return out


def newest_first(edits: DataFrame) -> DataFrame:
    """Edits from newest to oldest (``pos`` 1-based); NULL times last, ties by revid descending."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("revid").desc_nulls_last()]
    return number_rows(edits, order, None, "pos")


def diff_urls(edits: DataFrame, base: str = DEFAULT_WIKI_BASE) -> DataFrame:
    """Each edit's diff link ``<base>?id=<pageid>&diff=<revid>``."""
    return edits.select("revid", diff_url("revid", "pageid", base).alias("url"))


def title_category_counts(edits: DataFrame) -> DataFrame:
    """Rows per (title, category); NULL forms its own group in either key."""
    return edits.groupBy("title", "category").agg(F.count(F.lit(1)).alias("n"))


def preview_title_counts(counts: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` count rows by title, then category (code-point order, NULL last)."""
    order = [F.col("title").asc_nulls_last(), F.col("category").asc_nulls_last()]
    head = counts.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one window is bounded.
    pos = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return head.select(pos.alias("pos"), "title", "category", "n")


def school_shares(edits: DataFrame) -> DataFrame:
    """Each school's edits and summed size, and its share of the totals over all schools.

    The edits are aggregated once per school (partial per task); the totals
    are a window over that per-school result, one row per organisation, so
    only those few rows meet in one task.
    """
    per = (known_schools_only(edits).groupBy("school")
           .agg(F.count(F.lit(1)).alias("edits"),
                F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume")))
    every = Window.partitionBy()
    total_edits, total_volume = F.sum("edits").over(every), F.sum("volume").over(every)
    return per.select("school", "edits", "volume",
                      F.try_divide(F.col("edits").cast("double"), total_edits).alias("edit_share"),
                      F.try_divide(F.col("volume").cast("double"), total_volume).alias("volume_share"))


def edit_sessions(edits: DataFrame, gap: str = "1 hour") -> DataFrame:
    """Each address's edits in sittings: a pause longer than ``gap`` begins a new one.

    Edits are compared within each day of an address, and days with one another by
    one row each, so a gateway shared by thousands never meets in one task. Edits
    without an address, school or readable time are left out.
    """
    own = ["school", "user"]
    rows = known_schools_only(edits).where("user is not null and timestamp is not null").select(
        *own, "timestamp", "title", "sizediff", F.to_date("timestamp").alias("day"))
    pause = F.expr(f"interval {gap}")
    in_day = Window.partitionBy(*own, "day").orderBy("timestamp")
    days = Window.partitionBy(*own).orderBy("day")
    rows = rows.withColumn("_before", F.lag("timestamp").over(in_day))
    # The first edit of a day begins a session unless the last one before that day is near.
    begins = F.when(F.col("_before").isNotNull() & (F.col("timestamp") > F.col("_before") + pause), F.col("timestamp"))
    rows = rows.withColumn("_start", F.max(begins).over(in_day))
    per_day = (rows.groupBy(*own, "day").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.max("_start").alias("_late"))
               .withColumn("_fresh", F.coalesce(F.col("_first") > F.lag("_last").over(days) + pause, F.lit(True))))
    # The session that a day's first edits belong to: begun that day, or the latest begun before it.
    latest = F.last(F.coalesce("_late", F.when(F.col("_fresh"), F.col("_first"))), ignorenulls=True)
    carried = F.when(F.col("_fresh"), F.col("_first")).otherwise(latest.over(days.rowsBetween(Window.unboundedPreceding, -1)))
    opened = per_day.select(*own, "day", carried.alias("_opened"))
    return (rows.join(opened, [*own, "day"]).groupBy(*own, F.coalesce("_start", "_opened").alias("started_at"))
            .agg(F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("edits"), F.count_distinct("title").alias("titles"),
                 F.sum("sizediff").cast("bigint").alias("net_change")))


def faulty_edits(raw_edits: DataFrame) -> DataFrame:
    """The rows that break a stored-form rule, whole, with the list of their ``problems``.

    Takes the edit table as stored (``timestamp`` as source text). Problems:
    'bad_time', 'no_user', 'no_size', 'no_school', 'school_mismatch',
    'bad_tags', 'bad_flag'.
    """
    ts = F.col("timestamp")
    bad_time = parse_utc(ts).isNull() if dict(raw_edits.dtypes)["timestamp"] == "string" else ts.isNull()
    school, category = F.col("school"), F.col("category")
    filled = lambda c: c.isNotNull() & (c != "")
    mismatch = filled(school) & filled(category) & (school != school_of(category))
    tags = F.col("tags")
    allow_repeated_keys(raw_edits)
    bad_tags = tags.isNotNull() & ~is_json_array(tags)
    bad_flag = F.lit(False)
    for name in ("minor", "bot", "new", "top"):
        bad_flag = bad_flag | F.coalesce(~F.col(name).isin(0, 1), F.lit(True))
    problems = F.array_compact(F.array(
        F.when(bad_time, F.lit("bad_time")),
        F.when(F.col("user").isNull(), F.lit("no_user")),
        F.when(F.col("size").isNull(), F.lit("no_size")),
        F.when(~filled(school), F.lit("no_school")),
        F.when(mismatch, F.lit("school_mismatch")),
        F.when(bad_tags, F.lit("bad_tags")),
        F.when(bad_flag, F.lit("bad_flag")),
    ))
    return raw_edits.withColumn("problems", problems).where(F.size("problems") > 0)


def merge_batches(*batches: DataFrame, key: str = "revid", order: tuple[str, ...] = ("priority", "page_no")) -> DataFrame:
    """The union of fetched batches with one row per ``key``; the earliest batch wins.

    Batches may have different columns (missing ones are NULL). Within one
    batch, the copy with the least values of the ``order`` columns that exist
    wins, then the least row. The winner is the
    least ``(batch position, order, row)`` struct per key, an aggregate that is
    combined inside each task before the shuffle, so a key repeated across
    many batches costs one partial row per task. Rows with a NULL key are
    kept as they are, since they cannot be matched to one another.
    """
    if not batches:
        raise ValueError("merge_batches needs at least one batch")
    tagged = [b.withColumn("_batch", F.lit(i)) for i, b in enumerate(batches)]
    union = tagged[0]
    for b in tagged[1:]:
        union = union.unionByName(b, allowMissingColumns=True)
    rest = [c for c in union.columns if c not in (key, "_batch")]
    keyed = union.filter(F.col(key).isNotNull())
    first = [F.col(c) for c in order if c in rest]
    winner = F.min(F.struct(F.col("_batch"), F.struct(F.lit(0), *first).alias("_order"), F.struct(*rest).alias("_row")))
    merged = keyed.groupBy(key).agg(winner.alias("_w")).select(key, *[F.col(f"_w._row.{c}").alias(c) for c in rest])
    keyless = union.filter(F.col(key).isNull()).select(key, *rest)
    return merged.unionByName(keyless)


def merge_edit_snapshots(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per revid of either table; a current row wins whole over a legacy one.

    Both inputs are canonical edits. Only legacy revids absent from the
    current table are added (an anti join on revid), then ``source`` and
    ``edit_year`` are attached.
    """
    older = legacy.join(current.select("revid"), "revid", "left_anti")
    merged = (current.withColumn("source", F.lit("current"))
              .unionByName(older.withColumn("source", F.lit("legacy"))))
    return merged.withColumn("edit_year", F.year("timestamp"))


__all__ = [
    "UTC_TEXT_PATTERN", "diff_urls", "edit_sessions", "edits_as_of", "edits_by_prefix", "faulty_edits", "merge_batches", "merge_edit_snapshots",
    "newest_first", "preview_title_counts", "school_shares", "title_category_counts",
]
