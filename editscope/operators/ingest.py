"""From landed response pages to new stored edit rows, and collector reports.

The stored edit table is insert-only and keyed by ``revid``: a revision
already stored is never replaced. Among fetched copies of one revision the
one from the lowest ``(run_id, priority, page_no)`` wins (then list position
and landing time, so the choice is deterministic). Contributions without a
revid are set aside rather than stored under an invented key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions import flag, parse_utc, school_of, tags_json
from editscope.operators.ordering import running_total
from editscope.schemas import EDIT_COLUMNS
from editscope.session import broadcast_small
from editscope.sources.pages import (
    CORRUPT, ERROR, LAST, MORE, RETRY, contribution_count, contributions, parse_pages, usable_pages,
)

# A set of incoming revids up to this size is broadcast when it is checked
# against the stored table, so the stored side is scanned without a shuffle.
# Two million long keys build a hash relation of roughly 32-48 MB per executor;
# larger batches use a shuffled join instead.
BROADCAST_KEY_LIMIT = 2_000_000

_FIRST_COPY = ["run_id", "priority", "page_no", "pos", "landed_at"]


def normalize_contribs(pages: DataFrame) -> DataFrame:
    """Every listed contribution in stored column forms, keyless ones included.

    ``time`` is the parsed UTC timestamp, flags are 0/1, ``tags`` compact JSON
    text (NULL when absent or not an array), ``comment`` NULL when absent.
    """
    c = contributions(pages)
    return c.select(
        "run_id", "priority", "page_no", "landed_at", "pos",
        F.col("c.revid").alias("revid"), parse_utc(F.col("c.timestamp")).alias("time"),
        *[flag(F.col(f"c.{n}")).alias(n) for n in ("minor", "bot", "new", "top")],
        tags_json(F.col("c.tags")).alias("tags"), F.col("c.comment").alias("comment"),
    )


def contribution_rows(pages: DataFrame) -> DataFrame:
    """Keyed contributions as 19-column edit rows plus the fetch envelope.

    ``category`` is the fetching rule's category and ``school`` its code.
    """
    c = contributions(pages).filter(F.col("c.revid").isNotNull())
    cols = []
    for name in EDIT_COLUMNS:
        if name == "timestamp":
            cols.append(parse_utc(F.col("c.timestamp")).alias(name))
        elif name in ("minor", "bot", "new", "top"):
            cols.append(flag(F.col(f"c.{name}")).alias(name))
        elif name == "tags":
            cols.append(tags_json(F.col("c.tags")).alias(name))
        elif name == "category":
            cols.append(F.col("category"))
        elif name == "school":
            cols.append(school_of(F.col("category")).alias(name))
        else:
            cols.append(F.col(f"c.{name}").alias(name))
    return c.select(*cols, *[F.col(k).alias(f"_{k}") for k in _FIRST_COPY])


def _first_copies(rows: DataFrame) -> DataFrame:
    """One row per revid: the copy fetched first in rule and page order.

    The least ``(order keys, row)`` struct is kept per revid. Being an
    aggregate, it is combined inside each task before the shuffle, so a
    revision fetched very many times costs one partial row per task rather
    than a window partition holding every copy.
    """
    keys = [f"_{k}" for k in _FIRST_COPY]
    rest = [c for c in rows.columns if c != "revid"]
    # (is-null, value) pairs put a missing order key after every present one.
    order = [F.struct(F.col(k).isNull().alias("n"), F.col(k).alias("v")).alias(k) for k in keys]
    first = F.min(F.struct(*order, F.struct(*rest).alias("_row")))
    agg = rows.groupBy("revid").agg(first.alias("_f"))
    return agg.select("revid", *[F.col(f"_f._row.{c}").alias(c) for c in rest])


def merge_runs(pages: DataFrame) -> DataFrame:
    """One edit row per revid found in any collection run, whole from the earliest run that holds it.

    Within a run the copy of the lowest rule and page wins. Adds that ``run_id`` and
    ``batches``, the number of runs that hold the revision.
    """
    rows = contribution_rows(pages)
    runs = rows.groupBy("revid", "_run_id").agg(F.lit(1).alias("one")).groupBy("revid").agg(F.count(F.lit(1)).alias("batches"))
    return _first_copies(rows).join(runs, "revid").select(*EDIT_COLUMNS, F.col("_run_id").alias("run_id"), "batches")


def reverted_by_year(stored: DataFrame, pages: DataFrame, tag: str = "mw-reverted") -> DataFrame:
    """Per school and year: its edits, fetched ones included, and how many carry ``tag`` by now.

    The source adds the tag when an edit is undone, so an edit's latest fetched tags
    count before its stored ones. Edits without a school or readable time are left out.
    """
    kept = ["revid", "school", "timestamp", "tags"]
    edits = stored.select(*kept).unionByName(new_edit_rows(pages, stored.select("revid")).select(*kept))
    c = contributions(pages).where("c.revid is not null and c.tags is not null")
    latest = F.max(F.struct("run_id", F.array_contains("c.tags", tag).alias("reverted")))
    fetched = c.groupBy(F.col("c.revid").alias("revid")).agg(latest.alias("_l")).select("revid", F.coalesce("_l.reverted", F.lit(False)).alias("_now"))
    then = F.coalesce(F.array_contains(F.from_json("tags", "array<string>"), tag), F.lit(False))
    return (edits.where("school <> '' and timestamp is not null").join(broadcast_small(fetched, BROADCAST_KEY_LIMIT), "revid", "left")
            .groupBy("school", F.year("timestamp").alias("year"))
            .agg(F.count(F.lit(1)).alias("edits"), F.count_if(F.coalesce("_now", then)).alias("reverted"))
            .withColumn("reverted_share", F.col("reverted") / F.col("edits")))


def landing_delays(pages: DataFrame) -> DataFrame:
    """Per run and rule: its landings, and the seconds between successive ones.

    Times are first compared within each hour, and then the first of an hour with
    the last of the hour before it that has any, so no rule's pages are gathered in
    one task. Equal times are 0 seconds apart; a single landing has no delay.
    """
    rule = ["run_id", "priority", "prefix"]
    landed = parse_pages(pages).select(*rule, "landed_at", "status", F.date_trunc("hour", "landed_at").alias("hour"))
    seconds = lambda since: (F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(since.cast("timestamp"))) / 1e6
    hourly = Window.partitionBy(*rule, "hour").orderBy("landed_at")
    by_hour = (landed.groupBy(*rule, "hour").agg(F.min("landed_at").alias("landed_at"), F.max("landed_at").alias("_last"))
               .withColumn("_before", F.lag("_last").over(Window.partitionBy(*rule).orderBy("hour"))))
    delays = (landed.select(*rule, seconds(F.lag("landed_at").over(hourly)).alias("delay"), F.lit(1).alias("landings"),
                            (F.col("status") == RETRY).cast("int").alias("retry"), (F.col("status") == ERROR).cast("int").alias("error"))
              .unionByName(by_hour.select(*rule, seconds(F.col("_before")).alias("delay"), *[F.lit(0).alias(c) for c in ("landings", "retry", "error")])))
    return delays.groupBy(*rule).agg(
        F.sum("landings").alias("landings"), F.percentile("delay", F.lit(0.5)).alias("median_delay_s"), F.max("delay").alias("longest_delay_s"),
        F.sum("retry").alias("retries"), F.sum("error").alias("errors"))


def first_per_revision(pages: DataFrame) -> DataFrame:
    """``revid, priority, category, page_no, copies``: the first-fetched copy's envelope
    and the number of copies of each revid, repeated landings included.

    Pre-aggregated per revid, so each task sends one partial row per revid.
    """
    c = contributions(pages).filter(F.col("c.revid").isNotNull())
    first = F.min(F.struct("run_id", "priority", "page_no", "pos", "landed_at", "category"))
    agg = c.groupBy(F.col("c.revid").alias("revid")).agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
    return agg.select("revid", F.col("_f.priority").alias("priority"), F.col("_f.category").alias("category"),
                      F.col("_f.page_no").alias("page_no"), "copies")


def _checked_keys(incoming: DataFrame, stored_revids: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Checkpoint ``incoming`` and size it; return it, the stored revids that can
    match it, and its row count.

    Count and revid range come from one small action. Only stored revids within
    the incoming range can match, so that range is pushed to the stored scan,
    where Parquet row-group statistics skip the rest: revision ids grow with
    time and a batch's keys span a narrow, mostly recent range.
    """
    incoming = incoming.checkpoint(eager=True)
    stats = incoming.agg(F.count(F.lit(1)).alias("n"), F.min("revid").alias("lo"),
                         F.max("revid").alias("hi")).first()
    stored = stored_revids.select("revid").filter(F.col("revid").between(stats["lo"], stats["hi"]))
    return incoming, stored, stats["n"]


def exclude_stored(incoming: DataFrame, stored_revids: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose revid is not in ``stored_revids``.

    The incoming side is checkpointed and sized; when its key count is under
    ``BROADCAST_KEY_LIMIT`` the stored revids are semi-joined against the
    broadcast incoming keys (the stored side is only scanned, never shuffled),
    and the few present keys are removed. Larger inputs use a shuffled anti join.
    """
    incoming, stored, n = _checked_keys(incoming, stored_revids)
    if n <= BROADCAST_KEY_LIMIT:
        present = stored.join(F.broadcast(incoming.select("revid")), "revid", "left_semi").distinct()
        return incoming.join(F.broadcast(present), "revid", "left_anti")
    return incoming.join(stored, "revid", "left_anti")


def mark_stored(keys: DataFrame, stored_revids: DataFrame) -> DataFrame:
    """``keys`` (with a ``revid`` column) plus a boolean ``stored``: whether the store holds it.

    Same size-checked strategy as ``exclude_stored``: under the key limit only
    the stored revids that meet the broadcast keys are kept, so the stored side
    is scanned but never shuffled.
    """
    keys, stored, n = _checked_keys(keys, stored_revids)
    if n <= BROADCAST_KEY_LIMIT:
        present = F.broadcast(stored.join(F.broadcast(keys.select("revid")), "revid", "left_semi").distinct())
    else:
        present = stored.distinct()
    flagged = keys.join(present.select("revid", F.lit(True).alias("_in")), "revid", "left")
    return flagged.select(*keys.columns, F.coalesce(F.col("_in"), F.lit(False)).alias("stored"))


def new_edit_rows(pages: DataFrame, stored_revids: DataFrame) -> DataFrame:
    """The 19-column rows a batch of pages adds: first copy of each unseen revid."""
    first = _first_copies(contribution_rows(pages)).select(*EDIT_COLUMNS)
    return exclude_stored(first, stored_revids)


def unseen_edits(pages: DataFrame, stored_revids: DataFrame) -> DataFrame:
    """Fetched revids the store lacks, with the earliest landing that carries them.

    Stored rows are never compared by content: a stored revid is excluded even
    when its fetched values differ.
    """
    c = contributions(pages).filter(F.col("c.revid").isNotNull())
    seen = c.groupBy(F.col("c.revid").alias("revid")).agg(F.min("landed_at").alias("first_seen"))
    return exclude_stored(seen, stored_revids)


def keyless_contributions(pages: DataFrame) -> DataFrame:
    """Contributions of usable pages that carry no revid, with where they were listed."""
    c = contributions(pages).filter(F.col("c.revid").isNull())
    return c.select("run_id", "priority", "page_no", "landed_at", "pos",
                    F.col("c.user").alias("user"), F.col("c.title").alias("title"),
                    F.col("c.timestamp").alias("timestamp_text"))


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Pages an ingest cannot use: corrupt, retry or error, with the error's info."""
    parsed = parse_pages(pages)
    return parsed.filter(F.col("status").isin(CORRUPT, RETRY, ERROR)).select(
        "run_id", "priority", "prefix", "page_no", "landed_at",
        F.col("status").alias("reason"),
        F.when(F.col("has_error"), F.col("p.error.info")).alias("detail"),
        F.length("body").cast("bigint").alias("body_chars"))


def ingest_totals(pages: DataFrame) -> DataFrame:
    """Contributions fetched per rule and overall (NULL keys), duplicates included."""
    parsed = parse_pages(pages)
    fetched = F.when(F.col("valid") & ~F.col("has_error"), contribution_count(parsed)).otherwise(F.lit(0))
    per_rule = (parsed.groupBy("priority", "category", "prefix")
                .agg(F.sum(fetched).cast("bigint").alias("fetched"), F.count(F.lit(1)).alias("pages")))
    total = per_rule.agg(F.sum("fetched").cast("bigint").alias("fetched"),
                         F.sum("pages").cast("bigint").alias("pages"))
    total = total.select(F.lit(None).cast("int").alias("priority"), F.lit(None).cast("string").alias("category"),
                         F.lit(None).cast("string").alias("prefix"), "fetched", "pages")
    return per_rule.unionByName(total)


def page_counts(pages: DataFrame) -> DataFrame:
    """Per rule: fetched contributions of usable pages and landed pages (no total row)."""
    parsed = parse_pages(pages)
    fetched = F.when(F.col("valid") & ~F.col("has_error"), contribution_count(parsed)).otherwise(F.lit(0))
    return parsed.select("priority", "category", "prefix", fetched.cast("bigint").alias("fetched"))


def ingest_progress(pages: DataFrame) -> DataFrame:
    """Running total of fetched contributions after each non-empty usable page, per (run, rule)."""
    parsed = usable_pages(parse_pages(pages))
    n = contribution_count(parsed)
    rows = parsed.filter(n > 0).select("run_id", "priority", "page_no", "landed_at", n.alias("fetched"))
    order = [F.col("page_no").asc_nulls_first(), F.col("landed_at").asc_nulls_first()]
    return running_total(rows, "fetched", order, ["run_id", "priority"], "running")


def collection_state(pages: DataFrame) -> DataFrame:
    """Where each (run, rule) collection stands, from its last page (greatest page_no, then landing)."""
    parsed = parse_pages(pages)
    last = F.max(F.struct("page_no", "landed_at", "status", F.col("p.continue").alias("cursor"), "prefix"))
    agg = parsed.groupBy("run_id", "priority").agg(last.alias("_l"), F.count(F.lit(1)).alias("pages"))
    status = F.col("_l.status")
    return agg.select(
        "run_id", "priority", F.col("_l.prefix").alias("prefix"), "pages",
        F.col("_l.page_no").alias("last_page_no"), status.alias("last_status"),
        F.when(status == MORE, F.col("_l.cursor")).alias("cursor"),
        (status == LAST).alias("complete"))


def latest_top_flags(pages: DataFrame) -> DataFrame:
    """Per fetched revid, the ``top`` flag of its latest copy (greatest landing, then position)."""
    c = contributions(pages).filter(F.col("c.revid").isNotNull())
    latest = F.max(F.struct("landed_at", "run_id", "priority", "page_no", "pos", flag(F.col("c.top")).alias("top")))
    return c.groupBy(F.col("c.revid").alias("revid")).agg(latest.alias("_l")).select("revid", F.col("_l.top").alias("new_top"))


def refresh_top_flags(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored edits with ``top`` taken from the latest fetched copy, plus unseen revisions.

    Returns the full 19-column table with ``changed`` (top differs from the
    stored value) and ``inserted`` (a revision the store lacked).
    """
    latest = latest_top_flags(pages).checkpoint(eager=True)
    side = F.broadcast(latest) if latest.count() <= BROADCAST_KEY_LIMIT else latest
    updated = stored.join(side, "revid", "left")
    top = F.coalesce(F.col("new_top"), F.col("top"))
    kept = updated.select(
        *[top.alias("top") if c == "top" else F.col(c) for c in EDIT_COLUMNS],
        F.coalesce(F.col("new_top") != F.col("top"), F.lit(False)).alias("changed"),
        F.lit(False).alias("inserted"))
    added = new_edit_rows(pages, stored.select("revid")).select(
        *EDIT_COLUMNS, F.lit(False).alias("changed"), F.lit(True).alias("inserted"))
    return kept.unionByName(added)


def rule_yield_per_run(pages: DataFrame, stored_revids: DataFrame) -> DataFrame:
    """Per collection run and rule: what its fetches brought in.

    ``fetched`` counts keyed contributions (repeated landings included),
    ``revisions`` the distinct revids among them, split into ``stored`` (the
    store already holds it), ``refetched`` (not stored, but an earlier run
    fetched it; a run without an id counts as the latest) and ``new``. A
    revision fetched by two rules in one run counts for both. Every run and
    rule with a landed page gets a row, zeros when nothing usable came back.

    Bodies are parsed once: the per (run, rule, revid) partial aggregate is
    checkpointed and both the per-revid first run and the per-rule counts are
    derived from it.
    """
    envelope = ["run_id", "priority", "category", "prefix"]
    keyed = contributions(pages).filter(F.col("c.revid").isNotNull())
    per_rule = (keyed.groupBy(*envelope, F.col("c.revid").alias("revid"))
                .agg(F.count(F.lit(1)).alias("copies"))
                .checkpoint(eager=True))
    per_revid = mark_stored(per_rule.groupBy("revid").agg(F.min("run_id").alias("first_run")), stored_revids)
    joined = per_rule.join(per_revid, "revid")
    first = F.col("first_run").eqNullSafe(F.col("run_id"))
    counted = joined.select(
        *envelope, F.col("copies").alias("fetched"), F.lit(1).cast("bigint").alias("revisions"),
        F.col("stored").cast("bigint").alias("stored"),
        (~F.col("stored") & ~first).cast("bigint").alias("refetched"),
        (~F.col("stored") & first).cast("bigint").alias("new"))
    measures = ["fetched", "revisions", "stored", "refetched", "new"]
    zeros = pages.select(*envelope, *[F.lit(0).cast("bigint").alias(m) for m in measures])
    return (counted.unionByName(zeros).groupBy(*envelope)
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures]))
