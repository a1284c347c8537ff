"""Bring stored edits in line with what the source lists now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.schemas import EDIT_COLUMNS
from editscope.session import broadcast_small
from editscope.sources.pages import contributions


def current_titles(pages: DataFrame) -> DataFrame:
    """(pageid, new_title): each fetched page's title in the latest run that gives one."""
    c = contributions(pages).where("c.pageid is not null and c.title is not null")
    latest = F.max(F.struct("run_id", "c.title"))
    return c.groupBy(F.col("c.pageid").alias("pageid")).agg(latest.alias("_l")).select("pageid", F.col("_l.title").alias("new_title"))


def hidden_comments(pages: DataFrame) -> DataFrame:
    """Revids whose comment is hidden in the latest run that fetched them."""
    hidden = F.coalesce("c.commenthidden", F.lit(False))
    c = contributions(pages).where("c.revid is not null")
    latest = F.max(F.struct("run_id", hidden.alias("hidden")))
    return c.groupBy(F.col("c.revid").alias("revid")).agg(latest.alias("_l")).where("_l.hidden").select("revid")


def sync_edits(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Every stored edit with its page's current title, and without a comment hidden since.

    Adds ``retitled`` and ``redacted`` (title or comment differs from the stored
    value) and ``changed`` (any column does; hiding a comment also clears its
    parsed form). Pages and revisions that were not fetched stay as stored.
    """
    titles = broadcast_small(current_titles(pages))
    hidden = broadcast_small(hidden_comments(pages)).select("revid", F.lit(True).alias("_hidden"))
    both = stored.join(titles, "pageid", "left").join(hidden, "revid", "left")
    shown = lambda name: F.when(F.col("_hidden").isNull(), F.col(name))
    now = {"title": F.coalesce("new_title", "title"), "comment": shown("comment"), "parsedcomment": shown("parsedcomment")}
    differs = {name: ~value.eqNullSafe(F.col(name)) for name, value in now.items()}
    return both.select(*[now.get(c, F.col(c)).alias(c) for c in EDIT_COLUMNS],
                       differs["title"].alias("retitled"), differs["comment"].alias("redacted"),
                       (differs["title"] | differs["comment"] | differs["parsedcomment"]).alias("changed"))
