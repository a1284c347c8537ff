"""The top-articles report and its building blocks.

Volume is the summed ``size`` (the page length after each edit), editors are
distinct non-NULL ``user`` texts, and titles are grouped exactly as stored
(byte for byte; the talk page of an article is a different title). Within an
organisation titles rank by volume descending with NULL last, then by title
in code-point order with NULL first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions import articles_to_json
from editscope.operators.ordering import number_rows
from editscope.session import broadcast_small, checkpoint_root

TOP_K = 15


def known_schools_only(edits: DataFrame) -> DataFrame:
    """Edits that carry an organisation: ``school`` neither NULL nor empty (no trimming)."""
    return edits.filter(F.col("school").isNotNull() & (F.col("school") != ""))


def article_stats(edits: DataFrame) -> DataFrame:
    """Per (school, title): ``total_volume``, ``unique_editors`` and ``edits``.

    Distinct editors are counted exactly; Spark pre-aggregates on
    (school, title, user) before each shuffle, so a hot title or address
    sends one partial row per task rather than its raw rows.
    """
    return (known_schools_only(edits)
            .groupBy("school", "title")
            .agg(F.sum("size").cast("bigint").alias("total_volume"),
                 F.count_distinct("user").cast("bigint").alias("unique_editors"),
                 F.count(F.lit(1)).alias("edits")))


def _rank_order() -> list[Column]:
    return [F.col("total_volume").desc_nulls_last(), F.col("title").asc_nulls_first()]


def rank_articles(stats: DataFrame) -> DataFrame:
    """Number every title within its school by volume, with no cut.

    Uses the distributed numbering of ``number_rows``: one school may hold a
    large share of all titles, so its titles are never gathered in one task.
    """
    ranked = number_rows(stats.select("school", "title", "total_volume"), _rank_order(), ["school"], "rn")
    return ranked.select("school", "rn", "title", "total_volume")


def top_articles(edits: DataFrame, k: int = TOP_K) -> DataFrame:
    """At most ``k`` titles per school; ties never extend the list.

    ``row_number() <= k`` plans as a window group limit, which keeps only the
    top ``k`` rows per school in every task before the shuffle by school.
    """
    stats = article_stats(edits)
    w = Window.partitionBy("school").orderBy(*_rank_order())
    ranked = stats.withColumn("rn", F.row_number().over(w).cast("bigint")).filter(F.col("rn") <= k)
    return ranked.select("school", "rn", "title", "total_volume", "unique_editors")


def edits_until(edits: DataFrame, cutoff: Column) -> DataFrame:
    """Edits made at or before ``cutoff``; rows without a time never qualify."""
    return edits.filter(F.col("timestamp") <= cutoff)


def top_articles_as_of(edits: DataFrame, cutoff: Column, k: int = TOP_K) -> DataFrame:
    """The top-articles report counting only edits made at or before ``cutoff``."""
    return top_articles(edits_until(edits, cutoff), k)


def compare_top_articles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each title's place, volume and editors in two top-articles reports; NULL where it is in only one."""
    measures = {"rn": "rn", "volume": "total_volume", "editors": "unique_editors"}
    tagged = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    side = lambda column, late: F.max(F.when(F.col("_after") == late, F.col(column)))
    return tagged.groupBy("school", "title").agg(*[
        side(column, late).alias(f"{name}_{'after' if late else 'before'}") for name, column in measures.items() for late in (False, True)])


def nest_articles(top: DataFrame) -> DataFrame:
    """One row per school with its ranked list as JSON text ``articles``.

    Members are exactly title, total_volume and unique_editors, NULLs written
    as JSON null. Each list holds at most ``k`` entries, so the per-school
    collect is bounded.
    """
    items = F.sort_array(F.collect_list(F.struct("rn", "title", "total_volume", "unique_editors")))
    listed = top.groupBy("school").agg(items.alias("_items"))
    articles = F.transform("_items", lambda x: F.struct(
        x["title"].alias("title"), x["total_volume"].alias("total_volume"),
        x["unique_editors"].alias("unique_editors")))
    return listed.select("school", articles_to_json(articles).alias("articles"))


TALK_NAMESPACE = 1


def talk_page_share(edits: DataFrame) -> DataFrame:
    """Per school: edits and volume on talk pages (namespace 1) and their shares of the school's totals."""
    talk = F.col("ns") == TALK_NAMESPACE
    per = (known_schools_only(edits).groupBy("school")
           .agg(F.count(F.lit(1)).alias("edits"),
                F.count_if(F.coalesce(talk, F.lit(False))).cast("bigint").alias("talk_edits"),
                F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
                F.coalesce(F.sum(F.when(talk, F.col("size"))), F.lit(0)).cast("bigint").alias("talk_volume")))
    return per.select("school", "edits", "talk_edits",
                      F.try_divide(F.col("talk_edits").cast("double"), F.col("edits")).alias("talk_edit_share"),
                      "volume", "talk_volume",
                      F.try_divide(F.col("talk_volume").cast("double"), F.col("volume")).alias("talk_volume_share"))


def editor_concentration(edits: DataFrame) -> DataFrame:
    """Per school: its busiest address and that address's share of the school's edits.

    Counts are pre-aggregated per (school, user), so a gateway address holding
    a large share of all edits costs one partial row per task. Ties go to the
    smallest address text; NULL addresses count as edits but never as editors.
    """
    per_user = known_schools_only(edits).groupBy("school", "user").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.min(F.when(F.col("user").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("user"))))
    per = per_user.groupBy("school").agg(
        F.sum("n").cast("bigint").alias("edits"), F.count("user").cast("bigint").alias("editors"),
        busiest.alias("_b"))
    top_n = (-F.col("_b.neg")).cast("bigint")
    return per.select("school", "edits", "editors", F.col("_b.user").alias("top_editor"),
                      top_n.alias("top_editor_edits"),
                      F.try_divide(top_n.cast("double"), F.col("edits")).alias("top_editor_share"))


def shared_titles(edits: DataFrame, min_schools: int = 2) -> DataFrame:
    """Titles edited from at least ``min_schools`` organisations: ``title, schools, edits, volume``.

    Shows the interests campuses share. Edits are aggregated per
    (title, school) first, then per title, so no pairs of organisations are
    formed and a hot title costs one partial row per task and school. NULL
    titles are left out; ``volume`` is the summed size, 0 when no size is known.
    """
    per = (known_schools_only(edits).filter(F.col("title").isNotNull())
           .groupBy("title", "school").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("s")))
    out = per.groupBy("title").agg(F.count(F.lit(1)).cast("bigint").alias("schools"),
                                   F.sum("n").cast("bigint").alias("edits"),
                                   F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("volume"))
    return out.filter(F.col("schools") >= min_schools)


def title_affinity(edits: DataFrame) -> DataFrame:
    """Per (school, title): its edits, those expected if all schools spread theirs alike, and their ratio.

    Totals come from the per-title counts, computed once: a title has at most one
    row per school, and the schools' totals are a small table.
    """
    checkpoint_root(edits.sparkSession)
    counts = known_schools_only(edits).groupBy("school", "title").agg(F.count(F.lit(1)).alias("edits")).checkpoint()
    schools = counts.groupBy("school").agg(F.sum("edits").alias("_school"))
    schools = schools.withColumn("_all", F.sum("_school").over(Window.partitionBy()))
    expected = F.col("_school").cast("double") * F.sum("edits").over(Window.partitionBy("title")) / F.col("_all")
    return (counts.join(broadcast_small(schools), "school").withColumn("expected", expected)
            .select("school", "title", "edits", "expected", (F.col("edits") / F.col("expected")).alias("affinity")))
