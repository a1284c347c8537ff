"""Article coordinate points: bounds, rescaling and title search.

Points come from ``editscope.sources.points.load_points``: ``file_name, idx,
u1, u2, u3, title``. Bounds are taken over all points of all files, before
any search, and each axis is rescaled independently to [-10, 10].
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.operators.reports import known_schools_only
from editscope.session import broadcast_small

AXES = ("u1", "u2", "u3")
SEARCH_LIMIT = 50
MIN_TERM_LENGTH = 2
SCATTER = 0.02  # how far titles with the same editors are spread, on a map of radius 1


def point_bounds(points: DataFrame) -> DataFrame:
    """One row: least and greatest non-NULL value of each axis, and the point count."""
    aggs = []
    for a in AXES:
        aggs += [F.min(a).alias(f"min_{a}"), F.max(a).alias(f"max_{a}")]
    return points.agg(*aggs, F.count(F.lit(1)).alias("n"))


def scale_points(points: DataFrame, span: float = 20.0) -> DataFrame:
    """``file_name, idx, title, x, y, z`` with ``((u - min) / (max - min) - 0.5) * span``.

    The bounds are computed first as one global aggregate (partial per task,
    one row in the end) and read on the driver as six numbers; the rescaling
    is then a plain projection of the points, with no join and no subquery.
    A NULL input or a constant axis gives NULL.
    """
    b = point_bounds(points).first()
    out = []
    for a, name in zip(AXES, ("x", "y", "z")):
        lo, hi = b[f"min_{a}"], b[f"max_{a}"]
        if lo is None or hi is None or hi == lo:
            scaled = F.lit(None).cast("double")
        else:
            scaled = ((F.col(a) - F.lit(float(lo))) / F.lit(float(hi - lo)) - 0.5) * span
        out.append(scaled.alias(name))
    return points.select("file_name", "idx", "title", *out)


def match_titles(points: DataFrame, term: str, min_len: int = MIN_TERM_LENGTH) -> DataFrame:
    """Points whose title contains ``term`` as a literal substring, ignoring case.

    A term shorter than ``min_len`` characters matches nothing; the term is not
    trimmed, and ``%``, ``_`` and ``.`` are plain characters.
    """
    if term is None or len(term) < min_len:
        return points.limit(0)
    return points.filter(F.lower(F.col("title")).contains(F.lower(F.lit(term))))


def search_titles(points: DataFrame, term: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """The first ``limit`` matches in (file_name, idx) order with their 1-based ``pos``.

    ``orderBy().limit()`` plans as a distributed top-k; only ``limit`` rows are
    numbered afterwards.
    """
    order = [F.col("file_name").asc_nulls_first(), F.col("idx").asc_nulls_first()]
    hits = match_titles(points, term).orderBy(*order).limit(limit)
    pos = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return hits.select(pos.alias("pos"), *[c for c in hits.columns])


def locate_points(scaled: DataFrame, ordinals) -> DataFrame:
    """Scaled points whose ``idx`` is one of ``ordinals``, in every file."""
    wanted = sorted({int(o) for o in ordinals})
    return scaled.filter(F.col("idx").isin(wanted))


def points_per_title(points: DataFrame) -> DataFrame:
    """Per distinct non-NULL title: its number of points and its first (file, idx)."""
    first = F.min(F.struct("file_name", "idx"))
    return (points.filter(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count(F.lit(1)).alias("points"), first.alias("_f"))
            .select("title", "points", F.col("_f.file_name").alias("first_file"), F.col("_f.idx").alias("first_idx")))


def map_layer(scaled: DataFrame, edits: DataFrame) -> DataFrame:
    """Every scaled point with the edits of its article, and the school that made most of them.

    A title's trailing carriage return, left by some coordinate files, is not part
    of the article's name. Edits are counted per title before the join. Ties go to
    the first school in code-point order; a point without edits has none.
    """
    per_school = known_schools_only(edits).where("title is not null").groupBy("title", "school").agg(F.count(F.lit(1)).alias("n"))
    per_title = per_school.groupBy(F.col("title").alias("_article")).agg(
        F.sum("n").alias("edits"), F.count(F.lit(1)).alias("schools"), F.min(F.struct((-F.col("n")).alias("less"), "school")).alias("_most"))
    article = F.when(F.col("title").endswith("\r"), F.col("title").substr(F.lit(1), F.length("title") - 1)).otherwise(F.col("title"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return scaled.withColumn("_article", article).join(per_title, "_article", "left").select(
        "file_name", "idx", "title", "x", "y", "z", number(F.col("edits")).alias("edits"), number(F.col("schools")).alias("schools"),
        F.col("_most.school").alias("school"), number(-F.col("_most.less")).alias("school_edits"))


def place_titles(edits: DataFrame) -> DataFrame:
    """(title, u1, u2, u3): a map on which titles edited by the same schools lie near each other.

    The schools stand evenly spread on a sphere, along a spiral from pole to pole,
    and every title at the mean place of its edits. Titles with equal shares would
    coincide, so each is moved a little, by its own hash; that also keeps an axis
    from being constant when there is a single school.
    """
    counts = known_schools_only(edits).where("title is not null").groupBy("title", "school").agg(F.count(F.lit(1)).alias("n"))
    schools = known_schools_only(edits).select("school").distinct()
    step = (F.row_number().over(Window.orderBy("school")) - 0.5) / F.count(F.lit(1)).over(Window.partitionBy())
    turn = math.pi * (1 + math.sqrt(5)) * F.count(F.lit(1)).over(Window.partitionBy())
    on_sphere = schools.select("school", (1 - 2 * step).alias("u3"), (turn * step).alias("_angle"))
    width = F.sqrt(1 - F.col("u3") * F.col("u3"))
    places = on_sphere.select("school", (width * F.cos("_angle")).alias("u1"), (width * F.sin("_angle")).alias("u2"), "u3")
    moved = lambda axis: SCATTER * (F.pmod(F.xxhash64("title", F.lit(axis)), F.lit(2001)) / 1000 - 1)
    return (counts.join(broadcast_small(places), "school").groupBy("title")
            .agg(*[(F.sum(F.col("n") * F.col(a)) / F.sum("n")).alias(a) for a in AXES])
            .select("title", *[(F.col(a) + moved(a)).alias(a) for a in AXES]))
