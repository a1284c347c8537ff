"""Published JSON documents: the top-articles object and the timeline array.

Only the final, bounded report is reduced to one row (at most ``k`` titles
per organisation, or one object per year), then written as a single text
file that replaces the previous document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editscope.functions import articles_from_json
from editscope.schemas import ARTICLE_LIST_SCHEMA
from editscope.sources.store import new_layer_id


def top_articles_json(nested: DataFrame) -> DataFrame:
    """One row, ``value``: ``{school: [{title, total_volume, unique_editors}, ...]}``, schools ascending.

    ``nested`` is the output of ``nest_articles`` (school, articles JSON text).
    """
    entries = F.array_sort(F.collect_list(F.struct("school", articles_from_json("articles"))))
    doc = F.to_json(F.map_from_entries(entries), {"ignoreNullFields": "false"})
    return nested.agg(F.coalesce(doc, F.lit("{}")).alias("value"))


def timeline_json(objects: DataFrame) -> DataFrame:
    """One row, ``value``: ``[{"year": Y, <school>: {edit_count, edit_volume}, ...}, ...]`` in year order.

    ``objects`` is the output of ``timeline_objects`` (year, schools JSON text).
    """
    body = F.regexp_replace(F.col("schools"), r"^\{", "")
    item = F.when(F.col("schools") == "{}", F.concat(F.lit('{"year":'), F.col("year").cast("string"), F.lit("}"))) \
        .otherwise(F.concat(F.lit('{"year":'), F.col("year").cast("string"), F.lit(","), body))
    items = F.array_sort(F.collect_list(F.struct("year", item.alias("o"))))
    return objects.agg(F.concat(F.lit("["), F.concat_ws(",", F.transform(items, lambda x: x["o"])), F.lit("]")).alias("value"))


def write_document(doc: DataFrame, path: str) -> None:
    """Replace the document at ``path`` (a folder holding one text file)."""
    doc.coalesce(1).write.mode("overwrite").text(path)


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """A written document as one row of text, ``value``."""
    return spark.read.text(path, wholetext=True)


def publish_document(doc: DataFrame, place: str) -> None:
    """Replace the document published at ``place``.

    Each publication is a new version beside the old one, so readers never meet a
    half-written document and nothing that was there before is removed.
    """
    doc.coalesce(1).write.text(f"{place.rstrip('/')}/version={new_layer_id()}")


def published_document(spark: SparkSession, place: str) -> DataFrame:
    """The document published last at ``place``, as one row of text, ``value``."""
    versions = spark.read.schema("value string, version string").option("wholetext", True).text(place)
    return versions.agg(F.max_by("value", "version").alias("value"))


def read_top_articles_document(doc: DataFrame) -> DataFrame:
    """Flat ranked rows ``school, rn, title, total_volume, unique_editors`` from a document.

    ``rn`` is the 1-based position in each school's list; a school whose list
    is null gives no rows.
    """
    parsed = doc.select(F.from_json("value", T.MapType(T.StringType(), ARTICLE_LIST_SCHEMA)).alias("m"))
    per_school = parsed.select(F.explode("m").alias("school", "articles"))
    rows = per_school.select("school", F.posexplode("articles").alias("_pos", "a"))
    return rows.select("school", (F.col("_pos") + 1).cast("bigint").alias("rn"),
                       F.col("a.title").alias("title"), F.col("a.total_volume").alias("total_volume"),
                       F.col("a.unique_editors").alias("unique_editors"))
