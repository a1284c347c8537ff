"""Streaming ingest and streaming reports.

All jobs read files as they land in a folder (``readStream`` with a fixed
schema), keep their progress in a checkpoint folder, and resume from it after
a restart. None uses an event-time watermark: edits and pages of any age are
accepted, because a revision fetched late still belongs to its year.

Outputs are written per micro-batch under ``batch=<id>/attempt=<t>/``; a batch
that is replayed after a failure writes a new attempt, and readers take only
the latest attempt of each batch, so a replay never counts twice and nothing
written earlier is deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from editscope.operators.ingest import page_counts
from editscope.operators.reports import TOP_K, known_schools_only
from editscope.operators.timeline import END, START, timeline_buckets, timeline_from_buckets
from editscope.plans.ingest import ingest_pages
from editscope.sources.store import EditStore, new_layer_id
from editscope.sources.tables import canonical_edits


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``source`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with the available-now trigger has drained its input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _attempt() -> str:
    return f"{time.time_ns():020d}"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("append").parquet(f"{root}/batch={batch_id}/attempt={_attempt()}")


def _with_batch_columns(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch", T.LongType()),
                                         T.StructField("attempt", T.StringType())])


def _all_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of every batch, each batch's latest attempt only.

    The latest attempts (one row per batch) are broadcast: a shuffle by batch would
    gather all rows of a batch in one task.
    """
    rows = spark.read.schema(_with_batch_columns(schema)).parquet(root)
    latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(latest), ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def _last_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest batch's latest attempt (for complete-mode results)."""
    rows = spark.read.schema(_with_batch_columns(schema)).parquet(root)
    last = rows.select(F.max("batch")).scalar()
    attempt = rows.filter(F.col("batch") == last).select(F.max("attempt")).scalar()
    return rows.filter((F.col("batch") == last) & (F.col("attempt") == attempt)).drop("batch", "attempt")


def _start(stream: DataFrame, checkpoint: str, fn, output_mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def ingest_pages_stream(spark: SparkSession, source: str, store: EditStore, checkpoint: str,
                        schema: T.StructType, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest response pages continuously into ``store``.

    Each micro-batch runs the batch ingest (quarantine, set aside keyless
    rows, append unseen revids) before Spark records the batch as done, so
    delivery is at least once and the revid check makes a replay add nothing.
    """
    pages = read_stream(spark, source, schema, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        ingest_pages(store, df, new_layer_id())

    return _start(pages, checkpoint, batch)


_TOTALS_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()), T.StructField("category", T.StringType()),
    T.StructField("prefix", T.StringType()), T.StructField("fetched", T.LongType()),
    T.StructField("pages", T.LongType())])


def stream_ingest_totals(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                         schema: T.StructType, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Fetched contributions and landed pages per rule, kept current as pages land.

    A stateful streaming aggregation: its state (one row per rule) lives in
    the checkpoint, so a restart resumes without double counting. The small
    complete result is written after every batch.
    """
    pages = read_stream(spark, source, schema, max_files_per_trigger)
    totals = (page_counts(pages).groupBy("priority", "category", "prefix")
              .agg(F.sum("fetched").cast("bigint").alias("fetched"), F.count(F.lit(1)).alias("pages")))
    return _start(totals, checkpoint, lambda df, bid: _write_batch(df, out_root, bid), "complete")


def read_ingest_totals(spark: SparkSession, out_root: str) -> DataFrame:
    return _last_batch(spark, out_root, _TOTALS_SCHEMA)


_BUCKET_SCHEMA = T.StructType([
    T.StructField("school", T.StringType()), T.StructField("_sb", T.IntegerType()),
    T.StructField("_cb", T.IntegerType()), T.StructField("_s", T.LongType()), T.StructField("_c", T.LongType())])


def stream_yearly_timeline(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                           schema: T.StructType, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the yearly-timeline buckets current as stored edit rows land.

    The state is one row per (school, size year, count year), so it stays
    small however many edits arrive, and old or late edits still update every
    later year when the timeline is read.
    """
    edits = canonical_edits(read_stream(spark, source, schema, max_files_per_trigger))
    buckets = timeline_buckets(edits)
    return _start(buckets, checkpoint, lambda df, bid: _write_batch(df, out_root, bid), "complete")


def read_yearly_timeline(spark: SparkSession, out_root: str, start: int = START, end: int = END) -> DataFrame:
    return timeline_from_buckets(_last_batch(spark, out_root, _BUCKET_SCHEMA), start, end)


_ARTICLE_PART_SCHEMA = T.StructType([
    T.StructField("school", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()), T.StructField("size_sum", T.LongType()),
    T.StructField("sized", T.LongType())])


def stream_top_articles(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                        schema: T.StructType, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the top-articles report current as stored edit rows land.

    Exact distinct editor counts cannot be merged from counts alone, so each
    micro-batch writes its partial sums per (school, title, user); the report
    merges all partials when read.
    """
    edits = canonical_edits(read_stream(spark, source, schema, max_files_per_trigger))

    def batch(df: DataFrame, batch_id: int) -> None:
        part = (known_schools_only(df).groupBy("school", "title", "user")
                .agg(F.sum("size").alias("size_sum"), F.count("size").alias("sized")))
        _write_batch(part, state_root, batch_id)

    return _start(edits, checkpoint, batch)


def read_top_articles(spark: SparkSession, state_root: str, k: int = TOP_K) -> DataFrame:
    parts = _all_batches(spark, state_root, _ARTICLE_PART_SCHEMA)
    stats = (parts.groupBy("school", "title")
             .agg(F.when(F.sum("sized") > 0, F.sum("size_sum")).cast("bigint").alias("total_volume"),
                  F.count_distinct("user").cast("bigint").alias("unique_editors")))
    w = Window.partitionBy("school").orderBy(F.col("total_volume").desc_nulls_last(), F.col("title").asc_nulls_first())
    ranked = stats.withColumn("rn", F.row_number().over(w).cast("bigint")).filter(F.col("rn") <= k)
    return ranked.select("school", "rn", "title", "total_volume", "unique_editors")
