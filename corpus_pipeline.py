"""Prepare a document table for training, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir), works on
everything the stage before it kept, and returns the documents it keeps with their
columns unchanged; the last adds each document's place in the shards. ``run``
writes every stage's result as Parquet in the session's shared working folder and
reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm.decontamination import benchmark_passages
from editscope.llm.language_id import UNDETERMINED, predict_languages, train_languages
from editscope.llm.near_duplicates import near_duplicates
from editscope.llm.queries import held_out
from editscope.llm.sharding import shard_documents
from editscope.llm.source_mix import mix_sources
from editscope.session import new_job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, whose language cannot be told."""
    model = train_languages(docs.where(~held_out()))
    guess = predict_languages(docs, model)
    return guess.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near-duplicates; rows without an id stay."""
    repeats = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its share of words."""
    return mix_sources(docs).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document a shard and a slot in it; shards have nearly equal bytes."""
    return shard_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_job_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
