"""Ready-to-run corpus queries over a folder of tables, one function per operator.

Each takes (spark, data_dir), applies its operator to the whole table and derives
the columns to report. ``data_dir`` holds ``<table>.parquet`` files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm import (byte_bpe, chat_format, decontamination, embedding_duplicates, language_id, license_scan,
                           near_duplicates, phrases, quality, secret_scan, sharding, source_mix)

RANKS = "byte_bpe_multi_50k.tiktoken"  # vocabulary in the folder that TOKENIZER_DIR names
KEEP_SCORE = 0.7  # quality from which a document is predicted to be good


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and text checksum."""
    shards = sharding.shard_documents(_table(spark, data_dir, "documents"))
    return shards.select("doc_id", sharding.text_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes from every document."""
    mixed = source_mix.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("bigint").alias("taken"), "source", "copies")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.span_text(known), 256).alias("base_sha256"), secret_scan.span_text(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    weights = quality.train_quality(docs.where(~held_out()).select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id"))
    return (quality.score_quality(docs, weights)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, and which one of each to keep."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that is not the beginning of a longer one, rendered for training."""
    return chat_format.render_conversations(_table(spark, data_dir, "conversations"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector among those with its label."""
    return embedding_duplicates.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices that documents hold."""
    return license_scan.license_notices(_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages that documents hold, edited copies included."""
    return decontamination.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train_languages(docs.where(~held_out()))
    return language_id.predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    ranks = byte_bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    tokens = byte_bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_tokens(tokens.select("doc_id", "token_ids"), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
