"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its distinct five-word shingles. Min-max hashing keeps
both the smallest and the largest value of each permutation, so a signature of
``2 * PERMUTATIONS`` values costs half the hash evaluations. The values form
``BANDS`` bands of ``ROWS``; documents that agree in a whole band are candidates,
and every candidate link is confirmed on the full sets.

With 30 bands of 6 values, a pair of similarity 0.85 is missed with a chance of
7 in 10 million, and a more similar pair less often.

Only components are asked for, so pairs are not listed within groups:

1. Documents with equal sets form a class, found by hash; its smallest id stands
   for it from there on.
2. Each bucket's members are compared with the bucket's smallest id only.
3. The links found give components. Where a bucket still holds several, its
   documents are joined on their rarest shingles, which finds every link left
   between different components without pairing a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.llm.components import connected_components
from editscope.llm.text_codes import SPACED, lower, mix, run_hashes, runs, slices
from editscope.session import checkpoint_root, new_job_dir

SHINGLE_WORDS = 5
BANDS, ROWS = 30, 6
PERMUTATIONS = BANDS * ROWS // 2
SIMILARITY_PERCENT = 85

_random = np.random.default_rng(20_011)
_PERMUTE = _random.integers(1, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, max(SHINGLE_WORDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 512


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; fewer than five words count as one shingle."""
    for _, codes, bounds in slices(texts):
        codes = lower(codes)
        start, end, first = runs(codes, bounds, SPACED)
        words = run_hashes(codes, start, end)
        joined = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            joined += words[k:k + len(joined)] * _PLACE[k]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(joined[a:b - SHINGLE_WORDS + 1])
            else:
                short = words[a:b]
                yield mix(np.sum(short * _PLACE[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else short


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One bucket number per band of the min-max signature."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    most = np.zeros(PERMUTATIONS, np.uint64)
    for k in range(0, len(shingles), _BLOCK):
        values = shingles[k:k + _BLOCK, None] * _PERMUTE
        np.minimum(least, values.min(axis=0), out=least)
        np.maximum(most, values.max(axis=0), out=most)
    bands = np.concatenate((least, most)).reshape(BANDS, ROWS)
    return mix((mix(bands) * _PLACE[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count, one, two, buckets = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            count.append(len(s))
            one.append(s.sum(dtype=np.uint64))
            two.append(mix(s).sum(dtype=np.uint64))
            buckets.append(band_hashes(s).view(np.int64) if len(s) else np.empty(0, np.int64))
        offsets = np.concatenate(([0], np.cumsum([len(b) for b in buckets]))).astype(np.int32)
        flat = np.concatenate(buckets) if buckets else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(count, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
             pa.array(np.array(two, np.uint64).view(np.int64)), pa.ListArray.from_arrays(offsets, flat)],
            ["id", "n_shingles", "set_one", "set_two", "buckets"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), _BLOCK):
            rows = batch.slice(first, _BLOCK)
            sets = [s.view(np.int64) for s in shingle_sets(rows.column(1))]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _across_components(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can still be similar enough.

    ``left`` has id, n_shingles and component. With every set sorted by how many
    of these documents hold a shingle, rarest first, two similar sets must share
    one of their first few shingles. How many is exact arithmetic on the sizes,
    so no link is lost, and noisy copies of one text, whose first shingles are
    all their own, are never paired.
    """
    shingles = sets.join(left.select("id"), "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    holders = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    n = F.col("n_shingles")
    first = (shingles.join(holders, "shingle").join(left, "id")
             .withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("holders", "shingle")))
             .where((F.col("holders") > 1) & (100 * (F.col("place") - 1) <= (100 - percent) * n))
             .select("shingle", "id", "component", "place", n.alias("n")).checkpoint())
    x, y = first.alias("x"), first.alias("y")
    # The smallest intersection of sizes n and m with n + m - i <= 100 * i / percent.
    least = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / F.lit(100 + percent) - F.lit(1e-9))
    smaller = (F.col("x.n") < F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.id") < F.col("y.id")))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & smaller & (F.col("x.component") != F.col("y.component"))
                   & (F.col("x.n") >= least) & (F.col("x.place") <= F.col("x.n") - least + 1) & (F.col("y.place") <= F.col("y.n") - least + 1))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents link when 100 * intersection >= ``percent`` * union of their
    shingle sets; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that has it. Null and empty texts have no
    shingles and link with nothing. A row without an id has no component and is
    kept. Rows that share an id count as one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(_sketch, "id bigint, n_shingles bigint, set_one bigint, set_two bigint, buckets array<bigint>").checkpoint()
    same_set = ["n_shingles", "set_one", "set_two"]
    classes = sketches.where("n_shingles > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("first_id"))
    members = (sketches.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
               .select("id", "n_shingles", F.explode("buckets").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last")
    members = members.join(shared.select("bucket", "pivot"), "bucket").checkpoint()

    store = new_job_dir(spark, "candidate-sets")
    (texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
     .mapInArrow(_sets, "id bigint, shingles array<bigint>").write.parquet(store))
    sets = spark.read.schema("id bigint, shingles array<bigint>").parquet(store)

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
                .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
                .where(100 * both >= percent * (F.size("shingles_a") + F.size("shingles_b") - both))
                .select("a", "b").checkpoint())

    links = confirmed(members.where("id > pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct())
    found = connected_components(links)
    labelled = members.join(found, "id", "left").select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("bucket")
    left = labelled.join(mixed, "bucket", "left_semi").select("id", "n_shingles", "component").dropDuplicates(["id"]).checkpoint()
    component = connected_components(links.unionByName(confirmed(_across_components(left, sets, percent))))

    of_class = (classes.join(component, classes.first_id == component.id, "left")
                .select(*same_set, F.coalesce("component", "first_id").alias("class_component")))
    out = sketches.drop("buckets").join(of_class, same_set, "left")
    whole = F.when(F.col("id").isNotNull(), F.coalesce("class_component", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", whole.alias("component_id"),
                      F.coalesce(F.col("id") == whole, F.lit(True)).alias("kept"))
