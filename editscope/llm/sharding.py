"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a 64-bit key: 32 bits of the text's hash, then 32 bits
of the id's hash, so equal texts are neighbours. Shard boundaries are found by
counting the exact bytes between candidate boundaries over all keys and probing
again inside the interval that holds each boundary, until it lies within
tolerance. Coarse candidates fall between different texts, so equal texts stay
together unless there are too many of them for one shard. Then the documents
are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.session import checkpoint_root

SHARDS = 16
TOLERANCE = 0.001          # of one shard's bytes
PART_BYTES = 256 << 20     # a shard is sorted and written in parts of about this size
LEAST_PARTS = 4            # per shard, so that small inputs also use every executor
PROBES = 256               # candidate boundaries per round and unresolved boundary
_LOW, _HIGH = -(1 << 63), 1 << 63


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text and one byte for the separator; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                    part_bytes: int = PART_BYTES) -> DataFrame:
    """Add ``shard`` (from 0), ``part`` and ``slot`` (gapless from 0 in each shard) to every row.

    Shards differ by at most twice the tolerance or one document, and by rows
    that are equal in id and text, which stay together. Null texts and ids have
    keys of their own. An empty table stays empty. Existing columns named
    ``shard``, ``part`` or ``slot`` are replaced; all others pass unchanged.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("shard", "part", "slot")
    own = {c: f"own_{k}" for k, c in enumerate(docs.columns)}  # no column of the documents shares a name with those used here
    docs, id_col, text_col = docs.toDF(*own.values()), own[id_col], own[text_col]
    text_half = F.xxhash64(F.col(text_col)).bitwiseAND(F.lit(-(1 << 32)))
    key = text_half.bitwiseOR(F.xxhash64(F.col(id_col)).bitwiseAND(F.lit((1 << 32) - 1)))
    keys = docs.select(key.alias("key"), text_bytes(F.col(text_col)).alias("size")).checkpoint()
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_shard = max(LEAST_PARTS, -(-total // (shards * part_bytes)))
    boundaries = _boundaries(keys, total, shards, per_shard)

    edges = np.array(boundaries, np.int64)

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(), side="right").astype(np.int32))

    counts = _counted(keys, boundaries)  # bytes and rows of each part, a bounded table
    before = {p: int(sum(counts[q][1] for q in range(p - p % per_shard, p) if q in counts)) for p in range(len(boundaries) + 1)}
    start = F.element_at(F.array(*[F.lit(before[p]).cast("bigint") for p in sorted(before)]), F.col("part") + 1)
    in_part = Window.partitionBy("part").orderBy("_key", F.col(id_col))
    columns = [F.col(name).alias(c) for c, name in own.items()]
    return (docs.withColumn("_key", key).withColumn("part", part_of("_key"))
            .withColumn("_place", F.row_number().over(in_part))
            .select(*columns, F.floor(F.col("part") / per_shard).cast("int").alias("shard"), "part",
                    (start + F.col("_place") - 1).cast("bigint").alias("slot")))


def _counted(keys: DataFrame, edges: list[int]) -> dict[int, tuple[int, int]]:
    """Exact bytes and rows of each interval between sorted edges; interval 0 lies below the first."""
    edge = np.array(edges, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(edge) + 1, np.int64), np.zeros(len(edge) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(edge, batch.column(0).to_numpy(), side="right")
            np.add.at(size, at, batch.column(1).to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        held = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(size[held]), pa.array(rows[held])], ["interval", "bytes", "n"])

    found = keys.mapInArrow(count, "interval bigint, bytes bigint, n bigint").groupBy("interval").agg(F.sum("bytes"), F.sum("n"))
    return {r[0]: (r[1], r[2]) for r in found.collect()}


def _boundaries(keys: DataFrame, total: int, shards: int, per_shard: int) -> list[int]:
    """Keys at which parts begin, from the second on.

    Every shard boundary is probed until the bytes below it are within
    tolerance of its share; the parts inside a shard need only a quarter of a
    part. A boundary's interval shrinks by ``PROBES`` each round, so eight
    rounds reach single keys.
    """
    parts = shards * per_shard
    allowed = {i: (TOLERANCE * per_shard if i % per_shard == 0 else 0.25) * total / parts for i in range(1, parts)}
    spans = {i: (_LOW, _HIGH) for i in allowed}
    chosen: dict[int, int] = {}
    while spans:
        probes = sorted({lo + (hi - lo) * k // PROBES for lo, hi in set(spans.values()) for k in range(PROBES + 1)} - {_LOW, _HIGH})
        counts = _counted(keys, probes)
        below = np.cumsum([counts.get(k, (0, 0))[0] for k in range(len(probes))])
        for i in list(spans):
            target = total * i / parts
            k = int(np.searchsorted(below, target, side="right"))  # the first probe with more bytes below it
            near = min((j for j in (k - 1, k) if 0 <= j < len(probes)), key=lambda j: abs(below[j] - target))
            lo = probes[k - 1] if k else _LOW
            hi = probes[k] if k < len(probes) else _HIGH
            if abs(below[near] - target) <= allowed[i] or hi - lo <= 1:
                chosen[i] = probes[near]
                del spans[i]
            else:
                spans[i] = (lo, hi)
    return [chosen[i] for i in range(1, parts)]
