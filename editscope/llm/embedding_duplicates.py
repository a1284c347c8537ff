"""Near-duplicate vectors by dual traversal of cover trees.

Vectors are scaled to length 1, where cosine similarity s is the distance
sqrt(2 - 2s), so the triangle inequality prunes. A cover tree has nested levels
whose radii halve; a node covers its descendants within a known radius. Two nodes
can hold a close pair only if their centres are no farther apart than both radii
and the threshold together. Node pairs that pass are split until leaves remain,
and only those are compared vector by vector, so the pairs found are exact.

The top of each label's tree is built from a bounded sample and spread over the
cluster: every vector goes to its nearest top node, and node pairs that pass the
bound become tasks. Large nodes are cut into chunks, so a task holds at most two.
Equal vectors are one entry with a count. Tasks return counts and one link per
vector to its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.llm.components import connected_components
from editscope.session import checkpoint_root

COSINE = 0.93
TOP_SAMPLE = 20_000   # vectors that shape the top levels, over all labels
TOP_NODES = 64        # per label at most
CHUNK = 2_000         # vectors of a node compared in one task
LEAF = 32
BLOCK = 512           # vectors measured against all centres at once
_SLACK = 1e-6         # rounding of distances, far above double precision


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep rows whose vector has a direction; add it in double precision."""
    for batch in batches:
        kept, units = [], []
        for i, v in enumerate(batch.column(2).to_pylist()):
            v = np.array([np.nan if x is None else x for x in v or ()], np.float64)
            most = np.abs(v).max(initial=0.0)
            if most > 0 and np.isfinite(v).all():
                v = v / most
                kept.append(i)
                units.append(v / np.sqrt(v @ v))
        rows = batch.select([0, 1]).take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(units, pa.list_(pa.float64()))], ["id", "label", "unit"])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def net(points: np.ndarray, radius: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Centres (row numbers) farther than ``radius`` apart that cover all points, and each point's nearest centre."""
    nearest, owner, centres = np.full(len(points), np.inf), np.zeros(len(points), np.int64), []
    while len(points) and nearest.max() > radius and (most is None or len(centres) < most):
        far = int(nearest.argmax())
        d = _distances(points, points[far:far + 1])[:, 0]
        closer = d < nearest
        nearest[closer], owner[closer] = d[closer], len(centres)
        centres.append(far)
        nearest[far] = 0
    return np.array(centres, np.int64), owner


def cover(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Like ``net``, for any number of centres: points are taken in order, a block at a time."""
    centres: list[int] = []
    for first in range(0, len(points), BLOCK):
        block = points[first:first + BLOCK]
        free = np.flatnonzero(_distances(block, points[centres]).min(axis=1, initial=np.inf) > radius)
        near = _distances(block[free], block[free]) <= radius
        still = np.ones(len(free), bool)
        for k in range(len(free)):
            if still[k]:
                centres.append(first + int(free[k]))
                still &= ~near[k]
    owner = [_distances(points[k:k + BLOCK], points[centres]).argmin(axis=1) for k in range(0, len(points), BLOCK)]
    return np.array(centres, np.int64), np.concatenate(owner)


class Node:
    """A cover-tree node: its centre, the radius that covers its rows, and its children at half the level's radius.

    The first row is the centre. A node within ``limit`` of it is a leaf: most of
    its vectors are links of each other, so splitting it would prune nothing.
    """

    def __init__(self, points: np.ndarray, rows: np.ndarray, limit: float, radius: float = 1.0):
        self.rows, own = rows, points[rows]
        self.centre = own[0]
        self.reach = float(_distances(own, own[:1]).max()) if len(rows) > 1 else 0.0
        self.children = [self]
        while len(rows) > LEAF and self.reach > max(limit, _SLACK) and len(self.children) == 1:
            centres, owner = cover(own, radius)
            if len(centres) > 1:
                owner[centres] = np.arange(len(centres))
                order = np.lexsort((np.arange(len(rows)) != centres[owner], owner))
                groups = np.split(rows[order], np.cumsum(np.bincount(owner))[:-1])
                self.children = [Node(points, group, limit, radius / 2) for group in groups]
            radius /= 2
        self.centres = np.stack([c.centre for c in self.children])
        self.reaches = np.array([c.reach for c in self.children])


def close_leaves(a: Node, b: Node, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row groups of two trees that may hold pairs within ``limit``.

    A pair of nodes is replaced by the pairs of their children that pass the
    bound, all tested by one matrix product. A leaf is its own only child.
    """
    stack = [(a, b)]
    while stack:
        x, y = stack.pop()
        if x.children[0] is x and y.children[0] is y:
            yield x.rows, y.rows
            continue
        close = _distances(x.centres, y.centres) <= x.reaches[:, None] + y.reaches + limit + _SLACK
        stack += [(x.children[i], y.children[j]) for i, j in zip(*np.nonzero(close))]


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one pair of chunks: (id, n_links, group), where group is the smallest id linked here."""
    sides = [rows[rows.side == s] for s in (0, 1)]
    same = bool(rows.same.iloc[0])
    if same:
        sides[1] = sides[0]
    if not len(sides[0]) or not len(sides[1]):
        return pd.DataFrame({"id": [], "n_links": [], "group": []})
    points = [np.stack(s.unit.to_numpy()) for s in sides]
    counts = [s.copies.to_numpy(np.int64) for s in sides]
    limit = float(np.sqrt(2 - 2 * cosine))
    trees = [Node(p, np.arange(len(p)), limit) for p in points[:1 if same else 2]]
    pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for x, y in close_leaves(trees[0], trees[-1], limit):
        i, j = np.nonzero(points[0][x] @ points[1][y].T >= cosine)
        pairs.append((x[i], y[j]))
    i, j = (np.concatenate(side) for side in zip(*pairs))
    if same:
        i, j = i[i != j], j[i != j]
    links = [np.bincount(i, counts[1][j], len(points[0])), np.bincount(j, counts[0][i], len(points[1]))]
    ids = np.concatenate([s.id.to_numpy(np.int64) for s in sides])
    j = j + len(points[0])
    if same:
        i, j = np.concatenate((i, i)), np.concatenate((j, j - len(points[0])))
    group, before = ids.copy(), None
    while before is None or (group != before).any():  # smallest id over links until nothing changes
        before = group.copy()
        np.minimum.at(group, i, before[j])
        np.minimum.at(group, j, before[i])
    out = pd.DataFrame({"id": ids, "n_links": np.concatenate(links).astype(np.int64), "group": group})[: len(points[0]) if same else None]
    return out[out.n_links > 0]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link when their labels are equal and their cosine is at least
    ``cosine``. Null labels, null or zero vectors, and vectors with null or non-finite
    components link with nothing. ``component_id`` is the smallest id reachable over
    links; ``kept`` marks the vector that has it. Vectors of different lengths
    never link. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).cast("array<double>").alias("unit"))
    units = rows.where("id is not null and label is not null").mapInArrow(_unit, "id bigint, label bigint, unit array<double>").checkpoint()
    # Equal vectors are one entry: the smallest id stands for all.
    entries = units.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn("size", F.size("unit")).checkpoint()

    share = min(1.0, TOP_SAMPLE / max(1, entries.count()))
    sample = entries.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("label", "size", "unit").toPandas()
    tops = {key: np.stack(g.unit.to_numpy()) for key, g in sample.groupby(["label", "size"])}
    limit = float(np.sqrt(2 - 2 * cosine))
    sizes = {(r["label"], r["size"]): r["count"] for r in entries.groupBy("label", "size").count().collect()}
    tops = {key: p[net(p, limit, min(TOP_NODES, -(-sizes[key] // CHUNK)))[0]] for key, p in tops.items()}
    known = spark.sparkContext.broadcast(tops)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["node"], batch["reach"] = 0, 2.0
            for key, g in batch.groupby(["label", "size"]):
                if key in known.value:
                    d = _distances(np.stack(g.unit.to_numpy()), known.value[key])
                    batch.loc[g.index, "node"], batch.loc[g.index, "reach"] = d.argmin(axis=1), d.min(axis=1)
            yield batch

    shape = "label bigint, unit array<double>, id bigint, copies bigint, size int"
    placed = entries.mapInPandas(assign, f"{shape}, node int, reach double").checkpoint()
    nodes = placed.groupBy("label", "size", "node").agg(F.max("reach"), F.count(F.lit(1))).toPandas()  # at most TOP_NODES per label
    tasks = []
    for key, g in nodes.groupby(["label", "size"]):
        found = list(g.itertuples(index=False, name=None))
        for k, (_, _, a, reach_a, n_a) in enumerate(found):
            for _, _, b, reach_b, n_b in found[k:]:
                apart = 0.0 if a == b or key not in tops else float(_distances(tops[key][a:a + 1], tops[key][b:b + 1])[0, 0])
                if apart <= reach_a + reach_b + limit + _SLACK:
                    tasks.append((*map(int, key), int(a), int(b), -(-int(n_a) // CHUNK), -(-int(n_b) // CHUNK)))
    plan = spark.createDataFrame(tasks, "label bigint, size int, a int, b int, chunks_a int, chunks_b int")
    plan = (plan.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("chunks_a") - 1)))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("chunks_b") - 1))).where("a < b or i <= j")
            .withColumn("task", F.xxhash64("label", "size", "a", "i", "b", "j")).withColumn("same", (F.col("a") == F.col("b")) & (F.col("i") == F.col("j"))))
    sides = plan.select("label", "size", F.col("a").alias("node"), F.col("i").alias("chunk"), "chunks_a", "task", "same", F.lit(0).alias("side")).unionByName(
        plan.where("not same").select("label", "size", F.col("b").alias("node"), F.col("j").alias("chunk"), F.col("chunks_b").alias("chunks_a"), "task", "same", F.lit(1).alias("side")))
    chunks = nodes.rename(columns={"count(1)": "n"})[["label", "size", "node", "n"]]
    chunks["chunks"] = -(-chunks.n // CHUNK)
    chunk_of = spark.createDataFrame([tuple(map(int, r)) for r in chunks[["label", "size", "node", "chunks"]].itertuples(index=False)], "label bigint, size int, node int, chunks int")
    dealt = placed.join(chunk_of, ["label", "size", "node"]).withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    found = (dealt.join(sides.drop("chunks_a"), ["label", "size", "node", "chunk"]).select("task", "side", "same", "id", "copies", "unit")
             .groupBy("task").applyInPandas(lambda g: _compare(g, cosine), "id bigint, n_links bigint, group bigint").checkpoint())

    component = connected_components(found.select("id", "group"))
    totals = (entries.join(found.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left")
              .join(component, "id", "left")
              .select("label", "unit", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = units.join(totals, ["label", "unit"]).select(F.col("id").alias("_id"), F.col("n_links"), "component_id").dropDuplicates(["_id"])
    out = rows.select("id").join(linked, F.col("id") == F.col("_id"), "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id"),
                      F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"))
