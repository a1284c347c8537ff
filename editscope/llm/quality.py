"""Quality of whole texts: logistic regression on hashed word n-grams.

Tokens are words and runs of punctuation. Each text is a sparse vector over
hashed single tokens, token pairs, and triples of token shapes (case, digits,
punctuation, or a repeat of the token before), as shares of its tokens. The
weights are learned by follow-the-regularised-leader updates, one text at a
time, which leaves most of them at exactly zero. A score is one sparse dot
product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.llm.text_codes import MARKED, lower, mix, run_hashes, runs, slices

TRAINING_ROWS = 12_000   # labelled texts used to fit the model, drawn by id hash
BITS = 18                # of the hashed feature space
EPOCHS = 3
# Follow-the-regularised-leader: step size, its offset, and L1 and L2 strength.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.001
SCALE = 30.0             # a text's shares times this are its feature values
_PAIR, _SHAPE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature numbers, bounds) for successive slices; repeats count. Every text has the constant feature 0 once."""
    for _, codes, bounds in slices(texts):
        start, end, first = runs(codes, bounds, MARKED)
        tokens = run_hashes(lower(codes), start, end)
        capital = np.concatenate(([0], np.cumsum((codes >= 65) & (codes <= 90))))
        digit = np.concatenate(([0], np.cumsum((codes >= 48) & (codes <= 57))))
        n = end - start
        capitals, digits = capital[end] - capital[start], digit[end] - digit[start]
        word = MARKED[np.minimum(codes[start], 128)] == 1 if len(start) else np.empty(0, bool)
        shape = np.where(capitals == 0, 1, np.where((capitals == n) & (n > 1), 2, 3))
        shape = np.where(digits > 0, 4, shape).astype(np.uint64)
        shape = np.where(word, shape, (tokens >> np.uint64(52)) + np.uint64(8))  # punctuation stands for itself
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        repeat = np.zeros(len(tokens), bool)
        repeat[1:] = (tokens[1:] == tokens[:-1]) & (owner[1:] == owner[:-1])
        shape[repeat] = 5
        before = lambda a, k: np.where(owner == np.concatenate((np.full(min(k, len(owner)), -1), owner[:-k])), np.concatenate((np.zeros(min(k, len(a)), a.dtype), a[:-k])), 0)
        pair = mix(before(tokens, 1) * _PAIR + tokens)
        shapes = mix((before(shape, 2) * np.uint64(5003) + before(shape, 1)) * np.uint64(5003) + shape + _SHAPE)
        # One row per token: itself, the pair and the shapes that end with it.
        table = np.stack((tokens, pair, shapes), axis=1) >> np.uint64(64 - BITS)
        yield np.maximum(table, 1).astype(np.int32).ravel(), first * 3


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index, value = [], []
        for numbers, bounds in features(batch.column(2)):
            for a, b in zip(bounds[:-1], bounds[1:]):
                found, count = np.unique(numbers[a:b], return_counts=True)
                index.append(np.concatenate(([0], found)).astype(np.int32))
                value.append(np.concatenate(([1.0], SCALE * count / max(1, b - a))).astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(index, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float32()))],
                                         ["draw", "label", "index", "value"])


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow-the-regularised-leader over the rows in order of ``draw``; yields the non-zero weights."""
    rows = pd.concat(list(batches)).sort_values(["draw", "label"])
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        strength = (BETA + np.sqrt(n[at])) / ALPHA + L2
        return np.where(np.abs(z[at]) > L1, (np.sign(z[at]) * L1 - z[at]) / strength, 0.0)

    for _ in range(EPOCHS):
        for label, at, value in zip(rows.label, rows["index"], rows.value):
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    w = weights(np.arange(1 << BITS))
    held = np.flatnonzero(w)
    yield pd.DataFrame({"feature": held.astype(np.int32), "weight": w[held]})


def train_quality(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights fitted on at most about ``max_rows`` labelled rows (label 0 or 1), drawn by id hash.

    Features are made in parallel; one task fits the bounded sample. Rows
    without a label are ignored, and a null text is empty. Without rows all weights are zero.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    many = rows.count()
    share = min(1.0, max_rows / max(1, many))
    draw = F.xxhash64(F.col(id_col), F.lit(11))
    drawn = rows.where(F.pmod(draw, F.lit(1 << 30)) < int(share * (1 << 30)))
    vectors = (drawn.select(draw.alias("draw"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
               .mapInArrow(_vectors, "draw bigint, label int, index array<int>, value array<float>"))
    found = vectors.repartition(1).mapInPandas(_fit, "feature int, weight double").toPandas() if many else pd.DataFrame({"feature": [], "weight": []})
    weights = np.zeros(1 << BITS, np.float32)
    weights[found.feature.to_numpy(np.int64)] = found.weight
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for label 1) to every row; null and empty texts get the model's constant.

    An existing column ``score`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for numbers, bounds in features(texts):
            sums = np.concatenate(([0.0], np.cumsum(known.value[numbers], dtype=np.float64)))
            found.append(known.value[0] + SCALE * (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *found]), -30, 30))))

    return docs.drop("score").withColumn("score", score(F.col(text_col)))
