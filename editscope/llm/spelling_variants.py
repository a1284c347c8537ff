"""Spelling variants: words one edit apart, and the common form each leads to.

Words are arranged in a trie by how often they hold each group of letters, one
group a level. One inserted, deleted or replaced letter changes that vector by at
most one surplus and one deficit, so a depth-first search that spends a budget of one
each reaches every near word; the words at its leaves are then compared exactly.

The top levels spread the trie over the cluster: words with the same counts of the
first letter groups share a bucket, and every word also visits the buckets that one
edit can lead to. More levels are used until the largest bucket fits a task. Inside
a bucket, all visiting words go down the trie together.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.session import checkpoint_root

LEAST_LETTERS = 5
LEAST_COUNT = 3
MUCH_LARGER = 2          # times a word's count, from which a near word is its form
BUCKET_WORDS = 10_000    # that one task compares
TOP_GROUPS = 8           # letter groups that can form buckets
LETTERS = 32             # groups inside a bucket; each refines one of the above
LEAF = 24                # words compared without further levels
BLOCK = 1024

_KEYS = np.random.default_rng(41).integers(1, 1 << 63, TOP_GROUPS, np.uint64)


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for every run of Latin letters, A-Z in lower case; null texts have none."""
    lowered = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_col), F.explode(F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _letter_counts(words: pa.Array, groups: int) -> np.ndarray:
    """How many code points of each word fall into each group."""
    texts = words.to_pylist()
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return np.bincount(owner * groups + codes % groups, minlength=len(texts) * groups).reshape(-1, groups)


def _route(levels: int, visits: bool):
    """(bucket, word, home): a word's own bucket, and those that take one letter from it.

    Of two near words in different buckets, only the one with more letters of the
    first group that differs visits the other, so each pair meets once.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _letter_counts(batch.column(0), TOP_GROUPS)[:, :levels]
            own = (counts.astype(np.uint64) * _KEYS[:levels]).sum(axis=1, dtype=np.uint64)
            moves = [(np.arange(len(own)), own, True)]
            for i in range(levels if visits else 0):
                has = np.flatnonzero(counts[:, i])
                moves += [(has, own[has] - _KEYS[i] + gained, False) for gained in (np.uint64(0), *_KEYS[i + 1:levels])]
            for row, bucket, home in moves:
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), batch.column(0).take(pa.array(row)),
                                                  pa.array(np.full(len(row), home))], ["bucket", "word", "home"])

    return route


def _one_edit(a: str, b: str) -> bool:
    """Whether two different words are one inserted, deleted or replaced code point apart."""
    if len(a) < len(b):
        a, b = b, a
    same = len(commonprefix((a, b)))
    return a[same + 1:] == b[same + (len(a) == len(b)):]


def _near_in_bucket(bucket: pa.Table) -> pa.Table:
    words, home = bucket["word"].to_pylist(), bucket["home"].to_numpy()
    counts = np.minimum(_letter_counts(bucket["word"], LETTERS), 63).astype(np.int8)  # a lower bound of every difference remains
    counts = counts[:, np.argsort(-counts.std(axis=0), kind="stable")]  # the levels that tell most words apart come first
    # One edit leaves the first two or the last two letters of a word alone, unless it has under five.
    ends = np.array([[hash(w[:2]), hash(w[-2:])] for w in words]).reshape(-1, 2)
    brief = np.array([len(w) < 5 for w in words])
    near: list[tuple[str, str]] = []

    def visit(stored: np.ndarray, asked: np.ndarray, surplus: np.ndarray, deficit: np.ndarray, level: int) -> None:
        if not len(asked):
            return
        if len(stored) <= LEAF or level == LETTERS:
            for s in range(0, len(stored), LEAF):
                for k in range(0, len(asked), BLOCK):
                    compare(stored[s:s + LEAF], asked[k:k + BLOCK], surplus[k:k + BLOCK], deficit[k:k + BLOCK], level)
            return
        held, wanted = counts[stored, level], counts[asked, level]
        for count in np.unique(held):
            more, less = surplus + np.maximum(wanted - count, 0), deficit + np.maximum(count - wanted, 0)
            on = np.flatnonzero((more <= 1) & (less <= 1))
            visit(stored[held == count], asked[on], more[on], less[on], level + 1)

    def compare(stored: np.ndarray, asked: np.ndarray, surplus: np.ndarray, deficit: np.ndarray, level: int) -> None:
        gap = counts[asked, None, level:] - counts[None, stored, level:]
        within = (np.maximum(gap, 0).sum(axis=2, dtype=np.int16) + surplus[:, None] <= 1) & (np.maximum(-gap, 0).sum(axis=2, dtype=np.int16) + deficit[:, None] <= 1)
        within &= ~home[asked, None] | (asked[:, None] > stored)  # two words at home meet once
        q, s = np.nonzero(within)
        q, s = asked[q], stored[s]
        likely = (ends[q] == ends[s]).any(axis=1) | brief[q] | brief[s]
        for i, j in zip(q[likely].tolist(), s[likely].tolist()):
            a, b = words[i], words[j]
            if _one_edit(a, b):
                near.append((a, b))

    everyone, nothing = np.arange(len(words)), np.zeros(len(words), np.int8)
    visit(np.flatnonzero(home), everyone, nothing, nothing, 0)
    return pa.table({"a": pa.array([a for a, _ in near], pa.string()), "b": pa.array([b for _, b in near], pa.string())})


def near_words(words: DataFrame, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """(a, b) once for every two of the distinct, non-null ``word`` values that are one edit apart."""
    words = words.select("word")
    schema = "bucket long, word string, home boolean"
    for levels in range(2, TOP_GROUPS + 1):
        largest = words.mapInArrow(_route(levels, False), schema).groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        if largest <= bucket_words:
            break
    return (words.mapInArrow(_route(levels, True), schema).groupBy("bucket")
            .applyInArrow(_near_in_bucket, "a string, b string").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last form on the way, found by doubling steps."""
    up = forms.select("word", F.col("form").alias("root"))
    while True:
        further = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = up.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if jumped.where("next is not null").isEmpty():
            return jumped.select("word", "root")
        up = jumped.select("word", "root")


def spelling_variants(words: DataFrame, word_col: str = "word", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every common enough word, from one row per occurrence.

    ``form`` is the near word with the largest count (ties: the first in code-point
    order) if that is at least ``MUCH_LARGER`` times the word's own ``n``, else
    null. ``root`` follows forms to the last, and is the word itself without one.
    Null and short words are left out, other columns ignored.
    """
    checkpoint_root(words.sparkSession)
    word = F.col(word_col)
    counted = (words.where(F.length(word) >= least_letters).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least_count).checkpoint())
    pairs = near_words(counted, bucket_words).checkpoint()
    both = pairs.unionByName(pairs.select(F.col("a").alias("b"), F.col("b").alias("a")))
    best = (both.join(counted.select(F.col("word").alias("b"), "n"), "b").groupBy(F.col("a").alias("word"))
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("b").alias("form"))).alias("best")))
    enough: Column = -F.col("best.less") >= MUCH_LARGER * F.col("n")
    found = counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")).checkpoint()
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
