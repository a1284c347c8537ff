"""Phrases whose words belong together, mined from exact counts of all word groups.

A task turns the words of one shard into a transducer: a sorted, acyclic automaton
whose arcs are words and whose weights are counts, with common beginnings stored
once. It is cut into ranges by the hash of each path's first words. One task per range
unites the transducers of all shards, summing weights, and keeps what is frequent.
A phrase is then composed with the counts of its parts, for every way to cut it.

Words, pairs, and longer groups are spread by their first one, two and three words,
so a common word or pair does not fill one range.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.llm.text_codes import SPACED, lower, mix, run_hashes, runs, slices
from editscope.session import checkpoint_root

LONGEST = 4               # words of a phrase
LEAST_COUNT = 30          # occurrences of a phrase
TOP = 2000                # phrases reported per language
SHARD_WORDS = 2_000_000   # that one transducer counts
RANGE_BYTES = 32 << 20    # of text per range, on average
NO_LANGUAGE = "und"

_BREAKS = [*range(0x0A, 0x0E), *map(ord, ".,;:!?")]  # end a piece of text
_WORDS = SPACED.copy()
_WORDS[_BREAKS] = 0
_ENDS = np.zeros(129, np.int64)
_ENDS[_BREAKS] = 1
_PLACE = np.random.default_rng(12).integers(1, 1 << 63, 3, np.uint64) * np.uint64(2) + np.uint64(1)


def _packed(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sort keys for paths of up to four labels below 2**32."""
    wide = np.zeros((len(paths), LONGEST), np.uint64)
    wide[:, :paths.shape[1]] = paths
    return wide[:, 0] << np.uint64(32) | wide[:, 1], wide[:, 2] << np.uint64(32) | wide[:, 3]


def united(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paths in order, with the sums of their weights."""
    first, second = _packed(paths)
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    start = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1]))))[:len(order)]
    return paths[order[start]], np.add.reduceat(weights[order], start) if len(start) else weights


def prefixes(paths: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The states reached after ``size`` labels: their paths and the sum of the weights below them."""
    inner = paths[:, size - 1] > 0
    paths, weights = paths[inner, :size], weights[inner]
    start = np.flatnonzero(np.concatenate(([True], (paths[1:] != paths[:-1]).any(axis=1))))[:len(paths)]
    return paths[start], np.add.reduceat(weights, start) if len(start) else weights


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def pack_transducer(words: np.ndarray, paths: np.ndarray, weights: np.ndarray) -> bytes:
    """Sorted paths as arcs, level by level: a label, and how many arcs leave each state before it.

    Label k is word k - 1 of ``words``; label 0 ends a path early.
    """
    used, labels = np.unique(np.append(paths, np.uint32(0)), return_inverse=True)
    labels, arcs, start = labels[:-1].reshape(paths.shape), [], np.array([0])
    new = np.zeros(len(paths), bool)
    new[:1] = True
    for level in range(paths.shape[1]):
        new[1:] |= labels[1:, level] != labels[:-1, level]
        states = np.flatnonzero(new)
        arcs.append((_small(labels[states, level]), _small(np.diff(np.searchsorted(states, start), append=len(states)))))
        start = states
    return pickle.dumps((" ".join(words[used[1:] - 1]), arcs, _small(weights)), 5)


def unpack_transducer(packed: bytes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words, sorted paths and weights of a packed transducer."""
    words, arcs, weights = pickle.loads(packed)
    paths = np.zeros((1, 0), np.int64)
    for labels, leaving in arcs:
        paths = np.column_stack((np.repeat(paths, leaving, axis=0), labels))
    return words.split(" "), paths, weights.astype(np.int64)


class _Shard:
    """The words of one shard in order, and where phrases cannot go on."""

    def __init__(self) -> None:
        self.names: dict[int, str] = {}
        self.words: list[np.ndarray] = []
        self.last: list[np.ndarray] = []
        self.langs: list[np.ndarray] = []
        self.size = 0

    def add(self, langs: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> None:
        codes = lower(codes)
        start, end, first = runs(codes, bounds, _WORDS)
        text = np.repeat(np.arange(len(langs)), np.diff(first))
        piece = np.cumsum(_ENDS[np.minimum(codes, 128)])[start] + text
        hashes = run_hashes(codes, start, end)
        for h, k in zip(*(a.tolist() for a in np.unique(hashes, return_index=True))):
            if h not in self.names:
                self.names[h] = codes[start[k]:end[k]].tobytes().decode("utf-32-le", "surrogatepass")
        self.words.append(hashes)
        self.last.append(np.append(piece[1:] != piece[:-1], True)[:len(piece)])
        self.langs.append(langs[text])
        self.size += len(hashes)

    def transducers(self, ranges: int) -> Iterator[tuple[int, int, int, bytes]]:
        """(language, words that choose the range, range, transducer)."""
        hashes, labels = np.unique(np.concatenate(self.words), return_inverse=True)
        names = np.array([self.names[h] for h in hashes.tolist()], object)
        hashes = np.append(np.uint64(0), hashes)
        last, langs = np.concatenate(self.last), np.concatenate(self.langs)
        paths = np.zeros((len(labels), LONGEST), np.uint32)
        paths[:, 0] = labels + 1
        for k in range(1, LONGEST):
            paths[:-1, k] = np.where(last[:-1], 0, paths[1:, k - 1])
        for lang in np.unique(langs):
            whole, weights = united(paths[langs == lang], np.ones(np.count_nonzero(langs == lang), np.int64))
            for lead in (1, 2, 3):
                own, counts = prefixes(whole, weights, lead) if lead < 3 else (whole[whole[:, 2] > 0], weights[whole[:, 2] > 0])
                route = (mix((hashes[own[:, :lead]] * _PLACE[:lead]).sum(axis=1, dtype=np.uint64)) % np.uint64(ranges)).astype(np.int64)
                order = np.argsort(route, kind="stable")
                cuts = np.flatnonzero(np.diff(route[order], prepend=-1, append=-1))
                for a, b in zip(cuts, cuts[1:]):
                    yield int(lang), lead, int(route[order[a]]), pack_transducer(names, own[order[a:b]], counts[order[a:b]])


def _count_shards(ranges: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, codes_of = _Shard(), {}

        def finished() -> Iterator[pa.RecordBatch]:
            names = list(codes_of)
            for lang, lead, place, packed in shard.transducers(ranges) if shard.size else ():
                yield pa.RecordBatch.from_arrays([pa.array([names[lang]]), pa.array([lead], pa.int32()), pa.array([place], pa.int64()), pa.array([packed], pa.binary())],
                                                 ["lang", "lead", "place", "transducer"])

        for batch in batches:
            langs = np.array([codes_of.setdefault(lang, len(codes_of)) for lang in batch.column(0).to_pylist()], np.int64)
            for first, codes, bounds in slices(batch.column(1)):
                shard.add(langs[first:first + len(bounds) - 1], codes, bounds)
                if shard.size >= SHARD_WORDS:
                    yield from finished()
                    shard = _Shard()
        yield from finished()

    return count


def _unite_shards(least: int):
    """Sum a range's transducers; frequent phrases, and for single words the sum of all as an empty phrase."""
    def unite(group: pa.Table) -> pa.Table:
        known: dict[str, int] = {}
        parts = []
        for packed in group["transducer"]:
            words, paths, weights = unpack_transducer(packed.as_py())
            parts.append((np.array([0] + [known.setdefault(w, len(known) + 1) for w in words], np.uint32)[paths], weights))
        lead = group["lead"][0].as_py()
        paths, weights = united(*map(np.concatenate, zip(*parts)))
        names = np.array(["", *known], object)
        phrases, counts = ([""], [int(weights.sum())]) if lead == 1 else ([], [])
        for size in (lead,) if lead < 3 else range(3, LONGEST + 1):
            own, total = prefixes(paths, weights, size)
            often = total >= least
            phrases += map(" ".join, names[own[often]].tolist())
            counts += total[often].tolist()
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(phrases), pa.string()),
                         "phrase": pa.array(phrases, pa.string()), "f": pa.array(counts, pa.int64())})

    return unite


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, text_col: str = "text", lang_col: str = "lang",
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(lang, phrase, f) for every group of one to four words with at least ``least`` occurrences.

    Empty phrases carry counts of all words; their sum is a language's total.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(_count_shards(size // range_bytes + 1), "lang string, lead int, place long, transducer binary")
            .groupBy("lang", "lead", "place").applyInArrow(_unite_shards(least), "lang string, phrase string, f long"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, text_col: str = "text", lang_col: str = "lang",
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of two to four words that hold together best.

    Texts count with A-Z in lower case, cut into pieces at ``.,;:!?`` and line
    ends, and those into words at blanks and tabs. ``a`` is a phrase's number of
    occurrences, ``n`` that of all words. Cut in two, with ``l`` and ``r``
    occurrences of its parts, it scores ``floor(2000000 a / (l + r))``; its weakest
    cut counts. Phrases that occur in a longer one four times out of five are
    left out. Ties go to the larger ``a``, then the first phrase in byte order. A
    null language is ``und``; null and empty texts have no words.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_phrases(docs, least, text_col, lang_col, range_bytes).checkpoint()
    totals = counts.where("phrase = ''").groupBy("lang").agg(F.sum("f").alias("n"))
    counts = counts.where("phrase <> ''")
    words = F.split("phrase", " ")
    long = counts.withColumn("words", words).where(F.size("words") > 1).withColumnRenamed("f", "a")
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")

    cuts = long.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    of = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    exact: Column = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda first: part(first, size))))
    covered = (long.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = weakest.join(covered, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score")))
