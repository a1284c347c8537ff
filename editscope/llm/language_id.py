"""Language of whole texts: known words first, shorter and shorter letter groups for the rest.

A word that the training texts hold is scored by its log frequency in each
language. An unseen word is scored by its five-letter groups; if the training
words hold none of them, by its four-letter groups, and so on down to letters.
A text's language is the one with the highest mean over its words.

Words are runs of letters, in lower case.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.llm.text_codes import LETTERS, gram_hashes, run_hashes, runs, slices
from editscope.session import broadcast_small

TRAINING_ROWS = 5_000    # texts of each language used to fit the model, drawn by id hash from all labelled ones
VOCABULARY = 30_000      # most frequent words kept of each language
GRAMS = (5, 4, 3, 2, 1)
_SLOTS = 1 << 18         # of the table of each letter-group length
_EVIDENCE = 30           # words after which confidence no longer grows
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    words: np.ndarray                # sorted word hashes
    word_scores: np.ndarray          # one row per word, one column per language
    grams: dict[int, tuple[np.ndarray, np.ndarray]]  # known slots, scores by slot


def _log_shares(counts: np.ndarray) -> np.ndarray:
    smooth = counts + 0.1
    return np.log(smooth / smooth.sum(axis=0)).astype(np.float32)


def train_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit the model on about ``max_rows`` rows of each language at most, drawn by id hash.

    Rows without a language or text are ignored. Without any word the model knows
    no language. The word counts are bounded, and a task turns them into the model.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = rows.groupBy(F.col(lang_col).alias("_lang")).agg(F.count(F.lit(1)).alias("_rows"))
    drawn = rows.join(broadcast_small(sizes), F.col(lang_col) == F.col("_lang")).where(
        F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(1 << 30)) < F.least(F.lit(1.0), max_rows / F.col("_rows")) * (1 << 30))
    words = F.explode(F.split(F.lower(F.col(text_col)), r"[^a-z\x{80}-\x{10FFFF}]+")).alias("word")
    counts = drawn.select(F.col("_lang").alias("lang"), words).where("word <> ''").groupBy("lang", "word").count()
    most = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    kept = counts.withColumn("place", F.row_number().over(most)).where(F.col("place") <= VOCABULARY).select("lang", "word", "count")
    fitted = kept.groupBy().applyInArrow(_fit, "model binary").first()
    return pickle.loads(fitted[0]) if fitted else LanguageModel([], np.empty(0, np.uint64), np.empty((0, 0)), {})


def _fit(table: pa.Table) -> pa.Table:
    """One pickled model from (lang, word, count) rows."""
    languages, column = np.unique(np.array(table["lang"].to_pylist(), object), return_inverse=True)
    vocabulary, row = np.unique(np.array(table["word"].to_pylist(), object), return_inverse=True)
    counts = np.zeros((len(vocabulary), len(languages)))
    counts[row, column] = table["count"].to_numpy()

    joined = np.frombuffer("".join(vocabulary).encode("utf-32-le"), np.uint32)
    end = np.cumsum([len(w) for w in vocabulary], dtype=np.int64)
    start = end - np.array([len(w) for w in vocabulary], np.int64)
    hashes = run_hashes(joined, start, end)
    order = np.argsort(hashes)
    grams = {}
    for size in GRAMS:
        at, word = _inside(start, end, size)
        slots = gram_hashes(joined, size)[at] >> np.uint64(46)
        held = np.zeros((_SLOTS, len(languages)))
        np.add.at(held, slots.astype(np.int64), counts[word])
        grams[size] = held.sum(axis=1) > 0, _log_shares(held)
    model = LanguageModel(languages.tolist(), hashes[order], _log_shares(counts)[order], grams)
    return pa.table({"model": pa.array([pickle.dumps(model, 5)], pa.binary())})


def _inside(start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a group of ``size`` fits into a run, and the run of each."""
    many = np.maximum(end - start - size + 1, 0)
    run = np.repeat(np.arange(len(start)), many)
    return np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + start[run], run


def _word_scores(model: LanguageModel, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    hashes = run_hashes(codes, start, end)
    at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    scores = model.word_scores[at]
    unseen = np.flatnonzero(model.words[at] != hashes)
    # Only the unseen words' letters go on, as a text of their own.
    codes = codes[_inside(start[unseen], end[unseen], 1)[0]]
    end = np.cumsum(end[unseen] - start[unseen])
    start = np.concatenate(([0], end[:-1]))[:len(unseen)]
    for size in GRAMS:
        if not len(unseen):
            break
        place, run = _inside(start, end, size)
        slots = (gram_hashes(codes, size)[place] >> np.uint64(46)).astype(np.int64)
        known, table = model.grams[size]
        held = known[slots]
        run, slots = run[held], slots[held]
        count = np.bincount(run, minlength=len(unseen))
        for k in range(len(model.languages)):
            total = np.bincount(run, table[slots, k], minlength=len(unseen))
            scores[unseen, k] = np.where(count, total / np.maximum(count, 1), 0.0)
        start, end, unseen = start[count == 0], end[count == 0], unseen[count == 0]
    return scores


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (confidence from 0 to 1) to every row.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text under a model without words. A tie goes to the first language in
    order. Existing columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model, names, sure = known.value, [], []
        for _, codes, bounds in slices(texts):
            start, end, first = runs(codes, bounds, LETTERS)
            sums = np.zeros((len(start) + 1, len(model.languages)))
            np.cumsum(_word_scores(model, codes, start, end), axis=0, out=sums[1:])
            words = np.diff(first)[:, None]
            mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(words, 1)
            odds = np.exp((mean - mean.max(axis=1, keepdims=True)) * np.minimum(words, _EVIDENCE))
            names += [model.languages[k] for k in mean.argmax(axis=1)]
            sure += (odds.max(axis=1) / odds.sum(axis=1)).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())], ["lang_pred", "score"])

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    guess = docs.withColumn("_guess", predict(F.lower(F.col(text_col)))).withColumn("_lettered", lettered)
    return guess.withColumns({"lang_pred": F.when(F.col("_lettered"), F.col("_guess.lang_pred")).otherwise(UNDETERMINED),
                              "score": F.when(F.col("_lettered"), F.col("_guess.score")).otherwise(0.0)}).drop("_guess", "_lettered")
