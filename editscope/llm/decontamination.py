"""Benchmark passages in documents, found despite small edits.

Every edit destroys at most ``GRAM`` of a passage's overlapping character groups
(q-grams), so a copy with k edits still shares ``length - GRAM + 1 - k * GRAM`` of
them, all near one diagonal of the document-by-passage grid. Shared groups are
counted in overlapping diagonal bands; bands that reach that number are regions,
and a banded alignment decides them exactly.

Texts are compared with A-Z in lower case and ASCII punctuation and white space
as one blank. The benchmark is the query set: it is sent to the tasks in blocks of
bounded size, and every document is read for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.llm.text_codes import gram_hashes, lower, slices

GRAM = 10
EDIT_RATE = 0.08            # edits allowed per character of the passage
BLOCK_CHARS = 4_000_000     # benchmark text sent to the tasks at once
PIECE = 1 << 21             # shared groups listed at once
_BITS = 22                  # of the quick lookup table
_NOTHING = np.uint32(0xFFFFFFFF)


def _plain(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Comparable code points, the position each had, and the new bounds."""
    codes = lower(codes)
    gap = (codes < 48) | ((codes > 57) & (codes < 97)) | ((codes > 122) & (codes < 128))
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    keep[bounds[:-1][bounds[:-1] < len(codes)]] = True
    place = np.flatnonzero(keep)
    return np.where(gap, np.uint32(32), codes)[place], place, np.searchsorted(place, bounds)


class Passages:
    """One block of benchmark passages with an index of their character groups."""

    def __init__(self, rows: list[tuple[int, str]], edit_rate: float):
        texts = pa.array([text for _, text in rows], pa.large_string())
        self.ids, self.texts, hashes, items, places = [i for i, _ in rows], [], [], [], []
        for first, codes, bounds in slices(texts):
            plain, _, bounds = _plain(codes, bounds)
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                text = plain[a:b]
                text = text[int(len(text) > 0 and text[0] == 32):len(text) - int(len(text) > 1 and text[-1] == 32)]
                self.texts.append(text)
                many = max(0, len(text) - GRAM + 1)
                hashes.append(gram_hashes(text, GRAM)[:many])
                items.append(np.full(many, k))
                places.append(np.arange(many))
        hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.concatenate([np.empty(0, np.int64), *items])[order].astype(np.int64)
        self.place = np.concatenate([np.empty(0, np.int64), *places])[order].astype(np.int64)
        self.known = np.zeros(1 << _BITS, bool)
        self.known[self.hashes >> np.uint64(64 - _BITS)] = True
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.budget = np.floor(sizes * edit_rate).astype(np.int64)
        self.needed = np.maximum(1, sizes - GRAM + 1 - self.budget * GRAM)
        self.band = int(self.budget.max(initial=0)) + 1

    def regions(self, plain: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, passage, first diagonal) of every band with enough shared groups."""
        hashes = gram_hashes(plain, GRAM)
        at = np.flatnonzero(self.known[hashes >> np.uint64(64 - _BITS)])
        text = np.searchsorted(bounds, at, side="right") - 1
        inside = at + GRAM <= bounds[text + 1]
        at, text = at[inside], text[inside]
        low, high = (np.searchsorted(self.hashes, hashes[at], side=s) for s in ("left", "right"))
        many = high - low
        at, text, low, many = (v[many > 0] for v in (at, text, low, many))
        longest = max((len(t) for t in self.texts), default=0)
        reach = longest + self.band  # diagonals count from the longest passage before the text, so they are never negative
        bands, items = (len(plain) + reach) // self.band + 3, max(1, len(self.texts))
        # Many passages may share a group, so matches are listed piece by piece. A band ends where its passage would, so only
        # the bands that reach into the next piece are carried on.
        piece = np.cumsum(many) // PIECE
        cuts = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1).tolist(), len(at)]
        found, count = np.empty(0, np.int64), np.empty(0, np.int64)
        for a, b in zip(cuts, cuts[1:]):
            n = many[a:b]
            entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[a:b], n)
            diagonal = np.repeat(at[a:b] - bounds[text[a:b]], n) - self.place[entry] + reach
            key = (np.repeat(text[a:b], n) * items + self.item[entry]) * bands + diagonal // self.band
            new, more = np.unique(np.concatenate((key, key + 1)), return_counts=True)  # each band overlaps the next by half
            found, where = np.unique(np.concatenate((found, new)), return_inverse=True)
            count = np.bincount(where, np.concatenate((count, more)), len(found)).astype(np.int64)
            owner, band = found // bands, found % bands
            ended = np.ones(len(found), bool)
            if b < len(at):
                ended = (owner // items < text[b]) | ((band + 1) * self.band - reach + longest < at[b] - bounds[text[b]])
            hit = ended & (count >= self.needed[owner % items])
            for k, i in zip(owner[hit], band[hit]):
                yield int(k // items), int(k % items), int((i - 1) * self.band - reach)
            found, count = found[~ended], count[~ended]


def _unchanged(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> int | None:
    """Where the passage stands without any edit on one of ``width`` diagonals from ``first``; most copies do."""
    low = max(0, first)
    region, wanted = text[low:max(low, first + width + len(passage))].tobytes(), passage.tobytes()
    at = region.find(wanted)
    while at % passage.itemsize and at >= 0:
        at = region.find(wanted, at + 1)
    return low + at // passage.itemsize if at >= 0 else None


def _align(passage: np.ndarray, text: np.ndarray, first: int, width: int, free: bool) -> tuple[int, int]:
    """(fewest edits, end in the text) of the passage over ``width`` diagonals from ``first``.

    With ``free`` the passage may begin on any of them; otherwise on the middle one.
    """
    ahead = np.arange(width)
    padded = np.full(len(passage) + width, _NOTHING)
    a, b = max(0, first), min(len(text), first + len(padded))
    if b > a:
        padded[a - first:b - first] = text[a:b]
    cost = np.zeros(width, np.int64) if free else np.abs(ahead - width // 2) + np.where(ahead < width // 2, 1 << 30, 0)
    for i, char in enumerate(passage):
        best = cost + (padded[i:i + width] != char)
        np.minimum(best[:-1], cost[1:] + 1, out=best[:-1])
        cost = np.minimum.accumulate(best - ahead) + ahead
    k = int(cost.argmin())
    return int(cost[k]), first + k + len(passage)


def _search(passages: Passages):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0), []
            for offset, codes, bounds in slices(batch.column(1)):
                plain, place, inner = _plain(codes, bounds)
                best: dict[tuple[int, int, int], tuple[int, int]] = {}
                for t, i, first in passages.regions(plain, inner):
                    text, passage = plain[inner[t]:inner[t + 1]], passages.texts[i]
                    exact = _unchanged(passage, text, first, 2 * passages.band)
                    if exact is not None:
                        best[t, i, exact + len(passage)] = (0, exact)
                        continue
                    edits, end = _align(passage, text, first, 2 * passages.band, True)
                    if edits <= passages.budget[i]:
                        # The same alignment backwards from its end gives the start.
                        back, width = text[:end][::-1], 2 * int(edits) + 1
                        start = len(back) - min(len(back), _align(passage[::-1], back, -(width // 2), width, False)[1])
                        best[t, i, end] = min(best.get((t, i, end), (1 << 30, 0)), (edits, start))
                for (t, i, end), (edits, start) in best.items():
                    at = place[inner[t]:inner[t + 1]] - bounds[t]
                    rows.append((ids[offset + t].as_py(), passages.ids[i], int(at[start]), int(at[min(end, len(at)) - 1]) + 1, edits))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "end", "edits"])

    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, start, end, edits) of every benchmark passage in every document.

    ``benchmark`` has ``item_id`` and ``text``. Positions count code points of the
    original text; the end is exclusive. Null texts hold nothing, and passages under
    ``GRAM`` comparable characters are too short to mean anything and are skipped.
    Repeated rows are reported once each; other columns are ignored.
    """
    items = benchmark.where(F.length("text") >= GRAM).select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    texts = docs.select(F.col(id_col).cast("bigint"), text_col)
    schema = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
    found = [texts.mapInArrow(_search(Passages([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
                                                .orderBy("item_id", "text").collect()], edit_rate)), schema) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
