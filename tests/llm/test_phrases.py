"""Phrases against plain counting of all word groups. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from editscope.llm.phrases import collocations

SCHEMA = "lang string, text string, phrase int, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text, *_ in rows:
        f = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            f.update(tuple(words[i:i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(k for w, k in f.items() if len(w) == 1), []
        phrases_ = [w for w, k in f.items() if len(w) > 1 and k >= least]
        inside = {}
        for w in phrases_:
            for size in range(2, len(w)):
                for i in range(len(w) - size + 1):
                    inside[w[i:i + size]] = max(inside.get(w[i:i + size], 0), f[w])
        for w in phrases_:
            if 100 * inside.get(w, 0) < 80 * f[w]:
                score, k = min((2000000 * f[w] // (f[w[:k]] + f[w[k:]]), k) for k in range(1, len(w)))
                found.append((-score, -f[w], " ".join(w).encode(), f[w[:k]], f[w[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_counts_and_ranks_equal_plain_counting(spark):
    rng = random.Random(8)
    vocabulary = ["The", "cat", "sat", "ON", "été", "a-b", "日本", "x\x00y", " ", "new", "york", "city"]
    rows: list[tuple] = [(None, None, 1, 1), ("en", "", 1, 1), ("en", None, 1, 1), ("en", " .,; \t\n", 1, 1), ("fr", "seul", 1, 1), ("en", "same same same same same " * 3000, 1, 1)]
    for k in range(300):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "! "]) for _ in range(40))
        rows += [(rng.choice(["en", "fr", None, "und", ""]), text + " new york city hall", k, 0)] * rng.randint(1, 2)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for size, least, top in ((100, 3, 40), (1 << 20, 30, 2000)):
        assert sorted(map(tuple, collocations(docs, least, top, range_bytes=size).collect())) == expected(rows, least, top)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
