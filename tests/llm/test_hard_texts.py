"""Very long and unusual texts in the secret and licence scans and the language model. All texts and keys are made up for the test."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from editscope.llm import decontamination
from editscope.llm.language_id import predict_languages, train_languages
from editscope.llm.license_scan import NOTICES, license_notices
from editscope.llm.secret_scan import WINDOW, scan_secrets


@pytest.mark.parametrize("text, found", [
    ("/".join(["usr", "local", "share"] * 3000), 0), ("-" * 300_000, 0), ("a-" * 100_000, 0), (("k" * 19 + " ") * 20_000, 0),
    (base64.b64encode(random.Random(1).randbytes(600_000)).decode(), 1)], ids=["path", "dashes", "letters", "short", "random"])
def test_long_candidates_end_soon(spark, text, found):
    spans = scan_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets
    assert min(len(spans), 1) == found  # a placeholder may stand in random text and divide it
    assert sum(s.end - s.start for s in spans) > found * 0.99 * (len(text) - 4 * WINDOW) - 1


def test_a_key_is_found_anywhere_in_a_long_candidate(spark):
    key, filler = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7", "mn" * 20 + "-"
    for before in (0, 1, 2, 3, 7):
        text = filler * before + "x" * (60 + before) + "/" + key + "/" + filler * 5
        spans = scan_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets
        assert [key[3:-3] in s.found for s in spans] == [True]


def test_rare_languages_and_capitals(spark):
    common = [(k, "en", f"the quick brown fox jumps over lazy dogs number{k} again") for k in range(3000)]
    rare = [(10_000 + k, "ru", "привет как дела сегодня хорошо") for k in range(3)]
    docs = spark.createDataFrame(common + rare, "doc_id long, lang string, text string").repartition(4)
    model = train_languages(docs, max_rows=100)
    texts = {"ПРИВЕТ КАК ДЕЛА": "ru", "Привет": "ru", "приветик": "ru", "THE QUICK FOX": "en", "123 !": "und", None: "und"}
    found = predict_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    assert {r.text: r.lang_pred for r in found.collect()} == texts
    assert found.where(~F.col("score").between(0, 1)).count() == 0


def test_a_notice_repeated_a_thousand_times(spark):
    one = lambda name, k: NOTICES[name][k].replace("{", "").replace("}", "").replace("[...]", "authors")
    rows = [(1, (one("MIT", 2) + " ") * 1000), (2, (one("GPL-3.0", 2) + " ") * 10 + one("MIT", 2)), (3, (one("BSD-3-Clause", 0) + " ") * 200)]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "GPL-3.0"), (2, "MIT"), (3, "BSD-3-Clause")}


@pytest.mark.parametrize("piece", [1, 100, 100_000])
def test_common_openings_are_counted_piece_by_piece(monkeypatch, piece):
    rng = random.Random(3)
    opening, ending = "which of these is the right one ", lambda: "".join(rng.choices("abcdefgh ", k=60))
    questions = [(k, opening + ending()) for k in range(40)]
    texts = [opening * 30 + questions[5][1] + " and more", "", questions[7][1], opening * 5]
    codes, bounds = np.array(list(map(ord, "".join(texts))), np.uint32), np.cumsum([0, *map(len, texts)])
    plain, _, inner = decontamination._plain(codes, bounds)
    monkeypatch.setattr(decontamination, "PIECE", piece)
    found = set(decontamination.Passages(questions, 0.08).regions(plain, inner))
    # Every shared group, counted one by one.
    passages = decontamination.Passages(questions, 0.08)
    counts = {}
    for t, (a, b) in enumerate(zip(inner[:-1], inner[1:])):
        text = plain[a:b].tolist()
        for i, passage in enumerate(passages.texts):
            passage, reach = passage.tolist(), max(map(len, passages.texts)) + passages.band
            for x in range(len(text) - decontamination.GRAM + 1):
                for y in range(len(passage) - decontamination.GRAM + 1):
                    if text[x] == passage[y] and text[x:x + decontamination.GRAM] == passage[y:y + decontamination.GRAM]:
                        for band in (0, 1):
                            at = t, i, ((x - y + reach) // passages.band + band - 1) * passages.band - reach
                            counts[at] = counts.get(at, 0) + 1
    assert found == {key for key, n in counts.items() if n >= passages.needed[key[1]]} and {(0, 5), (2, 7)} <= {(t, i) for t, i, _ in found}
