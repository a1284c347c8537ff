"""Spelling variants against a comparison of all pairs of words. All words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from editscope.llm.spelling_variants import spelling_variants, text_words


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str | None], letters: int, count: int) -> set[tuple]:
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if k >= count and len(w) >= letters}
    form, near = {}, {}
    for w in n:
        near[w] = [v for v in n if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_every_near_pair_is_found_in_small_and_large_buckets(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdeéh", k=rng.randint(4, 9))) for _ in range(60)] + ["aaaaaaa", "aaaaaa", "x" * 3000, "x" * 3001]
    words: list[str | None] = [None, None, None, "", "", ""]
    for k, stem in enumerate(stems):
        words += [stem] * (3 + k % 40)
        for _ in range(6):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", "a", "z", stem[at] * 2]) + stem[at + 1:]] * rng.randint(1, 5)
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string").repartition(3)
    for bucket in (10, 10_000):
        found = {tuple(r) for r in spelling_variants(rows, bucket_words=bucket).collect()}
        assert found == expected(words, 5, 3)
    assert {tuple(r) for r in spelling_variants(rows, least_letters=1, least_count=2).collect()} == expected(words, 1, 2)


def test_a_root_is_reached_over_many_forms(spark):
    chain = ["abcde" + "z" * k for k in range(6)]
    words = [w for k, w in enumerate(chain) for _ in range(3 * 2 ** k)]
    found = {r.word: r.root for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == dict.fromkeys(chain, chain[-1])


def test_words_of_texts_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "Ça va, ÉTÉ été2Straße?"), (2, None), (3, ""), (None, "ab-cd")], "doc_id long, text string")
    assert sorted(map(tuple, text_words(docs).where("doc_id is not null").collect())) == [
        (1, "straße"), (1, "va"), (1, "Ça"), (1, "ÉtÉ"), (1, "été")]
    assert spelling_variants(text_words(docs)).count() == 0
