"""Chat rendering and vector duplicates against brute force. All turns and vectors are made up for the test."""

from __future__ import annotations

import math
import random

from editscope.llm.chat_format import render_conversations
from editscope.llm.embedding_duplicates import near_duplicate_vectors


def test_only_the_longest_snapshots_are_rendered(spark):
    turns = [("user", "hi"), ("assistant", None), ("user", "more"), (None, "x")]
    rows = [(n, k, *turns[k]) for n in (1, 2, 3) for k in range(n)]            # snapshots of one chat
    rows += [(4, k, *turns[k]) for k in range(3)]                              # a copy of 3
    rows += [(5, 0, "user", "hi"), (5, 1, "user", "other"), (None, 0, "user", "lost"), (6, None, None, "x"), (5, 1, "user", "other")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.part): (r.n_turns, r.text) for r in render_conversations(table, part_turns=2).collect()}
    assert set(found) == {(3, 0), (3, 1), (5, 0), (6, 0)}
    assert found[3, 0] == (2, "<|user|>\nhi\n<|assistant|>\n\n") and found[6, 0] == (1, "<|unknown|>\nx\n")
    assert render_conversations(table.where("false")).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = random.Random(9)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(k, [x + rng.gauss(0, 0.15) for x in base[k % 12]], k % 2) for k in range(150)]
    rows += [(200 + k, base[0], 0) for k in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 8, 0), (302, [math.nan] + [1.0] * 7, 0), (303, base[0], None), (304, [None] + [1.0] * 7, 0), (305, base[0][:4], 0)]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    links = {a: {b for b, w, m in rows if b != a and l == m and cosine(v, w) >= 0.93} for a, v, l in rows}
    component = {a: a for a in links}
    for _ in links:
        component = {a: min([component[a], *(component[b] for b in links[a])]) for a in links}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    expected = {a: (len(links[a]), component[a], component[a] == a) for a in links} | {r[0]: (0, r[0], True) for r in odd}
    assert found == expected
    assert near_duplicate_vectors(table.where("false")).count() == 0
