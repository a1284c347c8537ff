"""Token ids against the tiktoken library, and exact round trips, on odd texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from editscope.llm.byte_bpe import SPLIT, decode_tokens, encode_texts, read_ranks

_letters = random.Random(3)
TEXTS = [None, "", " ", "a", "It's 12 o'clock, isn't it?  \n\n Yes.\t", "é \U0001F600‍ à la carte", "-" * 5000, "ab" * 1500, "=-" * 700 + "=",
         "哈" * 400 + "你好世界", "привет " * 300, "thequickbrownfox" * 40, "".join(_letters.choices("abcdefghijklmnopqrstuvwxyz", k=3000)),
         " \n" * 200 + "x", "\x00\x1c\x85 ", "same text", "same text", "word " * 30_000]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_tiktoken_library(spark, ranks):
    library = tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(TEXTS)], "doc_id long, text string, decoded string").repartition(3)
    rows = decode_tokens(encode_texts(docs, ranks).withColumnRenamed("decoded", "pos"), ranks).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text), text[:40]
        assert bytes(r.decoded) == text.encode() and r.pos == "kept"


def test_no_rows_null_ids_and_ids_outside_the_vocabulary(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(none, ranks), ranks).count() == 0
    ids = [None, b"", np.array([1 << 31], "<u4").tobytes(), np.array([ranks[b"a"], 1 << 31, ranks[b"b"]], "<u4").tobytes()]
    tokens = spark.createDataFrame([(k, i) for k, i in enumerate(ids)], "k int, token_ids binary").coalesce(1)
    assert [bytes(r.decoded) for r in decode_tokens(tokens, ranks).orderBy("k").collect()] == [b"", b"", b"", b"ab"]
