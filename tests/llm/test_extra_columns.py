"""Operators that add columns leave all others alone, whatever their names."""

from __future__ import annotations

import pytest

from editscope.llm.secret_scan import scan_secrets
from editscope.llm.sharding import shard_documents
from editscope.llm.source_mix import mix_sources

NAMES = ["whole", "chance", "expected", "long_cut", "short_cut", "draw", "_key", "_place", "_known", "_random", "_source", "wanted", "own_0", "a.b"]


@pytest.mark.parametrize("operator", [mix_sources, shard_documents, scan_secrets])
def test_other_columns_pass_unchanged(spark, operator):
    rows = [(k, f"some words of text {k}", f"s{k % 3}", *[f"{name} {k}" for name in NAMES]) for k in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    found = operator(docs)
    assert sorted(map(tuple, found.select(*[f"`{c}`" for c in docs.columns]).collect())) == sorted(rows)
