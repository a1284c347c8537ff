"""The corpus pipeline: every stage keeps what it should and drops what it must. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from editscope.session import new_job_dir

PASSAGE = "which of these seven rivers crosses the old northern border twice before it reaches the inland sea near the salt mines"


def test_stages_take_effect_in_order(spark):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))
    rows = [(k, text(), "en", f"s{k % 3}") for k in range(60)]
    rows += [(100 + k, rows[k][1], "en", "s0") for k in range(5)]                      # copies of 0 to 4
    rows += [(200, "12 34 !", "en", "s1"), (201, None, None, None), (202, text() + " " + PASSAGE + " " + text(), "en", "s2")]
    place = new_job_dir(spark, "pipeline-test")
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")

    kept, dropped = docs, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, kept, place).checkpoint()
        dropped.append({r.doc_id for r in kept.collect()} - {r.doc_id for r in after.collect()})
        assert after.columns == docs.columns
        kept = after
    assert dropped == [{200, 201}, {100, 101, 102, 103, 104}, {202}]

    result = corpus_pipeline.run(spark, place)
    found = result.collect()
    assert result.columns[:5] == docs.columns and {r.doc_id for r in found} <= set(range(60))
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
