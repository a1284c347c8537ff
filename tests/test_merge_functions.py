"""Batch merging against brute force, and the article-list JSON round trip."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from editscope.functions import articles_from_json, articles_to_json
from editscope.operators.edits import merge_batches


def test_merge_batches_keeps_the_earliest_batch_per_key(spark):
    rnd = random.Random(11)
    batches = []
    for b in range(4):
        rows = [(rnd.choice([None] + list(range(40))), f"b{b}-{i}", rnd.randint(0, 9)) for i in range(120)]
        batches.append(rows)
    frames = [spark.createDataFrame(rows, "revid long, title string, size int").repartition(3)
              for rows in batches]
    frames[2] = frames[2].drop("size").withColumn("extra", F.lit("x"))
    got = merge_batches(*frames).collect()

    # Brute force: per key, the lowest batch, then the least row (titles are unique).
    expected = {}
    for b, rows in enumerate(batches):
        for revid, title, size in rows:
            cand = (b, title, None if b == 2 else size, "x" if b == 2 else None)
            if revid is not None and (revid not in expected or cand[:2] < expected[revid][:2]):
                expected[revid] = cand
    keyed = {r.revid: (r.title, r.size, r.extra) for r in got if r.revid is not None}
    assert keyed == {k: v[1:] for k, v in expected.items()}
    keyless = sum(1 for rows in batches for r in rows if r[0] is None)
    assert sum(1 for r in got if r.revid is None) == keyless
    assert len(got) == len(expected) + keyless


def test_merge_batches_single_batch_with_repeats(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (2, "c")], "revid long, title string")
    assert sorted(merge_batches(df).collect()) == [(1, "a"), (2, "c")]


def test_article_list_json_round_trip(spark):
    df = spark.createDataFrame(
        [(1, [("A", 10, 2), ("B\"q", None, 1)]), (2, []), (3, None)],
        "id int, a array<struct<title:string,total_volume:bigint,unique_editors:bigint>>")
    out = df.select("id", articles_to_json("a").alias("j")).select(
        "id", "j", articles_from_json("j").alias("back")).orderBy("id").collect()
    assert json.loads(out[0].j) == [{"title": "A", "total_volume": 10, "unique_editors": 2},
                                    {"title": "B\"q", "total_volume": None, "unique_editors": 1}]
    assert [tuple(x) for x in out[0].back] == [("A", 10, 2), ("B\"q", None, 1)]
    assert out[1].j == "[]" and out[1].back == []
    assert out[2].j is None and out[2].back == []
