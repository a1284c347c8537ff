"""Distributed numbering against brute force, and streams against batch results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from editscope import streaming
from editscope.operators import reports, timeline
from editscope.operators.ingest import ingest_totals
from editscope.operators.ordering import number_rows, running_total
from editscope.plans.ingest import ingest_pages
from editscope.schemas import RESPONSE_PAGE_SCHEMA
from editscope.sources.store import EditStore
from editscope.sources.tables import canonical_edits, read_edits
from test_pages_ingest import PAGES


def test_number_rows_matches_sorted_positions(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, v int").repartition(9)
    got = {r.id: r.pos for r in number_rows(df, [F.col("v").desc(), F.col("id").asc()], ["g"]).collect()}
    for g in ["a", "b", "c", None]:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        assert [got[r[0]] for r in members] == list(range(1, len(members) + 1))
    whole = {r.id: r.pos for r in number_rows(df, [F.col("id").desc()]).collect()}
    assert whole == {i: 3000 - i for i in range(3000)}


def test_running_total_matches_cumulative_sum(spark):
    rows = [(g, k, k % 5) for g in range(4) for k in range(500)]
    df = spark.createDataFrame(rows, "g int, k int, v long").repartition(6)
    got = {(r.g, r.k): r.running for r in running_total(df, "v", [F.col("k").asc()], ["g"]).collect()}
    for g in range(4):
        total = 0
        for k in range(500):
            total += k % 5
            assert got[(g, k)] == total


def _land(spark, rows, folder, files):
    df = spark.createDataFrame(rows, RESPONSE_PAGE_SCHEMA)
    df.repartitionByRange(files, "priority", "landed_at").write.mode("append").parquet(folder)


def test_stream_ingest_equals_batch_and_restart_adds_nothing(spark, tmp_path):
    base = str(tmp_path / "base")
    spark.createDataFrame([(13,)], "revid long").select(
        "revid", *[F.lit(None).cast(t).alias(c) for c, t in
                   [("parentid", "long"), ("pageid", "long"), ("ns", "int"), ("title", "string"),
                    ("user", "string"), ("userid", "long"), ("timestamp", "string"), ("comment", "string"),
                    ("parsedcomment", "string"), ("size", "long"), ("sizediff", "long")]],
        *[F.lit(0).alias(c) for c in ("minor", "bot", "new", "top")],
        F.lit(None).cast("string").alias("tags"), F.lit("S_Lab").alias("category"),
        F.lit("S").alias("school")).write.parquet(base)
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    streamed = EditStore(spark, str(tmp_path / "streamed"), base)
    _land(spark, PAGES[:5], landing, 2)
    streaming.run_available(streaming.ingest_pages_stream(spark, landing, streamed, ckpt, RESPONSE_PAGE_SCHEMA, 1))
    _land(spark, PAGES, landing, 3)
    streaming.run_available(streaming.ingest_pages_stream(spark, landing, streamed, ckpt, RESPONSE_PAGE_SCHEMA, 1))
    batch = EditStore(spark, str(tmp_path / "batch"), base)
    ingest_pages(batch, spark.createDataFrame(PAGES, RESPONSE_PAGE_SCHEMA))
    s = sorted(streamed.read().select("revid", "title", "top").collect())
    b = sorted(batch.read().select("revid", "title", "top").collect())
    assert [r.revid for r in s] == [10, 11, 12, 13]
    assert [r.revid for r in s] == [r.revid for r in b]


def test_stream_totals_equal_batch_totals(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, PAGES, landing, 3)
    q = streaming.stream_ingest_totals(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                       RESPONSE_PAGE_SCHEMA, 1)
    streaming.run_available(q)
    got = sorted(map(tuple, streaming.read_ingest_totals(spark, str(tmp_path / "out")).collect()))
    pages = spark.createDataFrame(PAGES, RESPONSE_PAGE_SCHEMA)
    want = sorted(tuple(r) for r in ingest_totals(pages).collect() if r.priority is not None)
    assert got == want


def _revisions(spark):
    rows = []
    for i in range(600):
        year = 1999 + i % 30
        text = f"{year}-01-01T00:00:00Z" if i % 17 == 0 else f"{year}-06-0{1 + i % 9}T12:00:00Z"
        rows.append((i, f"T{i % 23}", f"10.0.0.{i % 13}", text if i % 101 else "bad", i % 50 or None,
                     ["A", "B", "", None][i % 4]))
    return spark.createDataFrame(rows, "revid long, title string, user string, timestamp string, size long, school string")


def test_stream_reports_equal_batch_reports(spark, tmp_path):
    raw = _revisions(spark)
    full = raw.select("revid", *[F.lit(None).cast(t).alias(c) for c, t in
                                 [("parentid", "long"), ("pageid", "long"), ("ns", "int")]],
                      "title", "user", F.lit(0).cast("long").alias("userid"), "timestamp",
                      *[F.lit(None).cast("string").alias(c) for c in ("comment", "parsedcomment")],
                      "size", F.lit(None).cast("long").alias("sizediff"),
                      *[F.lit(0).alias(c) for c in ("minor", "bot", "new", "top")],
                      F.lit("[]").alias("tags"), F.col("school").alias("category"), "school")
    landing = str(tmp_path / "landing")
    full.orderBy(F.desc("revid")).repartition(4).write.parquet(landing)
    q = streaming.stream_top_articles(spark, landing, str(tmp_path / "state"), str(tmp_path / "c1"), full.schema, 1)
    streaming.run_available(q)
    q = streaming.stream_yearly_timeline(spark, landing, str(tmp_path / "tl"), str(tmp_path / "c2"), full.schema, 1)
    streaming.run_available(q)
    edits = read_edits(spark, landing)
    assert sorted(map(tuple, streaming.read_top_articles(spark, str(tmp_path / "state")).collect()), key=str) == \
        sorted(map(tuple, reports.top_articles(edits).collect()), key=str)
    assert sorted(map(tuple, streaming.read_yearly_timeline(spark, str(tmp_path / "tl")).collect())) == \
        sorted(map(tuple, timeline.yearly_timeline(canonical_edits(full)).collect()))


def test_reading_the_report_never_gathers_a_batch(spark, tmp_path, capsys):
    part = "school string, title string, user string, size_sum long, sized long"
    for batch, attempt, size in [(0, 1, 7), (0, 2, 5), (1, 1, 3)]:
        (spark.createDataFrame([("A", "T", f"u{batch}", size, 1)], part)
         .write.parquet(f"{tmp_path}/batch={batch}/attempt={attempt:020d}"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the partial sums were large
    try:
        top = streaming.read_top_articles(spark, str(tmp_path))
        top.explain()
        assert [tuple(r) for r in top.collect()] == [("A", 1, "T", 8, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
