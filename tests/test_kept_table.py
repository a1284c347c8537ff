"""The edit table kept by year, refreshed and synced over several runs, and merged from runs."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from editscope.operators.edits import merge_batches
from editscope.operators.ingest import landing_delays, merge_runs
from editscope.operators.sync import sync_edits
from editscope.plans import jobs
from editscope.schemas import EDIT_COLUMNS, EDIT_SCHEMA, RESPONSE_PAGE_SCHEMA
from editscope.session import new_job_dir
from editscope.sources.edit_table import YearlyEditTable

T0 = dt.datetime(2026, 1, 1, 12)


def edit(revid: int, year: int | None, title: str = "A", **more) -> tuple:
    row = dict.fromkeys(EDIT_COLUMNS) | {"revid": revid, "pageid": revid % 10, "title": title, "school": "N", "size": 1,
                                         "timestamp": year and dt.datetime(year, 5, 1)} | more
    return tuple(row[c] for c in EDIT_COLUMNS)


def page(*contribs: dict, run: int = 1, priority: int = 0, no: int = 0, at: dt.datetime = T0) -> tuple:
    return (run, priority, "N_Main", "10.", no, at, json.dumps({"query": {"usercontribs": list(contribs)}}))


@pytest.fixture
def place(spark):
    return new_job_dir(spark, "kept")


def files(place: str) -> dict[str, float]:
    root = Path(place.removeprefix("file:"))
    return {str(p.relative_to(root)): p.stat().st_mtime for p in root.rglob("*.parquet")}


def revids(df) -> list[int]:
    return sorted(r.revid for r in df.select("revid").collect())


def test_rewriting_a_year_leaves_all_other_files_alone(spark, place):
    rows = spark.createDataFrame([edit(1, 2001), edit(2, 2002), edit(3, 2002), edit(4, None)], EDIT_SCHEMA)
    table = YearlyEditTable(spark, place, rows)
    before = files(place)
    table.append(spark.createDataFrame([edit(5, 2002), edit(6, 2003)], EDIT_SCHEMA))
    table.rewrite(table.read({2002}).where("revid <> 3"), {2002})
    assert before.items() <= files(place).items()
    again = YearlyEditTable(spark, place, rows)  # an existing table is opened, not made anew
    assert revids(again.read()) == revids(again.revids()) == [1, 2, 4, 5, 6]
    scanned = again.read({2002}).inputFiles()
    assert scanned and all("edit_year=2002" in f for f in scanned) and len({f.split("/edit_year")[0] for f in scanned}) == 1
    again.rewrite(again.read({2001}).where("false"), {2001})
    assert revids(again.read()) == revids(again.revids()) == [2, 4, 5, 6] and revids(again.read({2001})) == []
    assert revids(YearlyEditTable(spark, place + "-none").read()) == []


def test_a_repeated_refresh_changes_neither_table_nor_reports(spark, sf_small, place):
    moved = {tuple(r) for r in jobs.refresh_each_run(spark, sf_small, place).collect()}
    edits = revids(YearlyEditTable(spark, f"{place}/table").read())
    side = {s: spark.read.parquet(f"{place}/table/{s}").count() for s in ("quarantine", "keyless")}
    last = {r[:2] + r[3:4] + r[5:6] + r[7:] for r in moved if r[3]}
    again = {tuple(r) for r in jobs.refresh_each_run(spark, sf_small, place).collect()}
    assert {r[:2] + r[3:4] + r[5:6] + r[7:] for r in again} == last and all(r[2] == r[3] for r in again)
    assert revids(YearlyEditTable(spark, f"{place}/table").read()) == edits and len(edits) == len(set(edits))
    assert side == {s: spark.read.parquet(f"{place}/table/{s}").count() for s in side} and side["quarantine"] > 0


def test_synced_edits_take_titles_and_hidden_comments_of_the_latest_run(spark):
    stored = spark.createDataFrame([
        edit(11, 2001, "Old", comment="x", parsedcomment="x"), edit(21, 2001, "Other", comment="y", parsedcomment="y"),
        edit(12, 2002, "Two", comment=None, parsedcomment="left"), edit(13, None, "Three", pageid=None, comment="z")], EDIT_SCHEMA)
    pages = spark.createDataFrame([
        page({"revid": 11, "pageid": 1, "title": "Newest"}, run=2), page({"revid": 21, "pageid": 1, "title": "New", "commenthidden": True}),
        page({"revid": 12, "pageid": 2, "title": "Two", "commenthidden": True}, run=2), page({"revid": 11, "pageid": 1, "commenthidden": True}),
        page({"revid": 99, "pageid": 1}, run=3)], RESPONSE_PAGE_SCHEMA)
    synced = sync_edits(stored, pages)
    found = {r.revid: (r.title, r.comment, r.parsedcomment, r.retitled, r.redacted, r.changed) for r in synced.collect()}
    assert found == {11: ("Newest", "x", "x", True, False, True), 21: ("Newest", None, None, True, True, True),
                     12: ("Two", None, None, False, False, True), 13: ("Three", "z", None, False, False, False)}
    assert sync_edits(synced.select(*EDIT_COLUMNS), pages).where("changed").count() == 0


def test_a_second_sync_rewrites_no_year(spark, sf_small, place):
    first = jobs.sync_edits_with_source(spark, sf_small, place)
    assert first.where("retitled").count() > 0 and first.where("redacted").count() > 0
    before = files(place)
    assert jobs.sync_edits_with_source(spark, sf_small, place).where("retitled or redacted").count() == 0
    assert files(place) == before


def test_merged_runs_keep_the_copy_of_the_earliest_run_rule_and_page(spark):
    pages = [page({"revid": 1, "title": "late"}, run=2), page({"revid": 1, "title": "rule 1"}, priority=1), page({"revid": 1, "title": "page 1"}, no=1),
             page({"revid": 1, "title": "first"}, {"title": "no id"}), page({"revid": 1, "title": "first"}), page({"revid": 2}, run=2)]
    for order in (pages, pages[::-1]):
        rows = merge_runs(spark.createDataFrame(order, RESPONSE_PAGE_SCHEMA).repartition(3)).collect()
        assert sorted((r.revid, r.title, r.run_id, r.batches) for r in rows) == [(1, "first", 1, 2), (2, None, 2, 1)]


def test_merged_batches_settle_copies_by_rule_and_page(spark):
    batch = spark.createDataFrame([(1, "a", 1, 0), (1, "b", 0, 1), (1, "c", 0, 0)], "revid long, title string, priority int, page_no int")
    later = spark.createDataFrame([(1, "z", 0, 0), (2, "y", 0, 0)], batch.schema)
    assert sorted((r.revid, r.title) for r in merge_batches(batch, later).collect()) == [(1, "c"), (2, "y")]


def test_delays_follow_the_landing_before_across_hours(spark):
    minutes = [0, 0, 5, 59, 130, 131]
    bad = [(1, 0, "N_Main", "10.", 9, T0 + dt.timedelta(minutes=131), json.dumps({"error": {"code": code}})) for code in ("maxlag", "other")]
    rows = [page(no=9 - k, at=T0 + dt.timedelta(minutes=m)) for k, m in enumerate(minutes)] + bad + [page(run=2)]
    found = {r.run_id: tuple(r)[3:] for r in landing_delays(spark.createDataFrame(rows, RESPONSE_PAGE_SCHEMA)).collect()}
    assert found == {1: (8, 60.0, 71 * 60.0, 1, 1), 2: (1, None, None, 0, 0)}  # 0, 0, 0, 1, 5, 54 and 71 minutes
