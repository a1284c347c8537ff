"""Landed response pages: triage, normalisation, dedup and idempotent ingest.

Every body below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from editscope.operators import ingest
from editscope.plans.ingest import ingest_pages
from editscope.schemas import EDIT_SCHEMA, RESPONSE_PAGE_SCHEMA
from editscope.sources.pages import triage_pages
from editscope.sources.store import EditStore


def contrib(revid, user="10.0.0.1", **extra):
    c = {"userid": 0, "user": user, "pageid": 5, "parentid": 1, "ns": 0, "title": f"T{revid}",
         "timestamp": "2020-05-05T10:00:00Z", "minor": False, "top": True, "comment": "",
         "parsedcomment": "", "size": 100, "sizediff": 3, "tags": []}
    if revid is not None:
        c["revid"] = revid
    c.update(extra)
    return c


def page(contribs, cursor=True):
    body = {"batchcomplete": True, "query": {"usercontribs": contribs}}
    if cursor:
        body["continue"] = {"uccontinue": "20200101|5", "continue": "-||"}
    return json.dumps(body)


T0 = dt.datetime(2025, 12, 1)
PAGES = [
    # run, priority, category, prefix, page_no, landed, body
    (1, 0, "N_Main", "10.0.", 0, T0, page([contrib(10, minor=True, tags=["a", "b"]), contrib(11, top=False)])),
    (1, 0, "N_Main", "10.0.", 0, T0 + dt.timedelta(hours=1),
     page([contrib(10, minor=True, tags=["a", "b"]), contrib(11, top=False)])),
    (1, 0, "N_Main", "10.0.", 1, T0 + dt.timedelta(hours=2),
     page([contrib(12, tags="plain", timestamp="2013-02-30T10:00:00Z"), contrib(None, user="10.0.9.9")], cursor=False)),
    (1, 3, "S_Lab", "10.0.", 0, T0 + dt.timedelta(hours=3), page([contrib(11, top=True), contrib(13)], cursor=False)),
    (1, 4, "S_Lab", "10.9.", 0, T0, json.dumps({"error": {"code": "maxlag", "info": "Waiting for db"}})),
    (1, 4, "S_Lab", "10.9.", 0, T0 + dt.timedelta(minutes=5),
     json.dumps({"error": {"code": "internal", "info": "Database query error; maxlag exceeded"}})),
    (1, 5, "E_X", "10.5.", 0, T0, json.dumps({"error": {"code": "ratelimited", "info": "slow down"}})),
    (1, 6, "E_Y", "10.6.", 0, T0, page([contrib(14)])[:40]),
    (1, 7, "E_Z", "10.7.", 0, T0, json.dumps({"batchcomplete": True, "continue": {"uccontinue": "x"},
                                             "query": {"usercontribs": []}})),
    (1, 8, "E_W", "10.8.", 0, T0, json.dumps({"batchcomplete": True})),
]


def pages_frame(spark, rows=PAGES):
    return spark.createDataFrame(rows, RESPONSE_PAGE_SCHEMA)


def test_triage_labels_every_page(spark):
    got = {(r.priority, r.landed_at): (r.status, r.n_contribs, r.code) for r in triage_pages(pages_frame(spark)).collect()}
    assert got[(0, T0)] == ("more", 2, None)
    assert got[(0, T0 + dt.timedelta(hours=2))] == ("last", 2, None)
    assert got[(4, T0)] == ("retry", 0, "maxlag")
    assert got[(4, T0 + dt.timedelta(minutes=5))] == ("retry", 0, "internal")
    assert got[(5, T0)] == ("error", 0, "ratelimited")
    assert got[(6, T0)] == ("corrupt", None, None)
    assert got[(7, T0)] == ("more", 0, None)
    assert got[(8, T0)] == ("last", 0, None)
    assert len(got) == len(PAGES)


def test_normalize_keeps_keyless_and_converts_fields(spark):
    rows = ingest.normalize_contribs(pages_frame(spark)).collect()
    assert len(rows) == 8
    first = [r for r in rows if r.revid == 10][0]
    assert (first.minor, first.bot, first.top, first.tags) == (1, 0, 1, '["a","b"]')
    assert first.time == dt.datetime(2020, 5, 5, 10, 0, 0)
    bad = [r for r in rows if r.revid == 12][0]
    assert bad.tags is None and bad.time is None
    assert [r.pos for r in rows if r.revid is None] == [1]


def test_keyless_and_quarantine(spark):
    keyless = ingest.keyless_contributions(pages_frame(spark)).collect()
    assert [(r.page_no, r.pos, r.user) for r in keyless] == [(1, 1, "10.0.9.9")]
    reasons = sorted((r.priority, r.reason) for r in ingest.quarantine_pages(pages_frame(spark)).collect())
    assert reasons == [(4, "retry"), (4, "retry"), (5, "error"), (6, "corrupt")]


def test_first_copy_wins_and_copies_counted(spark):
    got = {r.revid: (r.priority, r.page_no, r.copies) for r in ingest.first_per_revision(pages_frame(spark)).collect()}
    assert got == {10: (0, 0, 2), 11: (0, 0, 3), 12: (0, 1, 1), 13: (3, 0, 1)}


def test_ingest_appends_unseen_once(spark, tmp_path):
    stored = spark.createDataFrame([(13,) + (None,) * 11 + (0, 0, 0, 0, None, "S_Lab", "S")], EDIT_SCHEMA)
    base = str(tmp_path / "base")
    stored.write.parquet(base)
    store = EditStore(spark, str(tmp_path / "store"), base)
    layer = ingest_pages(store, pages_frame(spark))
    added = {r.revid: r for r in store.layer(layer).collect()}
    assert sorted(added) == [10, 11, 12]
    assert added[11].top == 0 and added[11].category == "N_Main" and added[11].school == "N"
    again = ingest_pages(store, pages_frame(spark))
    assert store.layer(again).count() == 0
    assert sorted(r.revid for r in store.read().collect()) == [10, 11, 12, 13]
    assert store.quarantined().count() == 4 and store.keyless().count() == 1


def test_totals_progress_and_state(spark):
    totals = {r.priority: (r.fetched, r.pages) for r in ingest.ingest_totals(pages_frame(spark)).collect()}
    assert totals[0] == (6, 3) and totals[4] == (0, 2) and totals[6] == (0, 1) and totals[None] == (8, 10)
    progress = [(r.priority, r.page_no, r.fetched, r.running)
                for r in ingest.ingest_progress(pages_frame(spark)).orderBy("priority", "landed_at").collect()]
    assert progress == [(0, 0, 2, 2), (0, 0, 2, 4), (0, 1, 2, 6), (3, 0, 2, 2)]
    state = {r.priority: (r.last_status, r.pages, r.complete, r.cursor)
             for r in ingest.collection_state(pages_frame(spark)).collect()}
    assert state[0] == ("last", 3, True, None)
    assert state[4] == ("retry", 2, False, None)
    assert state[7][0] == "more" and json.loads(state[7][3]) == {"uccontinue": "x"}


def test_refresh_top_flags(spark):
    stored = spark.createDataFrame([(11,) + (None,) * 11 + (0, 0, 0, 1, None, "N_Main", "N"),
                                    (99,) + (None,) * 11 + (0, 0, 0, 1, None, "N_Main", "N")], EDIT_SCHEMA)
    got = {r.revid: (r.top, r.changed, r.inserted) for r in ingest.refresh_top_flags(stored, pages_frame(spark)).collect()}
    assert got[11] == (1, False, False)  # the latest copy (priority 3, last landed) says top
    assert got[99] == (1, False, False)
    assert got[10] == (1, False, True) and got[13][2] is True


def test_unseen_edits_ignores_content(spark):
    stored = spark.createDataFrame([(11,), (12,)], "revid bigint")
    got = {r.revid: r.first_seen for r in ingest.unseen_edits(pages_frame(spark), stored).collect()}
    assert got == {10: T0, 13: T0 + dt.timedelta(hours=3)}


def _yield_brute_force(rows, stored):
    """Per (run, priority, category, prefix): fetched, revisions, stored, refetched, new."""
    keyed = []
    for run, prio, cat, prefix, _, _, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if "error" in doc:
            continue
        for c in (doc.get("query") or {}).get("usercontribs") or []:
            if c.get("revid") is not None:
                keyed.append(((run, prio, cat, prefix), c["revid"]))
    rank = lambda run: (run is None, run)  # a run without an id sorts last
    first = {}
    for (run, *_), revid in keyed:
        if revid not in first or rank(run) < rank(first[revid]):
            first[revid] = run
    out = {(r[0], r[1], r[2], r[3]): [0, 0, 0, 0, 0] for r in rows}
    for key, revid in keyed:
        out[key][0] += 1
    for key, revid in set(keyed):
        counts = out[key]
        counts[1] += 1
        if revid in stored:
            counts[2] += 1
        elif first[revid] == key[0]:
            counts[4] += 1
        else:
            counts[3] += 1
    return {k: tuple(v) for k, v in out.items()}


def test_rule_yield_per_run_splits_stored_refetched_and_new(spark):
    later = T0 + dt.timedelta(days=7)
    rows = PAGES + [
        (2, 0, "N_Main", "10.0.", 0, later, page([contrib(10), contrib(13), contrib(20)])),
        (2, 3, "S_Lab", "10.0.", 0, later, page([contrib(20), contrib(21), contrib(21)], cursor=False)),
        (None, 0, "N_Main", "10.0.", 0, later, page([contrib(20), contrib(30)], cursor=False)),
        (2, 9, "E_V", "10.4.", 0, later, json.dumps({"error": {"code": "maxlag", "info": "lag"}})),
    ]
    stored = {11, 21, 99}
    stored_revids = spark.createDataFrame([(r,) for r in sorted(stored)] + [(None,)], "revid bigint")
    got = {(r.run_id, r.priority, r.category, r.prefix): (r.fetched, r.revisions, r.stored, r.refetched, r.new)
           for r in ingest.rule_yield_per_run(pages_frame(spark, rows), stored_revids).collect()}
    assert got == _yield_brute_force(rows, stored)
    assert got[(2, 0, "N_Main", "10.0.")] == (3, 3, 0, 2, 1)
    assert got[(None, 0, "N_Main", "10.0.")] == (2, 2, 0, 1, 1)
    assert got[(2, 9, "E_V", "10.4.")] == (0, 0, 0, 0, 0)


def test_exclude_stored_with_empty_batch_and_keys_outside_the_range(spark):
    stored = spark.createDataFrame([(1,), (5,), (9,), (None,), (50,)], "revid bigint")
    empty = spark.createDataFrame([], "revid bigint, v string")
    assert ingest.exclude_stored(empty, stored).count() == 0
    batch = spark.createDataFrame([(5, "a"), (6, "b"), (7, "c"), (7, "d"), (60, "e")], "revid bigint, v string")
    got = sorted(tuple(r) for r in ingest.exclude_stored(batch, stored).collect())
    assert got == [(6, "b"), (7, "c"), (7, "d"), (60, "e")]
    flagged = {r.revid: r.stored for r in ingest.mark_stored(batch.select("revid").distinct(), stored).collect()}
    assert flagged == {5: True, 6: False, 7: False, 60: False}
