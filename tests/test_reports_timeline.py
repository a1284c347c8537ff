"""Hand-made edge cases for the top-articles report and the yearly timeline."""

from __future__ import annotations

import datetime as dt

from editscope.functions import ntz
from editscope.operators import reports, timeline
from editscope.schemas import EDIT_COLUMNS, EDIT_SCHEMA


def edits_frame(spark, rows, columns):
    """Canonical edit rows from tuples over ``columns``; other columns NULL (flags 0)."""
    full = []
    for r in rows:
        d = dict(zip(columns, r))
        full.append(tuple(d.get(c, 0 if c in ("minor", "bot", "new", "top") else None) for c in EDIT_COLUMNS))
    return spark.createDataFrame(full, EDIT_SCHEMA)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


EDGE_COLUMNS = ["revid", "school", "title", "user", "timestamp", "size"]
EDGE_ROWS = [
    (1, "A", "Alpha", "u1", ts("1995-06-01 00:00:00"), 10),
    (2, "A", "Alpha", "u1", ts("1997-12-31 23:59:59"), 20),
    (3, "A", "Beta", "u2", ts("1998-01-01 00:00:00"), 25),
    (4, "A", "Beta", None, ts("1998-01-01 00:00:01"), 5),
    (5, "A", "Gamma", "u3", ts("1998-07-01 00:00:00"), None),
    (6, "A", None, "u3", None, 7),
    (7, "B", "Alpha", "u4", ts("2030-01-01 00:00:00"), 99),
    (8, "", "Alpha", "u5", ts("1998-01-01 00:00:00"), 1000),
    (9, None, "Alpha", "u6", ts("1998-01-01 00:00:00"), 1000),
]


def test_top_articles_ranks_ties_by_title_and_nulls_last(spark):
    edits = edits_frame(spark, EDGE_ROWS, EDGE_COLUMNS)
    got = sorted(reports.top_articles(edits).collect(), key=lambda r: (r.school, r.rn))
    assert [(r.school, r.rn, r.title, r.total_volume, r.unique_editors) for r in got] == [
        ("A", 1, "Alpha", 30, 1), ("A", 2, "Beta", 30, 1), ("A", 3, None, 7, 1), ("A", 4, "Gamma", None, 1),
        ("B", 1, "Alpha", 99, 1),
    ]


def test_top_articles_keeps_at_most_k_and_ties_do_not_extend(spark):
    rows = [(i, "S", f"T{i:02d}", "u", ts("2010-01-01 00:00:00"), 5) for i in range(20)]
    got = reports.top_articles(edits_frame(spark, rows, EDGE_COLUMNS), k=15).collect()
    assert len(got) == 15
    assert sorted(r.title for r in got) == [f"T{i:02d}" for i in range(15)]


def test_rank_articles_numbers_every_title_without_gaps(spark):
    rows = [(i, "S" if i % 3 else "R", f"T{i % 40}", f"u{i % 7}", None, i % 11 or None) for i in range(400)]
    stats = reports.article_stats(edits_frame(spark, rows, EDGE_COLUMNS).repartition(7))
    ranked = reports.rank_articles(stats).collect()
    expected = {}
    for r in stats.collect():
        expected.setdefault(r.school, []).append(r)
    for school, group in expected.items():
        group.sort(key=lambda r: (r.total_volume is None, -(r.total_volume or 0), r.title is not None, r.title or ""))
        mine = sorted((r for r in ranked if r.school == school), key=lambda r: r.rn)
        assert [r.rn for r in mine] == list(range(1, len(group) + 1))
        assert [r.title for r in mine] == [r.title for r in group]


def test_timeline_uses_two_cutoffs_and_zero_fills(spark):
    edits = edits_frame(spark, EDGE_ROWS, EDGE_COLUMNS)
    got = {(r.school, r.year): (r.edit_count, r.edit_volume)
           for r in timeline.yearly_timeline(edits, 1997, 2003).collect()}
    assert got[("A", 1997)] == (30, 1)
    assert got[("A", 1998)] == (60, 3)
    for year in range(1999, 2004):
        assert got[("A", year)] == (60, 5)
        assert got[("B", year)] == (0, 0)
    assert got[("B", 1997)] == (0, 0) and got[("B", 1998)] == (0, 0)
    assert len(got) == 14


def test_timeline_equals_totals_as_of_at_every_cutoff(spark):
    edits = edits_frame(spark, EDGE_ROWS, EDGE_COLUMNS)
    series = timeline.yearly_timeline(edits, 1997, 2003).collect()
    for year in range(1997, 2004):
        ends = {r.school: (r.volume, r.edits) for r in
                timeline.totals_as_of(edits, ntz(f"{year}-12-31 23:59:59")).collect()}
        starts = {r.school: r.edits for r in timeline.totals_as_of(edits, ntz(f"{year}-01-01 00:00:00")).collect()}
        for r in (r for r in series if r.year == year):
            assert r.edit_count == ends[r.school][0]
            assert r.edit_volume == starts[r.school]


def test_single_cutoff_timeline_never_decreases(spark):
    edits = edits_frame(spark, EDGE_ROWS, EDGE_COLUMNS)
    rows = sorted(timeline.timeline_single_cutoff(edits, 1997, 2003).collect(), key=lambda r: (r.school, r.year))
    for a, b in zip(rows, rows[1:]):
        if a.school == b.school:
            assert b.volume >= a.volume and b.edits >= a.edits
    assert {(r.school, r.year): (r.volume, r.edits) for r in rows}[("A", 1998)] == (60, 5)


def test_year_school_grid_has_every_pair(spark):
    schools = spark.createDataFrame([("A",), ("B",), ("C",)], "school string")
    grid = timeline.year_school_grid(schools, 2001, 2025).collect()
    assert len(grid) == 75 and len({(r.year, r.school) for r in grid}) == 75


def test_approx_editors_within_five_percent(spark):
    rows = [(i, "S", "T", f"10.0.{i % 1500}.{i % 7}", ts("2012-05-05 00:00:00"), 1) for i in range(20000)]
    edits = edits_frame(spark, rows, EDGE_COLUMNS)
    exact = edits.select("user").distinct().count()
    got = timeline.approx_editors_per_school(edits).collect()
    assert len(got) == 1 and got[0].edits == 20000
    assert abs(got[0].editors - exact) <= 0.05 * exact


def test_nested_documents_round_trip(spark, tmp_path):
    from editscope.sources import documents

    edits = edits_frame(spark, EDGE_ROWS, EDGE_COLUMNS)
    top = reports.top_articles(edits)
    path = str(tmp_path / "doc")
    documents.write_document(documents.top_articles_json(reports.nest_articles(top)), path)
    back = documents.read_top_articles_document(documents.read_document(spark, path))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, top.collect()), key=str)


def test_timeline_document_has_every_school_every_year(spark, tmp_path):
    import json

    from editscope.sources import documents

    edits = edits_frame(spark, EDGE_ROWS, EDGE_COLUMNS)
    objects = timeline.timeline_objects(timeline.yearly_timeline(edits, 1997, 2003))
    path = str(tmp_path / "timeline")
    documents.write_document(documents.timeline_json(objects), path)
    doc = json.loads(documents.read_document(spark, path).first().value)
    assert [o["year"] for o in doc] == list(range(1997, 2004))
    assert doc[1]["A"] == {"edit_count": 60, "edit_volume": 3}
    assert doc[0]["B"] == {"edit_count": 0, "edit_volume": 0}


def _new_titles_brute_force(rows, start, end):
    """Per (school, year): titles whose first timed edit falls in the year, and titles edited in it."""
    timed = [(s, t, when.year) for _, s, t, _, when, _ in rows if s and t is not None and when is not None]
    schools = {s for _, s, *_ in rows if s}
    first = {}
    for s, t, y in timed:
        first[(s, t)] = min(y, first.get((s, t), y))
    out = {}
    for s in schools:
        for y in range(start, end + 1):
            titles = {t for s2, t, y2 in timed if s2 == s and y2 == y}
            new = sum(1 for (s2, _), y2 in first.items() if s2 == s and y2 == y)
            out[(s, y)] = (new, len(titles))
    return out


def test_new_titles_per_year_counts_first_years_and_zero_fills(spark):
    rows = EDGE_ROWS + [
        (10, "A", "Beta", "u7", ts("1998-03-01 00:00:00"), 1),
        (11, "A", "Beta", "u7", ts("1998-03-01 00:00:00"), 1),
        (12, "A", "Delta", "u8", ts("2003-12-31 23:59:59"), 3),
        (13, "A", "Delta", "u8", ts("2004-01-01 00:00:00"), 3),
        (14, "B", "Beta", "u9", ts("1999-05-05 05:05:05"), 2),
    ]
    edits = edits_frame(spark, rows, EDGE_COLUMNS)
    got = {(r.school, r.year): (r.new_titles, r.titles)
           for r in timeline.new_titles_per_year(edits, 1997, 2003).collect()}
    assert got == _new_titles_brute_force(rows, 1997, 2003)
    assert got[("A", 1997)] == (0, 1)
    assert got[("A", 1998)] == (2, 2)
    assert got[("B", 1999)] == (1, 1)


def test_shared_titles_counts_organisations_per_title(spark):
    rows = EDGE_ROWS + [
        (20, "B", "Beta", "u1", ts("2001-01-01 00:00:00"), None),
        (21, "C", "Beta", "u1", ts("2002-01-01 00:00:00"), 4),
        (22, "C", "Beta", "u1", ts("2002-01-01 00:00:00"), 4),
        (23, "C", None, "u2", ts("2002-01-01 00:00:00"), 4),
        (24, "B", "Solo", "u2", None, 8),
    ]
    edits = edits_frame(spark, rows, EDGE_COLUMNS)
    got = {r.title: (r.schools, r.edits, r.volume) for r in reports.shared_titles(edits).collect()}
    expected = {}
    for _, school, title, _, _, size in rows:
        if school and title is not None:
            schools, n, volume = expected.get(title, (set(), 0, 0))
            expected[title] = (schools | {school}, n + 1, volume + (size or 0))
    assert got == {t: (len(s), n, v) for t, (s, n, v) in expected.items() if len(s) >= 2}
    assert got == {"Alpha": (2, 3, 129), "Beta": (3, 5, 38)}


def test_hourly_activity_fills_every_weekday_and_hour(spark):
    rows = [
        (1, "A", "T", "u1", ts("2024-01-01 09:15:00"), 10),   # a Monday
        (2, "A", "T", "u1", ts("2024-01-08 09:59:59"), None),  # the next Monday
        (3, "A", "T", "u2", ts("2024-01-07 23:00:00"), 5),    # a Sunday
        (4, "A", "T", "u2", None, 7),
        (5, "B", "T", "u3", None, 1),
        (6, "", "T", "u4", ts("2024-01-01 09:00:00"), 100),
    ]
    edits = edits_frame(spark, rows, EDGE_COLUMNS)
    got = {(r.school, r.weekday, r.hour): (r.edits, r.volume) for r in timeline.hourly_activity(edits).collect()}
    expected = {(s, d, h): (0, 0) for s in ("A", "B") for d in range(1, 8) for h in range(24)}
    for _, school, _, _, when, size in rows:
        if school and when is not None:
            n, v = expected[(school, when.isoweekday(), when.hour)]
            expected[(school, when.isoweekday(), when.hour)] = (n + 1, v + (size or 0))
    assert got == expected
    assert got[("A", 1, 9)] == (2, 10) and got[("A", 7, 23)] == (1, 5)


def test_first_and_last_edit_per_title_spans_calendar_days(spark):
    rows = [
        (1, "A", "T", "u1", ts("2020-12-31 23:59:59"), 1),
        (2, "A", "T", "u1", ts("2021-01-01 00:00:00"), 1),
        (3, "A", "T", "u1", ts("2021-01-01 00:00:00"), 1),
        (4, "A", "T", "u2", None, 1),
        (5, "A", "U", "u2", None, 1),
        (6, "B", "T", "u3", ts("2019-05-05 12:00:00"), 1),
        (7, "B", None, "u3", ts("2019-05-05 12:00:00"), 1),
        (8, None, "T", "u4", ts("2000-01-01 00:00:00"), 1),
    ]
    edits = edits_frame(spark, rows, EDGE_COLUMNS)
    got = {(r.school, r.title): (r.edits, r.first_edit, r.last_edit, r.span_days)
           for r in timeline.first_and_last_edit_per_title(edits).collect()}
    expected = {}
    for _, school, title, _, when, _ in rows:
        if school and title is not None:
            n, times = expected.get((school, title), (0, []))
            expected[(school, title)] = (n + 1, times + ([when] if when else []))
    brute = {k: (n, min(t) if t else None, max(t) if t else None,
                 (max(t).date() - min(t).date()).days if t else None) for k, (n, t) in expected.items()}
    assert got == brute
    assert got[("A", "T")][3] == 1 and got[("A", "U")] == (1, None, None, None)


def test_returning_editors_per_year_against_brute_force(spark):
    rows = EDGE_ROWS + [
        (30, "A", "X", "u1", ts("1998-02-02 00:00:00"), 1),
        (31, "A", "X", "u9", ts("1999-03-03 00:00:00"), 1),
        (32, "A", "X", "u1", ts("1999-04-04 00:00:00"), 1),
        (33, "A", "X", None, ts("1999-04-04 00:00:00"), 1),
        (34, "B", "X", "u1", ts("1999-05-05 00:00:00"), 1),
    ]
    edits = edits_frame(spark, rows, EDGE_COLUMNS)
    got = {(r.school, r.year): (r.editors, r.new_editors, r.returning_editors)
           for r in timeline.returning_editors_per_year(edits, 1997, 2003).collect()}
    timed = [(s, u, w.year) for _, s, _, u, w, _ in rows if s and u is not None and w is not None]
    first = {}
    for s, u, y in timed:
        first[(s, u)] = min(y, first.get((s, u), y))
    expected = {}
    for s in {r[1] for r in rows if r[1]}:
        for y in range(1997, 2004):
            users = {u for s2, u, y2 in timed if s2 == s and y2 == y}
            new = sum(1 for u in users if first[(s, u)] == y)
            expected[(s, y)] = (len(users), new, len(users) - new)
    assert got == expected
    assert got[("A", 1999)] == (2, 1, 1)


def test_category_yearly_activity_against_brute_force(spark):
    columns = ["revid", "category", "title", "user", "timestamp", "size"]
    rows = [
        (1, "A_Main", "T", "u1", ts("2001-01-01 00:00:00"), 10),
        (2, "A_Main", "T", "u1", ts("2001-12-31 23:59:59"), None),
        (3, "A_Lab", "T", "u2", ts("2002-06-01 00:00:00"), 3),
        (4, "A_Lab", "T", "u2", None, 5),
        (5, None, "T", "u3", ts("2002-06-01 00:00:00"), 7),
        (6, "B_Res", "T", "u4", ts("1990-01-01 00:00:00"), 1),
    ]
    edits = edits_frame(spark, rows, columns)
    got = {(r.category, r.year): (r.edits, r.volume)
           for r in timeline.category_yearly_activity(edits, 2001, 2003).collect()}
    expected = {(c, y): (0, 0) for c in ("A_Main", "A_Lab", "B_Res") for y in range(2001, 2004)}
    for _, cat, _, _, when, size in rows:
        if cat is not None and when is not None and 2001 <= when.year <= 2003:
            n, v = expected[(cat, when.year)]
            expected[(cat, when.year)] = (n + 1, v + (size or 0))
    assert got == expected
    assert got[("A_Main", 2001)] == (2, 10)
