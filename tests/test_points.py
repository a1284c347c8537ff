"""Coordinate files: parsing, rejected lines, bounds, rescaling and search."""

from __future__ import annotations

from editscope.operators import points as ops
from editscope.schemas import COORD_LINE_SCHEMA
from editscope.sources.points import load_points, rejected_lines

LINES = [
    "", "  ", "u1\tu2\tu3\ttitle",
    "1.5abc\t2\t3\tAlpha",
    "abc\t1\t2\tBeta 100%",
    "1\t2",
    " 4\t5e1\t-6\t\"Quoted\"\textra",
    "NaN\tInfinity\t1e999\tgamma_ray",
    "\t\t\t",
    "2\t.5\t-7\tDelta\r",
    "3\t1\t-8\tsame",
    "3\t1\t-8\tsame\t ",
    "", "",
]


def coord_frame(spark, lines=LINES, name="a.tsv"):
    return spark.createDataFrame([(name, i, t) for i, t in enumerate(lines)], COORD_LINE_SCHEMA)


def test_load_points_trims_whole_text_and_reads_leading_numbers(spark):
    got = {r.idx: (r.u1, r.u2, r.u3, r.title) for r in load_points(coord_frame(spark).repartition(3)).collect()}
    assert sorted(got) == list(range(9))
    assert got[0] == (1.5, 2.0, 3.0, "Alpha")
    assert got[1] == (None, 1.0, 2.0, "Beta 100%")
    assert got[2] == (1.0, 2.0, None, None)
    assert got[3] == (4.0, 50.0, -6.0, '"Quoted"')
    assert got[4] == (None, None, None, "gamma_ray")
    assert got[5] == (None, None, None, "")
    assert got[6] == (2.0, 0.5, -7.0, "Delta\r")
    assert got[8] == (3.0, 1.0, -8.0, "same")  # the last line loses its trailing blanks


def test_rejected_lines(spark):
    got = sorted((r.idx, r.problem) for r in rejected_lines(coord_frame(spark)).collect())
    assert got == [(0, "bad_number"), (1, "bad_number"), (2, "short_line"), (3, "extra_fields"),
                   (4, "bad_number"), (5, "bad_number"), (5, "empty_title")]


def test_several_files_are_numbered_separately(spark):
    two = coord_frame(spark, ["h", "1\t2\t3\tx"], "b.tsv").unionByName(coord_frame(spark))
    got = sorted((r.file_name, r.idx) for r in load_points(two).collect())
    assert got[0] == ("a.tsv", 0) and ("b.tsv", 0) in got and len(got) == 10


def test_bounds_and_scaling(spark):
    pts = load_points(coord_frame(spark))
    b = ops.point_bounds(pts).first()
    assert (b.min_u1, b.max_u1, b.min_u3, b.max_u3, b.n) == (1.0, 4.0, -8.0, 3.0, 9)
    scaled = {r.idx: r for r in ops.scale_points(pts).collect()}
    assert scaled[2].x == -10.0 and scaled[3].x == 10.0
    assert scaled[1].x is None
    for r in scaled.values():
        for v in (r.x, r.y, r.z):
            assert v is None or -10.0 <= v <= 10.0


def test_constant_axis_scales_to_null(spark):
    pts = load_points(coord_frame(spark, ["h", "1\t5\t2\ta", "2\t5\t3\tb"]))
    assert all(r.y is None for r in ops.scale_points(pts).collect())


def test_match_is_literal_and_case_free(spark):
    pts = load_points(coord_frame(spark))
    assert ops.match_titles(pts, "A").count() == 0
    assert sorted(r.idx for r in ops.match_titles(pts, "AL").collect()) == [0]
    assert sorted(r.idx for r in ops.match_titles(pts, "0%").collect()) == [1]
    assert sorted(r.idx for r in ops.match_titles(pts, "a_r").collect()) == [4]
    assert ops.match_titles(pts, "a.").count() == 0


def test_search_keeps_first_fifty_in_file_order(spark):
    lines = ["h"] + [f"{i}\t{i}\t{i}\tban{i}" for i in range(120)]
    pts = load_points(coord_frame(spark, lines).repartition(5))
    got = ops.search_titles(pts.select("file_name", "idx", "title"), "BAN").collect()
    assert [(r.pos, r.idx) for r in sorted(got, key=lambda r: r.pos)] == [(i + 1, i) for i in range(50)]


def test_locate_and_points_per_title(spark):
    pts = load_points(coord_frame(spark))
    located = ops.locate_points(ops.scale_points(pts), [0, 7, 1000, 10**12]).collect()
    assert sorted(r.idx for r in located) == [0, 7]
    per = {r.title: (r.points, r.first_file, r.first_idx) for r in ops.points_per_title(pts).collect()}
    assert per["same"] == (2, "a.tsv", 7)
    assert None not in per and "" in per
