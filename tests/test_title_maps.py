"""Maps computed from edits: placed titles, the layer by school, and affinities."""

from __future__ import annotations

import numpy as np
import pytest

from editscope.operators.points import map_layer, place_titles
from editscope.operators.reports import title_affinity
from editscope.plans import jobs
from editscope.session import new_job_dir
from editscope.sources.points import load_points, write_points

EDITS = "school string, title string"


def test_titles_with_the_same_editors_lie_near_each_other(spark, sf_small):
    placed = {r.title: (r.u1, r.u2, r.u3) for r in jobs.place_titles(spark, sf_small).collect()}
    counts = {}
    for r in jobs.title_affinity(spark, sf_small).where("title is not null").collect():
        counts.setdefault(r.title, {})[r.school] = r.edits
    titles, schools = sorted(counts), sorted({s for c in counts.values() for s in c})
    assert sorted(placed) == titles
    shares = np.array([[counts[t].get(s, 0) for s in schools] for t in titles], float)
    shares /= shares.sum(axis=1, keepdims=True)
    upper = np.triu_indices(len(titles), 1)
    far = lambda a: np.linalg.norm(a[:, None] - a[None], axis=2)[upper]
    assert np.corrcoef(far(shares), far(np.array([placed[t] for t in titles])))[0, 1] > 0.75


@pytest.mark.parametrize("schools", [1, 2])
def test_no_axis_is_constant_with_few_schools(spark, schools):
    rows = [(f"S{k % schools}", f"title {k}") for k in range(20)] + [(None, "x"), ("", "y"), ("S0", None)]
    placed = np.array([r[1:] for r in place_titles(spark.createDataFrame(rows, EDITS)).collect()])
    assert placed.shape == (20, 3) and np.isfinite(placed).all() and (placed.std(axis=0) > 0).all()


def test_written_points_load_again(spark):
    titles = ['a "b" c', "'", " padded ", "é,;", "back\\slash", "last"]
    points = spark.createDataFrame([(k / 7, -k * 1e-9, 1.0, t) for k, t in enumerate(titles)], "u1 double, u2 double, u3 double, title string").coalesce(1)
    path = new_job_dir(spark, "points")
    write_points(points, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines[0] == "u1\tu2\tu3\ttitle"
    back = load_points(spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_no long, text string"))
    assert sorted((r.u1, r.u2, r.u3, r.title) for r in back.collect()) == sorted(map(tuple, points.collect()))


def test_the_layer_takes_the_school_with_most_edits(spark):
    edits = spark.createDataFrame([("B", "t"), ("A", "t"), ("C", "T"), (None, "t"), ("", "t"), ("A", None), ("B", "u"), ("B", "u"), ("A", "u")], EDITS)
    scaled = spark.createDataFrame([("f", k, t, 0.0, 0.0, None) for k, t in enumerate(["t", "t\r", "t\r\r", "u", None, "none"])],
                                   "file_name string, idx long, title string, x double, y double, z double")
    rows = [tuple(r)[2:3] + tuple(r)[6:] for r in map_layer(scaled, edits).orderBy("idx").collect()]
    assert rows == [("t", 2, 2, "A", 1), ("t\r", 2, 2, "A", 1), ("t\r\r", 0, 0, None, 0), ("u", 3, 2, "B", 2), (None, 0, 0, None, 0), ("none", 0, 0, None, 0)]


def test_doubling_all_edits_leaves_affinity_alone(spark):
    edits = spark.createDataFrame([("A", "t"), ("A", "t"), ("A", None), ("B", "t"), ("B", "u"), ("B", None), (None, "t"), ("", "u")], EDITS)
    found = {(r.school, r.title): round(r.affinity, 9) for r in title_affinity(edits).collect()}
    assert found[("A", "t")] == round(2 / (3 * 3 / 6), 9) and len(found) == 5
    assert {(r.school, r.title): round(r.affinity, 9) for r in title_affinity(edits.unionAll(edits)).collect()} == found
    assert {r.affinity for r in title_affinity(edits.where("school = 'A'")).collect()} == {1.0}
