"""Column expressions on hand-made texts."""

from __future__ import annotations

import datetime as dt

from editscope.functions import is_json
from editscope.functions.columns import allow_repeated_keys, parse_utc
from editscope.operators.rules import attribute_edits, shadowed_rules


def test_only_real_utc_instants_are_times(spark):
    texts = {"2020-02-29T10:11:12Z": dt.datetime(2020, 2, 29, 10, 11, 12), "2020-01-01T10:10:60Z": None, "2020-01-01T10:10:10Z\n": None,
             "2013-02-30T10:00:00Z": None, "2020-01-01T24:00:00Z": None, "": None, "0000-00-00T00:00:00Z": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in df.select("t", parse_utc("t").alias("v")).collect()} == texts


def test_json_is_exactly_one_value(spark):
    texts = {'{"a":1}': True, '{"a":1,"a":2}': True, "[]": True, " 3 ": True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, '{"a":[1,2': False, "1],[2": False, "": False, "'a'": False}
    df = allow_repeated_keys(spark.createDataFrame([(t,) for t in texts], "t string"))
    assert {r.t: r.v for r in df.select("t", is_json("t").alias("v")).collect()} == texts


def test_an_empty_prefix_matches_every_address(spark):
    rules = spark.createDataFrame([(0, "A_x", "10.1."), (1, "B_x", ""), (2, "C_x", "10.2.")], "priority int, category string, prefix string")
    edits = spark.createDataFrame([(1, "10.1.0.1"), (2, "10.2.0.1"), (3, None)], "revid long, user string")
    assert sorted((r.revid, r.category) for r in attribute_edits(edits, rules).collect()) == [(1, "A_x"), (2, "B_x")]
    assert [(r.priority, r.shadowed_by) for r in shadowed_rules(rules).collect()] == [(2, 1)]
