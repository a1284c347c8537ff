"""Prefix rules: expansion, first-declared-wins attribution and audits."""

from __future__ import annotations

from editscope.operators import rules
from editscope.operators.edits import edits_by_prefix

RULES = [
    (0, "North_Main", "10.0."), (1, "North_Main", "10.1."), (2, "North_Guest", "10.2."),
    (4, "South_Main", "10.4."), (6, "South_Main", "10.4."), (7, "South_Med_Center", "10.6."),
    (8, "East_Lab", "10.7.1."), (9, "West_Main", "10.7."), (10, "West_Annex", "10.0.1."),
    (11, "East_Main", "2001:db8:a:"), (12, "OKH", "172.19.4"),
]
USERS = [
    (1, "10.10.0.1"), (2, "10.0.1.5"), (3, "10.7.1.9"), (4, "2001:DB8:A:0:0:0:0:1"), (5, None),
    (6, "10.4.1.1"), (7, "10.8.0.1"), (8, "172.19.44.1"), (9, "10.1.2.3"), (10, "10.7.2.2"),
]


def rule_frame(spark):
    return spark.createDataFrame(RULES, "priority int, category string, prefix string")


def user_frame(spark):
    return spark.createDataFrame(USERS, "revid bigint, user string")


def test_expand_rules_orders_specs_then_octets(spark):
    specs = spark.createDataFrame(
        [(2, "B_x", "10.9.", 5, 5), (0, "A_y", "10.1.", None, None), (1, "A_z", "172.17.", 30, 31),
         (3, "C", "10.", 9, 7)],
        "spec_no int, category string, stem string, lo int, hi int")
    got = [(r.priority, r.category, r.prefix, r.spec_no) for r in rules.expand_rules(specs).orderBy("priority").collect()]
    assert got == [(0, "A_y", "10.1.", 0), (1, "A_z", "172.17.30.", 1), (2, "A_z", "172.17.31.", 1),
                   (3, "B_x", "10.9.5.", 2)]


def test_first_declared_rule_wins_case_ignored(spark):
    got = {r.revid: (r.priority, r.category, r.school)
           for r in rules.attribute_edits(user_frame(spark), rule_frame(spark)).collect()}
    assert got == {
        2: (0, "North_Main", "North"),     # 10.0. beats the narrower, later 10.0.1.
        3: (8, "East_Lab", "East"),        # the narrow rule is declared first here
        4: (11, "East_Main", "East"),      # upper-case address, lower-case prefix
        6: (4, "South_Main", "South"),     # duplicate prefix: lower priority wins
        8: (12, "OKH", "OKH"),             # no underscore, no closing dot
        9: (1, "North_Main", "North"),
        10: (9, "West_Main", "West"),
    }


def test_brute_force_agrees(spark):
    expected = {}
    for revid, user in USERS:
        if user is None:
            continue
        hits = [r for r in RULES if user.lower().startswith(r[2].lower())]
        if hits:
            expected[revid] = min(hits)[0]
    got = {r.revid: r.priority for r in rules.attribute_edits(user_frame(spark), rule_frame(spark)).collect()}
    assert got == expected


def test_unmatched_and_mismatches(spark):
    unmatched = {r.user: r.edits for r in rules.unmatched_addresses(user_frame(spark), rule_frame(spark)).collect()}
    assert unmatched == {"10.10.0.1": 1, "10.8.0.1": 1}
    stored = spark.createDataFrame([(2, "10.0.1.5", "West_Annex"), (5, None, "X"), (7, "10.8.0.1", None),
                                    (9, "10.1.2.3", "North_Main"), (1, "10.10.0.1", "")],
                                   "revid bigint, user string, category string")
    got = {r.revid: (r.stored_category, r.derived_category)
           for r in rules.attribution_mismatches(stored, rule_frame(spark)).collect()}
    assert got == {2: ("West_Annex", "North_Main"), 5: ("X", None), 1: ("", None)}


def test_rule_coverage_counts_matches_and_wins(spark):
    got = {r.priority: (r.matched, r.won) for r in rules.rule_coverage(user_frame(spark), rule_frame(spark)).collect()}
    assert got[0] == (1, 1) and got[10] == (1, 0)
    assert got[4] == (1, 1) and got[6] == (1, 0)
    assert got[8] == (1, 1) and got[9] == (2, 1)
    assert got[2] == (0, 0)
    assert sum(w for _, w in got.values()) == 7


def test_shadowed_rules(spark):
    got = {r.priority: (r.shadowed_by, r.shadowing_category) for r in rules.shadowed_rules(rule_frame(spark)).collect()}
    assert got == {6: (4, "South_Main"), 10: (0, "North_Main")}


def test_edits_by_prefix_is_textual(spark):
    got = sorted(r.revid for r in edits_by_prefix(user_frame(spark), "10.1.").collect())
    assert got == [9]
    assert sorted(r.revid for r in edits_by_prefix(user_frame(spark), "2001:db8:A:").collect()) == [4]


def test_category_schools(spark):
    edits = spark.createDataFrame([("NFU_Main",), ("",), (None,), ("Zed",)], "category string")
    specs = spark.createDataFrame([(0, "NFU_Main", "10.", None, None), (1, "HLS_Med_Center", "11.", None, None)],
                                  "spec_no int, category string, stem string, lo int, hi int")
    got = {r.category: (r.school, r.in_rules) for r in rules.category_schools(edits, specs).collect()}
    assert got == {"NFU_Main": ("NFU", True), "": ("", False), "Zed": ("Zed", False),
                   "HLS_Med_Center": ("HLS", True)}
