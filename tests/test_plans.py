"""Plan checks: no Python UDFs, no nested-loop attribution, top-k as a window group limit."""

from __future__ import annotations

import contextlib
import io

import pytest

from editscope.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


CHEAP = ["attribute_edits", "top_articles", "yearly_timeline", "rule_coverage", "triage_pages",
         "normalize_contribs", "load_coordinates", "scaled_points", "search_titles", "article_stats",
         "school_shares", "validate_edits", "collection_state", "first_per_revision", "edits_as_of",
         "new_titles_per_year", "rule_yield_per_run", "shared_titles",
         "hourly_activity", "first_and_last_edit_per_title",
         "returning_editors_per_year", "category_yearly_activity"]


@pytest.mark.parametrize("name", CHEAP)
def test_no_python_udf(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_attribution_uses_broadcast_hash_joins(spark, sf_small):
    text = plan_text(jobs.attribute_edits(spark, sf_small))
    assert "BroadcastHashJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_top_articles_uses_window_group_limit(spark, sf_small):
    assert "WindowGroupLimit" in plan_text(jobs.top_articles(spark, sf_small))


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    text = plan_text(jobs.edits_as_of(spark, sf_small))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "EqualTo(school,NFU)" in pushed and "LessThanOrEqual(timestamp,2010-01-01T00:00:00Z)" in pushed
    assert "ReadSchema: struct<revid:bigint,title:string,timestamp:string,size:bigint,school:string>" in text


def test_timeline_has_no_join(spark, sf_small):
    text = plan_text(jobs.yearly_timeline(spark, sf_small))
    assert "Join" not in text


def test_attribution_reads_the_rule_lookup_once_per_query(spark, sf_small):
    # The lookup is checkpointed, so no per-length join re-derives it from the rule table.
    text = plan_text(jobs.attribute_edits(spark, sf_small))
    assert "prefix_rules" not in text
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1


def test_new_titles_per_year_pre_aggregates_without_a_join(spark, sf_small):
    text = plan_text(jobs.new_titles_per_year(spark, sf_small))
    assert "partial_min" in text and "partial_collect_set" in text
    assert "Join" not in text


def test_rule_yield_parses_bodies_only_once(spark, sf_small):
    # Bodies are parsed inside the checkpointed per-rule aggregate; the final plan
    # scans the pages only for their envelope columns.
    text = plan_text(jobs.rule_yield_per_run(spark, sf_small))
    assert "from_json" not in text
    assert "ReadSchema: struct<run_id:bigint,priority:int,category:string,prefix:string>" in text


def test_failing_edits_are_written_whole_and_once(spark, sf_small):
    text = plan_text(jobs.validate_edits(spark, sf_small))
    assert "Join" not in text and "ReadSchema: struct<revid:bigint,problems:array<string>>" in text
