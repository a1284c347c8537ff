"""Every job that has reference SQL returns exactly the rows the SQL states.

The SQL runs in DuckDB over the same Parquet tables; rows are compared as
multisets with column names, so order and duplicates both matter.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, spark_rows
from conftest import data_root
from editscope.plans import jobs
from editscope.plans.reference_sql import reference_sql

SQL = reference_sql()
# Jobs whose reference SQL describes a streamed run; those runs are staged
# outside the library and checked with their staging code.
STREAMED = {"stream_top_articles", "stream_yearly_timeline", "stream_ingest_totals", "resume_ingest_after_stop"}
NAMES = sorted(n for n in SQL if n not in STREAMED)


def _folders():
    root = data_root()
    return [str(root / "sf0.001")] + ([str(root / "odd")] if (root / "odd").exists() else [])


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    expected_cols, expected = duck_rows(SQL[name], folder)
    actual_cols, actual = spark_rows(getattr(jobs, name)(spark, folder))
    assert actual_cols == expected_cols
    assert actual == expected, diff(expected, actual)


def test_every_reference_sql_names_a_job():
    for name in SQL:
        assert name in STREAMED or callable(getattr(jobs, name, None)), name
