"""Tests comparing each query with the reference SQL of the same name in its package's `sql` module, where one exists."""

import pytest

from playmart.cli import QUERIES
from playmart.plans import sql as plan_sql
from playmart.quality import sql as quality_sql
from playmart.reports import sql as report_sql
from playmart.streaming import sql as stream_sql
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (plan_sql, quality_sql, report_sql, stream_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, sample, name):
    assert_matches_sql(QUERIES[name](spark, sample), sample, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward, at_scale, name
):
    assert_matches_sql(QUERIES[name](spark, awkward), awkward, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), empty, REFERENCE_SQL[name])
