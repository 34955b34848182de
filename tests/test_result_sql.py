"""Each job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from rxledger.operators import result_sql, result_sql_names
from rxledger.plans.catalog import JOBS

from tests import oracle

NAMES = result_sql_names()


def _check(spark, tables_dir, name):
    columns, rows = oracle.spark_rows(JOBS[name](spark, tables_dir))
    expected_columns, expected = oracle.duckdb_rows(tables_dir, result_sql(name))
    assert columns == expected_columns
    assert oracle.mismatches(expected, rows) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
