"""Tests that corpus queries with a SQL equivalent return the same results as DuckDB."""

import pytest

from obralens.llm import queries, sql
from tests.support import connect_duckdb, sort_rows, collect_sorted_tuples


@pytest.mark.parametrize("name", sorted(sql.load_statements()))
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir)
    expected = connect_duckdb(sample_dir).sql(sql.load_statements()[name])
    assert result.columns == expected.columns
    assert collect_sorted_tuples(result) == sort_rows(expected.fetchall())
