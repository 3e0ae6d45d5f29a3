"""Every query with reference SQL returns the same columns and rows as that SQL does in DuckDB."""

import pytest

from tests.support.comparing import assert_same_rows, run_sql
from tests.support.running import submit_selected_queries
from yieldgap import queries

SQL = queries.load_duckdb_sql()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from submit_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(SQL[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
