"""Every query must succeed on empty tables, as found in a new installation."""

import pytest

from tests.support.odd_dataset import write_dataset
from tests.support.running import submit_selected_queries
from yieldgap import queries


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    yield from submit_selected_queries(
        request, spark, write_dataset(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", queries.discover_queries())
def test_query_returns_no_rows_for_empty_tables(results, name):
    assert results[name].result().num_rows == 0
