"""Run a test module's queries concurrently, since queries on small data spend most of their time waiting."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from yieldgap import queries


def submit_selected_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    query_registry: dict | None = None,
) -> Iterator[dict[str, Future]]:
    """Yield a dict with a future for each query ``name`` in the module's selected tests. For use in a fixture."""
    query_registry = query_registry or queries.discover_queries()
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]

    def run_query(name: str) -> pa.Table:
        return query_registry[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
    }
    pool.shutdown(cancel_futures=True)
