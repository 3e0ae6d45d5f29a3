"""Helpers for comparing tables, ignoring row order and small floating-point differences."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return pa.table(connection.sql(sql))


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that rows match, including duplicates. If both inputs are tables, also compare column names and types."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {max(actual_rows, expected_rows, key=len)[min(len(actual_rows), len(expected_rows))]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_rows(rows: pa.Table | Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error does not change the order."""
    if isinstance(rows, pa.Table):
        rows = zip(*rows.to_pydict().values())

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if (
        isinstance(actual, tuple)
        and isinstance(expected, tuple)
        and len(actual) == len(expected)
    ):
        return all(_close(a, b, tolerance) for a, b in zip(actual, expected))
    return actual == expected
