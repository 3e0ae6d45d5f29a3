"""Helpers for building small test DataFrames."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    schema: StructType,
    columns: str,
    rows: Iterable[tuple],
    **defaults
) -> DataFrame:
    """Build a DataFrame from ``rows`` of values for the space-separated ``columns``.

    Other columns take their values from ``defaults``. If unspecified, ``index_id`` is ``a`` and the rest are null.
    """
    records = (
        {"index_id": "a", **defaults, **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)
