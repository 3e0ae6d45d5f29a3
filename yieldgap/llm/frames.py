"""Column expressions and DataFrame transformations shared by the text operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)

BROADCAST_BYTES = 32 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Cast :func:`text_or_empty` to binary, keeping the column name."""
    return text_or_empty(column).cast("binary").alias(column)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct_column: Column) -> Column:
    """Expand an expensive struct into columns, so that a downstream filter on a field does not recompute it."""
    return inline(array(struct_column))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is at most :data:`BROADCAST_BYTES`.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution splits hot keys.
    """
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def with_unique_doc_id(documents: DataFrame) -> DataFrame:
    """Select ``text`` and a composite ``doc_id`` that disambiguates null or duplicate ids. Null ids sort last."""
    return documents.select(_composite_doc_id(documents).alias("doc_id"), "text")


def filter_by_doc_ids(documents: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against materialized ids from :func:`with_unique_doc_id`."""
    join_keys = broadcast_if_small(doc_ids.select("doc_id"), 48)
    return documents.join(
        join_keys, _composite_doc_id(documents) == join_keys["doc_id"], how
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition, so executors don't need it installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _composite_doc_id(documents: DataFrame) -> Column:
    doc_id = documents["doc_id"]
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(documents["text"]).alias("text"),
    )
