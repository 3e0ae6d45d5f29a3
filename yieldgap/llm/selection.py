"""Find the k-th smallest key in a DataFrame with distributed quickselect, without a full sort or shuffle of the keys.

Each iteration samples a few keys as pivots and counts exactly how many keys are below, equal to and above each one.
Either a pivot is the answer, or the search continues with only the keys between two adjacent pivots.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from yieldgap.sources.scratch import workspace

NUM_PIVOTS = 31


def kth_smallest(
    df: DataFrame, key: Column, k: int, n_pivots: int = NUM_PIVOTS
) -> Column:
    """Return the ``k``-th smallest key (1-based) as a literal. Keys are scalars or flat structs, in Spark's sort order.

    Duplicate keys are counted separately and null keys are ignored. Only pivots and counts are collected to the driver.
    """
    keys = df.select(key.alias("key")).dropna()
    key_type = keys.schema.toNullable()["key"].dataType
    with workspace(df.sparkSession) as materialize:
        for iteration in count():
            sample = keys.orderBy(xxhash64("key", lit(iteration))).limit(n_pivots)
            pivots = [
                _to_literal(x, key_type)
                for x in sample.agg(sort_array(collect_set("key"))).first()[0]
            ]
            bucketed = keys.withColumn(
                "zone", _bucket_by_pivots(pivots, 0, len(pivots))
            )
            bucket, k = _find_bucket_for_rank(
                k, dict(bucketed.groupBy("zone").count().collect())
            )
            if bucket % 2:
                return pivots[bucket // 2]
            keys = materialize(bucketed.filter(col("zone") == bucket).drop("zone"))


def _bucket_by_pivots(pivots: list[Column], start: int, stop: int) -> Column:
    """Build a binary search expression that assigns each key to a bucket.

    Keys equal to pivot ``n`` get bucket ``2 * n + 1``. Keys between pivots ``n - 1`` and ``n`` get bucket ``2 * n``.
    """
    if start == stop:
        return lit(2 * start)
    middle = (start + stop) // 2
    below = _bucket_by_pivots(pivots, start, middle)
    above = _bucket_by_pivots(pivots, middle + 1, stop)
    key = col("key")
    return (
        when(key < pivots[middle], below)
        .when(key > pivots[middle], above)
        .otherwise(2 * middle + 1)
    )


def _find_bucket_for_rank(k: int, bucket_sizes: dict[int, int]) -> tuple[int, int]:
    """Return the bucket containing the key of rank ``k`` and that key's rank within the bucket."""
    for bucket, size in sorted(bucket_sizes.items()):
        if 1 <= k <= size:
            return bucket, k
        k -= size
    raise ValueError("there is no key at that place")


def _to_literal(value: object, data_type: DataType) -> Column:
    return (struct(*map(lit, value)) if isinstance(value, Row) else lit(value)).cast(
        data_type
    )
