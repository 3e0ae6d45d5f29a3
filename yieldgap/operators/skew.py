"""Top-row selection, joins and ordered windows for data with skewed keys.

A single index may account for a third of all files, quotes and releases. Data keyed by calendar period (an index's
quarters, days or years) stays small and can use a plain window. Everything else goes through these helpers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from yieldgap.sources.scratch import materialize


def top_row_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, comparing the SQL expressions in order.

    Partial aggregation reduces each task's data to one row per key before the shuffle.
    """
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    top_row = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS best"
    )
    return df.groupBy(*keys).agg(top_row).select(*keys, "best.*")


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join in a way that lets Spark split a hot key across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from the join's own shuffle. A
    lookup table just aggregated by the join key would skip that shuffle, so it is rebalanced to drop its partitioning.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


class ChunkedWindow:
    """Window specifications that scale to ordered groups of any size.

    Groups are range-partitioned into chunks of roughly equal size. A window function then runs inside each
    chunk (``within``) and gets what it needs from the rest of its group through one summary row per chunk,
    aggregated over the ``earlier`` chunks, the ``later`` chunks or the whole ``group``.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[Column | str]):
        self.keys, self.order = list(keys), list(order_by)
        self.group: WindowSpec = Window.partitionBy(*keys)
        self.within: WindowSpec = Window.partitionBy(*keys, "chunk").orderBy(*order_by)
        self.earlier: WindowSpec = self.group.orderBy("chunk").rowsBetween(
            Window.unboundedPreceding, -1
        )
        self.later: WindowSpec = self.group.orderBy(desc("chunk")).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row a ``chunk`` ID. Range bounds are sampled, so materialize the result to keep them stable."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn("chunk", spark_partition_id()))

    def carry(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Join cross-chunk aggregates, such as ``sum(count("*")).over(window.earlier)``, onto each row."""
        chunk_key = [*self.keys, "chunk"]
        chunk_summaries = df.groupBy(*chunk_key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return df.join(chunk_summaries, chunk_key)
