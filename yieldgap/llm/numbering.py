"""Assign consecutive row numbers within ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from yieldgap.sources.scratch import Materialize


def add_group_positions(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    materialize_fn: Materialize,
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group and the group's ``size``. The group key must not be null.

    Rows are sorted once into evenly sized range partitions, so a large group spans many tasks. The window processes
    only one count per group and partition. Sampling the range bounds evaluates ``df`` twice, so it should be cheap.
    """
    sorted_df = df.repartitionByRange(group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols
    )
    sorted_df = materialize_fn(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sorted_df.groupBy(group_col, "range").agg(
        (zeroifnull(F.sum(count("*")).over(preceding_window)) - F.min("serial")).alias(
            "shift"
        ),
        F.sum(count("*")).over(group_window).alias("size"),
    )
    position = (col("serial") + col("shift")).alias("position")
    return sorted_df.join(offsets, [group_col, "range"]).select(
        *df.columns, position, "size"
    )
