"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from yieldgap.operators.skew import skew_aware_join
from yieldgap.sources.scratch import Materialize


def connected_components(edges: DataFrame, materialize: Materialize) -> DataFrame:
    """Return ``(node, root)`` for all but the smallest node of each component. Edges must satisfy ``low < high``.

    The number of steps is logarithmic in component size. Each step is a min aggregation and a join, so no task
    collects a node's adjacency list. Each result is materialized, so losing an executor costs at most one step.
    """
    edges = materialize(edges.select("low", "high"))
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined.select(coalesce("least", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(col("least").alias("low"), new_high.alias("high")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, low, false, high, true) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0
