"""Hierarchical clustering for the dendrogram of each index's correlation heatmap."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yieldgap.functions.valuation import COMPARISON_DECIMALS
from yieldgap.operators import sector_pages
from yieldgap.parallel import expand_rows
from yieldgap.schemas import DOUBLE, INT, STRING, make_struct

MERGES_SCHEMA = make_struct(
    index_id=STRING,
    merge_no=INT,
    cluster_a=STRING,
    cluster_b=STRING,
    height=DOUBLE,
    members=INT,
)


def build_sector_dendrogram(sectors: DataFrame) -> DataFrame:
    """Cluster each index's series by average linkage on the rows of its correlation matrix.

    Constant series are excluded, and an index with any undefined correlation gets no dendrogram. Spark builds
    the matrices; only the dozen or so merges per matrix run in NumPy.
    """
    non_constant = sector_pages.build_pe_series(sectors).filter(
        "array_min(map_values(by_year)) < array_max(map_values(by_year))"
    )
    matrices = (
        sector_pages.compute_correlations(non_constant)
        .groupBy("index_id")
        .agg(
            expr("sort_array(collect_set(series_a)) AS names"),
            expr(
                "sort_array(collect_list(struct(series_a, series_b, correlation))).correlation AS matrix"
            ),
            expr("count(correlation) = count(*) AS defined"),
        )
    )
    return expand_rows(
        matrices.filter("defined").drop("defined"), _iter_cluster_merges, MERGES_SCHEMA
    )


def _iter_cluster_merges(
    index_id: str, names: list[str], matrix: list[float]
) -> Iterator[tuple]:
    """Yield merges in order. A cluster keeps its first member's position and name, so argmin breaks ties by name."""
    rows = np.reshape(matrix, (len(names), -1))
    distance = np.array([np.linalg.norm(rows - row, axis=1) for row in rows])
    np.fill_diagonal(distance, np.inf)
    sizes = [1] * len(names)
    for merge_no in range(1, len(names)):
        a, b = divmod(int(distance.round(COMPARISON_DECIMALS).argmin()), len(names))
        yield index_id, merge_no, names[a], names[b], float(distance[a, b]), sizes[
            a
        ] + sizes[b]
        distance[a] = distance[:, a] = (
            sizes[a] * distance[a] + sizes[b] * distance[b]
        ) / (sizes[a] + sizes[b])
        distance[b] = distance[:, b] = np.inf
        sizes[a] += sizes[b]
