"""K-means clustering of indices by sector mix."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, size, when

from yieldgap.models.mixes import MIX_DECIMALS, sector_mixes, with_feature_vectors
from yieldgap.sources.scratch import materialize

# K-means can converge to a poor local optimum, so retry with new seeds until a fit explains this share of the variance.
GOOD_FIT_THRESHOLD = 0.5
NUM_INITS = 5


@dataclass(frozen=True)
class MixClusters:
    """Cluster assignments and centroids.

    ``members`` holds each index's ``cluster_id`` and ``distance`` to its centroid. ``means`` holds each cluster's
    ``size`` and ``mean_share`` per sector. A cluster's ID is the smallest ``index_id`` among its members.
    """

    members: DataFrame
    means: DataFrame


def cluster_sector_mixes(sectors: DataFrame, num_clusters: int = 8) -> MixClusters:
    """Group all indices into ``num_clusters`` clusters, or one per distinct mix if there are fewer mixes."""
    assignments = _k_means(
        with_feature_vectors(materialize(sector_mixes(sectors))), num_clusters
    )
    centroids = materialize(_compute_centroids(assignments))
    used_labels = {
        row.family for row in centroids.select("family").distinct().collect()
    }
    # K-means may leave clusters empty. Reseed each one with the mix farthest from its centroid.
    for label in sorted(set(range(num_clusters)) - used_labels):
        farthest = (
            _with_centroid_distance(assignments, centroids)
            .orderBy(desc("distance"), "index_id")
            .first()
        )
        if farthest is None or farthest.distance < 10**-MIX_DECIMALS:
            break
        assignments = _reassign_mix(assignments, farthest.mix, label)
        centroids = materialize(_compute_centroids(assignments))
    members = _with_centroid_distance(assignments, centroids).select(
        "index_id", "cluster_id", "distance"
    )
    return MixClusters(
        members, centroids.select("cluster_id", "size", "sector", "mean_share")
    )


def _k_means(points: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means and return each index with its ``mix`` and cluster label (``family``)."""
    by_sector = points.selectExpr("explode(mix) AS (sector, share)").groupBy("sector")
    sums = by_sector.agg(
        F.sum("share").alias("total"), expr("sum(share * share) AS squares")
    )
    total_ss = sums.selectExpr(
        f"round(sum(squares - total * total / {points.count()}), {MIX_DECIMALS})"
    ).first()[0]
    if not total_ss or num_clusters < 2:
        return points.selectExpr("index_id", "mix", "0 AS family")
    # The block solver, which Spark may select automatically, fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters, solver="row", maxIter=100, tol=1e-5, predictionCol="family"
    )
    models = []
    for seed in range(NUM_INITS):
        models.append(k_means.setSeed(seed).fit(points))
        if models[-1].summary.trainingCost <= (1 - GOOD_FIT_THRESHOLD) * total_ss:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select("index_id", "mix", "family")


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return one centroid row per cluster and sector, with the cluster's ID, size, sector count and squared norm."""
    sizes = assignments.groupBy("family").agg(
        F.min("index_id").alias("cluster_id"), count("*").alias("size")
    )
    sums = (
        _explode_mixes(assignments)
        .groupBy("family", "sector")
        .agg(F.sum("share").alias("total"))
    )
    norms = sums.groupBy("family").agg(
        count("*").alias("sectors"), expr("sum(total * total) AS squares")
    )
    # Both tables are safe to broadcast: they have one row per cluster.
    joined = sums.join(broadcast(sizes), "family").join(broadcast(norms), "family")
    return joined.withColumns(
        {"mean_share": expr("total / size"), "squares": expr("squares / size / size")}
    )


def _with_centroid_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each index's Euclidean distance to its centroid, including sectors missing from its mix."""
    missing_sectors_term = "if(count(*) < max(sectors), greatest(max(squares) - sum(mean_share * mean_share), 0), 0)"
    return (
        _explode_mixes(assignments)
        .join(centroids, ["family", "sector"])
        .groupBy("index_id", "cluster_id")
        .agg(
            expr(
                f"sqrt(sum(pow(share - mean_share, 2)) + {missing_sectors_term}) AS distance"
            ),
            expr("map_from_entries(collect_list(struct(sector, share))) AS mix"),
        )
    )


def _reassign_mix(
    assignments: DataFrame, mix: dict[str, float], label: int
) -> DataFrame:
    """Reassign all indices matching ``mix`` to the cluster with the given label."""
    matches_mix = size("mix") == len(mix)
    for sector, share in mix.items():
        matches_mix &= F.abs(col("mix")[sector] - share) < 10 ** -(MIX_DECIMALS + 2)
    return assignments.withColumn(
        "family", when(matches_mix, label).otherwise(col("family"))
    )


def _explode_mixes(assignments: DataFrame) -> DataFrame:
    return assignments.selectExpr(
        "index_id", "family", "explode(mix) AS (sector, share)"
    )
