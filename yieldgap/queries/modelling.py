"""Queries for forecast models and for clustering sectors and indices."""

from pyspark.sql import DataFrame, SparkSession

from yieldgap.models import dendrogram, families, forecast_bias, peers
from yieldgap.sources.dataset import read_table, read_tables
from yieldgap.sources.scratch import new_scratch_location


def forecast_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct forecasts made from 2023 onward using a model trained on forecast errors through 2022."""
    estimates_df, actuals_df = read_tables(spark, data_dir, "estimates", "actuals")
    return forecast_bias.correct_forecasts(
        estimates_df, actuals_df, new_scratch_location(spark, "correction-model")
    ).rows


def earnings_miss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that earnings miss the same-quarter forecast, for each quarter from 2023 onward."""
    estimates_df, actuals_df = read_tables(spark, data_dir, "estimates", "actuals")
    return forecast_bias.predict_misses(
        estimates_df, actuals_df, new_scratch_location(spark, "miss-model")
    ).rows


def sector_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge steps from hierarchically clustering each index's sectors by P/E correlation."""
    return dendrogram.build_sector_dendrogram(read_table(spark, data_dir, "sectors"))


def index_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each index's five nearest neighbors by sector mix."""
    return peers.find_nearest_peers(read_table(spark, data_dir, "sectors"))


def sector_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign indices to eight clusters by sector mix, and save each cluster's centroid and size."""
    clusters = families.cluster_sector_mixes(read_table(spark, data_dir, "sectors"))
    clusters.means.write.parquet(new_scratch_location(spark, "family-means"))
    return clusters.members
