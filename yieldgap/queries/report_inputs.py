"""Assumptions and intermediate results used by the report pages, for tracing a chart value to its inputs."""

from pyspark.sql import DataFrame, SparkSession

from yieldgap.operators import forecasts, index_pages, sector_pages
from yieldgap.schemas import QUARTER_KEY, VINTAGE_KEY
from yieldgap.sources.dataset import read_table, read_tables


def current_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's latest forecast vintage, used for the projections on page 1."""
    return forecasts.current_vintage(read_table(spark, data_dir, "estimates"))


def price_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 1's constant and growing price scenarios for each target quarter of the current vintage."""
    scenarios_df = index_pages.price_scenarios(
        *read_tables(spark, data_dir, "actuals", "estimates")
    )
    return scenarios_df.filter("position IS NOT NULL").select(
        *QUARTER_KEY, "basis", "position", "base_price", "growing_price"
    )


def first_n_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts that page 3 would sum, up to four per vintage."""
    targets_df = forecasts.get_forward_targets(read_table(spark, data_dir, "estimates"))
    return targets_df.select(*VINTAGE_KEY, "position", "yr_qtr", "op_eps", "rep_eps")


def sector_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by total positive earnings across all years, which sets the stacking order on page 6."""
    ranked_df = sector_pages.rank_sectors(read_table(spark, data_dir, "sectors"))
    return (
        ranked_df.filter("NOT is_index")
        .select("index_id", "sector", "sector_rank", "total")
        .distinct()
    )
