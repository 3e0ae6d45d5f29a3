"""Queries that merge the feeds into the store."""

from pyspark.sql import DataFrame, SparkSession

from yieldgap.operators import merge, rates, releases
from yieldgap.plans import feeds
from yieldgap.schemas import LONG
from yieldgap.sources.dataset import Sandbox, read_table
from yieldgap.sources.store import ACTUALS, ESTIMATES, SECTORS_WITH_LINEAGE


def last_rate_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's quarter-end real rates from the daily quotes."""
    return rates.get_quarter_end_quotes(read_table(spark, data_dir, "rates")).drop(
        "quote_id"
    )


def merge_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest releases into actuals. Finalized quarters take precedence; open ones are replaced or dropped."""
    sandbox = Sandbox(spark, data_dir).stocked_with("actuals")
    merged_version = feeds.load_quarters(
        sandbox.store, sandbox.read("history_releases"), sandbox.read("rates")
    )
    return merged_version.read(ACTUALS.plus(release_id=LONG))


def merge_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest releases into sectors. Finalized years take precedence; open ones are replaced or retained."""
    sandbox = Sandbox(spark, data_dir).stocked_with("sectors", "actuals")
    return feeds.load_sector_years(
        sandbox.store, sandbox.read("history_releases")
    ).read(SECTORS_WITH_LINEAGE)


def merge_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each quarter's latest release into estimates, overwriting its entire vintage."""
    sandbox = Sandbox(spark, data_dir).stocked_with("estimates")
    return feeds.load_vintages(sandbox.store, sandbox.read("forecast_releases")).read(
        ESTIMATES.plus(release_id=LONG)
    )


def vintage_holder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vintage's effective release at any point in time, so that past reports can be reproduced."""
    return releases.build_vintage_history(
        read_table(spark, data_dir, "forecast_releases")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest releases into actuals, publish the result and diff it against the backup version."""
    sandbox = Sandbox(spark, data_dir).stocked_with("actuals")
    current_version = feeds.load_quarters(
        sandbox.store, sandbox.read("history_releases")
    )
    return merge.diff_quarters(
        sandbox.store.backup().read(ACTUALS), current_version.read(ACTUALS)
    )
