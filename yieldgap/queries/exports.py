"""Import and export queries for the packed and wide formats of legacy stores."""

from pyspark.sql import DataFrame, SparkSession

from yieldgap.operators import wide_forms
from yieldgap.plans import exchange
from yieldgap.sources.dataset import Sandbox, read_table
from yieldgap.sources.store import ESTIMATES, SECTORS

# Ordered series names in a dataset's sector panels.
SERIES = (
    "Index",
    "Retail_Trade",
    "Farm_Products",
    "Fuels",
    "Banks",
    "Medicine",
    "Heavy_Industry",
    "Software",
    "Mining",
    "Real_Estate",
    "Media",
    "Power_and_Water",
)
PACKED_VINTAGES = [
    f"{year}-Q{quarter}" for year in range(2018, 2026) for quarter in range(1, 5)
]


def export_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the actuals with legacy column names and 32-bit floats, then read them back."""
    sandbox = Sandbox(spark, data_dir)
    return wide_forms.rename_legacy_columns(
        exchange.export_history(sandbox.read("actuals"), sandbox.output)
    )


def transpose_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the sector table to one row per year and one column per series, basis and measure."""
    panels_df = wide_forms.pivot_sectors(read_table(spark, data_dir, "sectors"), SERIES)
    return panels_df.toDF(*map(str.lower, panels_df.columns))


def unpivot_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sector operating P/Es from the wide panels to long format for plotting."""
    return wide_forms.stack_sector_pe(read_table(spark, data_dir, "sector_panels"))


def import_sector_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the wide sector panels into a new store's sector table."""
    sandbox = Sandbox(spark, data_dir)
    return exchange.import_sectors(
        sandbox.read("sector_panels"), sandbox.store, SERIES
    ).read(SECTORS)


def pack_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forecasts with one struct column per vintage, then read them back."""
    sandbox = Sandbox(spark, data_dir)
    return exchange.export_vintages(
        sandbox.read("estimates"), sandbox.output, PACKED_VINTAGES
    )


def unpack_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the packed forecasts to one row per vintage and target quarter."""
    return wide_forms.unpack_vintages(read_table(spark, data_dir, "packed_estimates"))


def import_packed_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the packed forecasts into a new store's estimates table."""
    sandbox = Sandbox(spark, data_dir)
    return exchange.import_vintages(
        sandbox.read("packed_estimates"), sandbox.store
    ).read(ESTIMATES)
