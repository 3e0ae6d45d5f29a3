"""Queries for the seven report pages and the jobs that publish them."""

from pyspark.sql import DataFrame, SparkSession

from yieldgap.operators import index_pages, sector_pages
from yieldgap.plans.reports import publish_index_reports, publish_sector_reports
from yieldgap.sources.dataset import Sandbox, read_table, read_tables

CHART_YEARS = range(2018, 2027)


def index_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pages 0 to 3 for every index and list the quarters that each page covers."""
    sandbox = Sandbox(spark, data_dir).stocked_with("manifests", "actuals", "estimates")
    return publish_index_reports(spark, sandbox.store.root, sandbox.output.root)


def sector_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pages 4 to 6 for every index and return each report's header metadata."""
    sandbox = Sandbox(spark, data_dir).stocked_with("sectors")
    return publish_sector_reports(spark, sandbox.store.root, sandbox.output.root)


def report_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 0: each quarter's calendar-year earnings forecasts versus actual earnings."""
    return index_pages.forecast_vs_actual(
        *read_tables(spark, data_dir, "actuals", "estimates")
    )


def pivot_forecast_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot page 0 to one column per target year for charting."""
    return index_pages.pivot_by_target_year(
        report_forecast_vs_actual(spark, data_dir), CHART_YEARS
    )


def report_pe_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 1: trailing P/E, projected at a constant price and at 5% annual price growth."""
    return index_pages.pe_scenarios(
        *read_tables(spark, data_dir, "actuals", "estimates")
    )


def report_margin_quality_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 2: operating margin, earnings quality and trailing equity premium."""
    return index_pages.margin_quality_premium(
        *read_tables(spark, data_dir, "actuals", "estimates")
    )


def report_forward_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 3: the spread of the forward earnings yield over the real rate in each quarter."""
    return index_pages.forward_premium(
        *read_tables(spark, data_dir, "actuals", "estimates")
    )


def report_sector_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 4: annual operating P/E for each sector and for the index."""
    return sector_pages.sector_pe(read_table(spark, data_dir, "sectors"))


def report_sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 5: correlations between sector P/Es, the index P/E and the real rate."""
    return sector_pages.sector_correlation(read_table(spark, data_dir, "sectors"))


def report_sector_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 6: each sector's share of annual positive earnings, stacked with the largest sector at the bottom."""
    return sector_pages.sector_shares(read_table(spark, data_dir, "sectors"))
