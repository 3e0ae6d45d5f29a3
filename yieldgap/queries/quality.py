"""Data-quality checks on workbooks and on the store. Most return only the offending rows."""

from pyspark.sql import DataFrame, SparkSession

from yieldgap.operators import (
    rate_saves,
    rates,
    releases,
    sheets,
    store_checks,
    workbook_checks,
)
from yieldgap.schemas import FILE_KEY, SAVE_KEY
from yieldgap.sources.dataset import read_earnings_cells, read_table, read_tables
from yieldgap.sources.manifests import parse_manifests
from yieldgap.sources.saves import union_saves, decode_saves


def unsound_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived workbooks that a rebuild would reject, with the first validation error for each."""
    return (
        sheets.summarize_workbooks(read_earnings_cells(spark, data_dir))
        .filter("problem IS NOT NULL")
        .select(*FILE_KEY, "problem")
    )


def missing_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the required anchor labels and column ranges missing from each workbook."""
    return workbook_checks.find_missing_anchors(
        sheets.summarize_workbooks(read_earnings_cells(spark, data_dir))
    )


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unparseable dates that would cause a workbook to be rejected."""
    cells_df = read_table(spark, data_dir, "sheet_cells")
    sheet_rows_df = sheets.build_sheet_rows(read_earnings_cells(spark, data_dir))
    return workbook_checks.find_missing_dates(
        cells_df, sheet_rows_df, rates.rate_rows(cells_df)
    )


def history_shrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indices whose latest workbook contains less history than the store."""
    return workbook_checks.find_truncated_histories(
        read_earnings_cells(spark, data_dir), read_table(spark, data_dir, "actuals")
    )


def sector_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported and operating sector rows whose labels do not match when paired by position."""
    return workbook_checks.find_mismatched_sectors(read_earnings_cells(spark, data_dir))


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks with duplicate content under different file names."""
    return workbook_checks.copies(read_earnings_cells(spark, data_dir))


def workbook_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restatements of published quarterly earnings between consecutive workbooks."""
    return workbook_checks.find_restatements(
        sheets.build_sheet_rows(read_earnings_cells(spark, data_dir))
    )


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the periods covered by each index's stored actuals, forecasts and sector data."""
    return store_checks.compute_coverage(
        *read_tables(spark, data_dir, "actuals", "estimates", "sectors")
    )


def missing_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarters that a manifest records as loaded but that have no stored forecasts."""
    raw_manifests_df, estimates_df = read_tables(
        spark, data_dir, "manifests", "estimates"
    )
    return store_checks.find_missing_vintages(
        parse_manifests(raw_manifests_df), estimates_df
    )


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that the publisher revised or backfilled after their quarter was finalized in the store."""
    actuals_df, history_releases_df = read_tables(
        spark, data_dir, "actuals", "history_releases"
    )
    return store_checks.find_ignored_revisions(
        actuals_df, releases.get_latest_release_quarters(history_releases_df)
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each index's stored earnings history."""
    return store_checks.find_history_gaps(read_table(spark, data_dir, "actuals"))


def trailing_eps_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarters whose 12-month EPS does not match the trailing four-quarter sum."""
    return store_checks.find_trailing_eps_mismatches(
        read_table(spark, data_dir, "actuals")
    )


def rate_on_price_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate as of each stored price date and its difference from the stored rate."""
    return store_checks.reconcile_rates(
        *read_tables(spark, data_dir, "actuals", "rates")
    )


def rate_workbook_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rate workbook snapshot with its effective period and any error that blocked its index."""
    return _build_rate_timeline(spark, data_dir).selectExpr(
        *SAVE_KEY, "replaced_at", "problem", "array_size(map_keys(rates)) AS quarters"
    )


def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarterly rates revised or dropped by a rate workbook snapshot, flagging changes the store ignores."""
    return rate_saves.find_rate_revisions(
        _build_rate_timeline(spark, data_dir), read_table(spark, data_dir, "actuals")
    )


def _build_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_saves.build_snapshot_history(
        decode_saves(
            union_saves(*read_tables(spark, data_dir, "rate_versions", "workbooks"))
        )
    )
