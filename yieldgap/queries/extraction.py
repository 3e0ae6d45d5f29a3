"""Queries that decode raw workbooks into cells and extract tables from the dataset's ``sheet_cells``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from yieldgap import layout
from yieldgap.functions.periods import date_to_quarter_label
from yieldgap.operators import blocks, margin_grid, premium, rates, sector_sheet, sheets
from yieldgap.plans.decode import DECODED, UNREADABLE_WORKBOOKS, decode_folders
from yieldgap.schemas import FILE_KEY, QUARTER_KEY
from yieldgap.sources import inbox
from yieldgap.sources.dataset import Sandbox, read_earnings_cells, read_table
from yieldgap.sources.scratch import materialize
from yieldgap.sources.store import Version


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cell values from the earnings and rate workbooks in the inboxes."""
    return inbox.select_decoded_cells(_decode_inboxes(spark, data_dir).read(DECODED))


def unopened_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unreadable workbooks in the inboxes with their failure reasons."""
    return _decode_inboxes(spark, data_dir).read(UNREADABLE_WORKBOOKS)


def sheet_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor label positions and block extents of each workbook."""
    return sheets.summarize_workbooks(read_earnings_cells(spark, data_dir)).select(
        *FILE_KEY,
        *(anchor.row for anchor in layout.ANCHORS),
        *(block.length for block in layout.BLOCKS),
        "annual_first_col",
        "annual_last_col",
    )


def workbook_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's file name date and as-of date, and flag whether they fall in the same quarter."""
    return (
        sheets.summarize_workbooks(read_earnings_cells(spark, data_dir))
        .select(
            *FILE_KEY,
            "file_date",
            date_to_quarter_label("file_date").alias("file_quarter"),
            "as_of",
            "vintage",
        )
        .withColumn("same_quarter", expr("file_quarter = vintage"))
    )


def spot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the two recent spot prices that each workbook lists in addition to its history."""
    spot_prices_df = blocks.extract_spot_prices(
        sheets.build_sheet_rows(read_earnings_cells(spark, data_dir))
    )
    return spot_prices_df.select(*FILE_KEY, "spot_no", "price_date", "yr_qtr", "price")


def history_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quarterly prices and earnings from each workbook."""
    return blocks.extract_block_rows(
        sheets.build_sheet_rows(read_earnings_cells(spark, data_dir)),
        layout.HISTORY_BLOCK,
    )


def fundamentals_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quarterly dividends, revenue, book value, capex and divisor from each workbook."""
    return blocks.extract_block_rows(
        sheets.build_sheet_rows(read_earnings_cells(spark, data_dir)),
        layout.FUNDAMENTALS_BLOCK,
    )


def estimates_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each workbook's forecasts with their vintage (the quarter they were made in)."""
    return blocks.forecast_rows(
        sheets.build_sheet_rows(read_earnings_cells(spark, data_dir))
    )


def margin_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract operating margins from each workbook, one row per quarter."""
    cells_df = read_earnings_cells(spark, data_dir)
    return margin_grid.margins(
        cells_df, sheets.find_anchor_rows(cells_df, layout.MARGINS_ANCHOR)
    )


def sector_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the annual EPS and P/E of the index and its sectors from each workbook."""
    return sector_sheet.sector_years(read_earnings_cells(spark, data_dir))


def rate_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quarter-end real rates from each index's rate workbook."""
    dated_rates_df = rates.rate_rows(read_table(spark, data_dir, "sheet_cells")).filter(
        "rate_date IS NOT NULL"
    )
    return rates.get_quarter_end_rows(dated_rates_df).select(
        *QUARTER_KEY, "observations", "rate_date", "real_int_rate"
    )


def enrich_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each valid workbook's quarterly table from history, spot prices, margins, fundamentals and rates."""
    cells_df = read_earnings_cells(spark, data_dir)
    sheet_rows_df = materialize(sheets.build_sheet_rows(cells_df))
    valid_df = materialize(
        sheets.summarize_workbooks(cells_df, sheet_rows_df)
        .filter("problem IS NULL")
        .select(*FILE_KEY, "margins_row")
    )
    return blocks.build_quarter_table(
        cells_df, sheet_rows_df, valid_df, _read_trusted_rates(spark, data_dir)
    )


def archive_to_forward_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied forward equity premium for each valid workbook independently."""
    cells_df = read_earnings_cells(spark, data_dir)
    sheet_rows_df = materialize(sheets.build_sheet_rows(cells_df))
    return premium.compute_workbook_premiums(
        sheet_rows_df,
        sheets.summarize_workbooks(cells_df, sheet_rows_df),
        _read_trusted_rates(spark, data_dir),
    )


def _read_trusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.get_valid_rates(
        rates.rate_rows(read_table(spark, data_dir, "sheet_cells"))
    )


def _decode_inboxes(spark: SparkSession, data_dir: str) -> Version:
    sandbox = Sandbox(spark, data_dir)
    inbox.write_to_inbox(sandbox.read("workbooks"), sandbox.inbox)
    return decode_folders(sandbox.inbox, sandbox.output)
