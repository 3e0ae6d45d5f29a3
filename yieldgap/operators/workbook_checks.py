"""Data quality checks on workbooks. Each returns the offending rows, so one bad file never fails the whole job.

``cells``, ``sheet_rows`` and ``workbook_summaries`` describe earnings files, as in :mod:`yieldgap.operators.sheets`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, struct

from yieldgap import layout
from yieldgap.functions.parsing import file_date
from yieldgap.functions.valuation import unpivot_by_basis
from yieldgap.operators import blocks
from yieldgap.operators.merge import count_final_quarters
from yieldgap.operators.sector_sheet import extract_sector_labels
from yieldgap.operators.sheets import (
    DATE_COLUMNS,
    HAS_VALUE,
    SECOND_PRICE_ROW,
    SHEET,
    summarize_blocks,
    build_sheet_rows,
)
from yieldgap.operators.skew import ChunkedWindow, top_row_per_key, skew_aware_join
from yieldgap.schemas import BASES, FILE_KEY, QUARTER_KEY

CELL_KEY = [*SHEET, "row_no", "col_no"]
COLUMNS_PER_HASH_CHUNK = 16


def find_missing_anchors(workbook_summaries: DataFrame) -> DataFrame:
    """Find each ``anchor`` missing from a file, with the ``sheet`` where it is expected."""
    required = [(anchor.name, anchor.sheet, anchor.row) for anchor in layout.ANCHORS]
    required.append(("annual_run", layout.SECTOR_SHEET, "annual_first_col"))
    stack_args = ", ".join(
        f"{name!r}, {sheet!r}, {position_col}" for name, sheet, position_col in required
    )
    stacked = workbook_summaries.selectExpr(
        *FILE_KEY, f"stack({len(required)}, {stack_args}) AS (anchor, sheet, found)"
    )
    return stacked.filter("found IS NULL").drop("found")


def find_missing_dates(
    all_cells: DataFrame, sheet_rows: DataFrame, rate_rows: DataFrame
) -> DataFrame:
    """Find each ``place`` in an earnings or rate workbook that lacks a required date, with the value found instead."""
    # The second price row may be entirely blank, so it is checked from its anchor's row.
    second_price_date = f"max(if(row_no = {SECOND_PRICE_ROW}, a_date, NULL)) OVER (PARTITION BY {', '.join(SHEET)})"
    checks = [
        f"'as_of', row_no, {DATE_COLUMNS[1]}, row_no = as_of_row AND d_date IS NULL",
        f"'second_price', {SECOND_PRICE_ROW}, 1, row_no = actuals_row AND second_price_date IS NULL",
        *(
            f"'{block.name}', row_no, 1, {block.member} AND a_date IS NULL"
            for block in layout.BLOCKS
        ),
    ]
    missing_in_earnings = (
        sheet_rows.withColumn("second_price_date", expr(second_price_date))
        .selectExpr(
            *SHEET,
            f"stack({len(checks)}, {', '.join(checks)}) AS (place, row_no, col_no, undated)",
        )
        .filter("undated")
        .drop("undated")
    )
    missing_in_rates = rate_rows.filter("rate_date IS NULL").selectExpr(
        *SHEET, "'rate' AS place", "row_no", "1 AS col_no"
    )
    non_date_cells = all_cells.filter(f"col_no IN {DATE_COLUMNS} AND date_val IS NULL")
    found_values = non_date_cells.selectExpr(
        *CELL_KEY, "text_val AS found_text", "num_val AS found_number"
    ).distinct()
    return (
        missing_in_earnings.unionByName(missing_in_rates)
        .join(found_values, CELL_KEY, "left")
        .select(*FILE_KEY, "place", "row_no", "found_text", "found_number")
    )


def find_truncated_histories(cells: DataFrame, actuals: DataFrame) -> DataFrame:
    """Find indices whose latest workbook with a history has fewer history rows than the store has final quarters."""
    summaries = summarize_blocks(
        build_sheet_rows(
            cells.filter(col("sheet") == layout.MAIN_SHEET).filter("col_no = 1")
        )
    )
    dated_files = summaries.select(
        *FILE_KEY, file_date().alias("file_date"), col("history_rows").cast("long")
    ).dropna()
    latest_files = top_row_per_key(
        dated_files, ["index_id"], "file_date", "file_name"
    ).drop("file_date")
    return latest_files.join(count_final_quarters(actuals), "index_id").filter(
        "history_rows < final_quarters"
    )


def find_mismatched_sectors(cells: DataFrame) -> DataFrame:
    """Find positions where the reported and operating tables name different sectors."""
    return (
        extract_sector_labels(cells, *BASES)
        .groupBy(*FILE_KEY, "sector_pos")
        .agg(
            expr("max(if(basis = 'op', sector, NULL)) AS op_sector"),
            expr("max(if(basis = 'rep', sector, NULL)) AS rep_sector"),
        )
        .filter("op_sector IS DISTINCT FROM rep_sector")
    )


def copies(cells: DataFrame) -> DataFrame:
    """Find files with identical cell values within an index. The name that sorts first is the group's ``original``.

    Files are grouped by :func:`compute_content_hashes`, which avoids pairwise comparison for any number of duplicates.
    """
    file_hashes = compute_content_hashes(cells)
    content_key = [name for name in file_hashes.columns if name != "file_name"]
    groups = file_hashes.groupBy(*content_key).agg(
        F.min("file_name").alias("original"), count("*").alias("group_size")
    )
    return skew_aware_join(
        file_hashes, groups.filter("group_size > 1"), content_key, "inner"
    ).select(*FILE_KEY, "original", "group_size")


def compute_content_hashes(cells: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the cell values of each non-empty file, independent of input row order.

    Cell hashes are first grouped into chunks of adjacent columns. This deduplicates repeated cells and
    shuffles one row per chunk instead of one per cell. The chunk hashes are then combined with XOR.
    """
    cell_hash = (
        "xxhash64(text_val IS NULL, text_val, num_val IS NULL, num_val, date_val)"
    )
    slot_exprs = ", ".join(
        f"max(if(slot = {slot}, value, NULL))" for slot in range(COLUMNS_PER_HASH_CHUNK)
    )
    # xxhash64 skips nulls, so include the bitmask of filled slots in the hash.
    hash_inputs = "sheet, row_no, strip_no, filled, strip"
    return (
        cells.filter(HAS_VALUE)
        .selectExpr(
            *SHEET,
            "row_no",
            f"pmod(col_no, {COLUMNS_PER_HASH_CHUNK}) AS slot",
            "col_no",
            f"{cell_hash} AS value",
        )
        .groupBy(*SHEET, "row_no", expr("col_no - slot AS strip_no"))
        .agg(expr(f"array({slot_exprs}) AS strip"), expr("bit_or(1 << slot) AS filled"))
        .groupBy(*FILE_KEY)
        .agg(
            *(
                expr(f"bit_xor(xxhash64('{name}', {hash_inputs})) AS {name}")
                for name in ("hash_high", "hash_low")
            )
        )
    )


def find_restatements(sheet_rows: DataFrame) -> DataFrame:
    """Find quarterly EPS values in dated workbooks that differ from the last published value for that quarter."""
    history = blocks.extract_block_rows(sheet_rows, layout.HISTORY_BLOCK).select(
        *FILE_KEY, "row_no", "yr_qtr", "op_eps", "rep_eps"
    )
    published = (
        blocks.get_first_row_per_quarter(history)
        .select(
            *FILE_KEY,
            "yr_qtr",
            file_date().alias("file_date"),
            unpivot_by_basis(eps="{}_eps"),
        )
        .filter("file_date IS NOT NULL AND eps IS NOT NULL")
    )
    window = ChunkedWindow([*QUARTER_KEY, "basis"], ["file_date", "file_name"])
    eps_record = struct("file_date", "file_name", "eps")
    return (
        window.carry(
            window.split(published),
            last_earlier=F.max(F.max(eps_record)).over(window.earlier),
        )
        .withColumn(
            "before", coalesce(lag(eps_record).over(window.within), "last_earlier")
        )
        .filter("eps != before.eps")
        .selectExpr(
            *QUARTER_KEY,
            "basis",
            "file_name",
            "before.file_name AS prev_file",
            "before.eps AS old_eps",
            "eps AS new_eps",
        )
    )
