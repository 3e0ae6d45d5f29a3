"""Locate anchor labels and block boundaries in earnings workbooks, and validate their structure.

Blank cells are absent from the input, so a block boundary is a gap in the row or column numbers. A running
count of the gaps gives each contiguous run of cells its own ID (gaps and islands).

Cells are aggregated into rows before the first shuffle, which also deduplicates them. No window partition
is larger than one sheet.
"""

from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from yieldgap import layout
from yieldgap.functions.parsing import parse_cell_date, file_date
from yieldgap.functions.periods import date_to_quarter_label
from yieldgap.layout import ANCHORS, BLOCKS, Anchor, Block
from yieldgap.schemas import FILE_KEY

SHEET = [*FILE_KEY, "sheet"]
# A cell is blank if all its value columns are null. A single space counts as a value.
HAS_VALUE = "(text_val IS NOT NULL OR num_val IS NOT NULL OR date_val IS NOT NULL)"
# Non-blank cells in the index series row define the sector sheet's contiguous column runs.
IS_RUN_CELL = (
    f"sheet = {layout.SECTOR_SHEET!r} AND row_no = {layout.SECTOR_FIRST_ROWS['op']}"
    f" AND col_no >= {layout.SECTOR_FIRST_COLUMN} AND {HAS_VALUE}"
)
SECOND_PRICE_ROW = f"actuals_row - {layout.SECOND_PRICE_ROWS_ABOVE}"
# Column A holds the date of each block row, and column D the workbook's as-of date.
DATE_COLUMNS = (1, 4)
NUMBER_COLUMNS = {
    letter: ascii_uppercase.index(letter) + 1
    for letter in sorted(
        {letter for block in BLOCKS for letter in block.columns.values()}
    )
}


def find_anchor_rows(cells: DataFrame, anchor: Anchor) -> DataFrame:
    """Return the first row number of ``anchor`` in each file that contains it."""
    return (
        cells.filter(_is_label(anchor))
        .groupBy(*FILE_KEY)
        .agg(F.min("row_no").alias(anchor.row))
    )


def build_sheet_rows(cells: DataFrame) -> DataFrame:
    """Build one record per row of the sheets that contain blocks, annotated with its position in the layout.

    ``a_date`` and ``d_date`` are the parsed dates in those columns, ``B`` to ``J`` the numeric values, and
    ``d_below`` the value of ``D`` in the next row. Each row also has its sheet's ``as_of`` date, the row number of
    each anchor (:attr:`Anchor.row`) and a membership flag for each block (:attr:`Block.member`).
    """
    sheet_window = f"OVER (PARTITION BY {', '.join(SHEET)})"
    running_window = f"OVER (PARTITION BY {', '.join(SHEET)} ORDER BY row_no)"

    def build_run_id_expr(block: Block) -> str:
        stop_count_term = (
            f" + count_if(is_{block.stops_at.name}) {running_window}"
            if block.stops_at
            else ""
        )
        return f"row_no - count_if(a_filled) {running_window}{stop_count_term} AS {block.name}_run"

    def build_membership_expr(block: Block) -> str:
        run_id = f"{block.name}_run"
        is_anchor = f"is_{block.anchor.name}"
        below_anchor = f"row_no > min(if({is_anchor}, row_no, NULL)) {sheet_window}"
        return f"{below_anchor} AND {run_id} = min(if({is_anchor}, {run_id}, NULL)) {sheet_window} AS {block.member}"

    rows_with_run_ids = _aggregate_cells_to_rows(cells).selectExpr(
        "*",
        *map(build_run_id_expr, BLOCKS),
        f"if(lead(row_no) {running_window} - row_no = 1, lead(D) {running_window}, NULL) AS d_below",
    )
    return rows_with_run_ids.selectExpr(
        *SHEET,
        "row_no",
        "a_date",
        "d_date",
        *NUMBER_COLUMNS,
        "d_below",
        f"min_by(d_date, if(is_as_of, row_no, NULL)) {sheet_window} AS as_of",
        *(
            f"min(if(is_{anchor.name}, row_no, NULL)) {sheet_window} AS {anchor.row}"
            for anchor in ANCHORS
        ),
        *map(build_membership_expr, BLOCKS),
    )


def collect_column_values(value_col: str, row_range: range) -> Column:
    """Aggregate cells grouped by column into an array of ``value_col`` over ``row_range``, with nulls for blanks."""
    return expr(
        f"array({', '.join(f'max(if(row_no = {row_no}, {value_col}, NULL))' for row_no in row_range)})"
    )


def mark_annual_run(sheet_columns: DataFrame) -> DataFrame:
    """Flag each non-blank ``col_no`` between a file's first and second blank columns as ``in_annual_run``.

    The sector sheet lists the quarterly columns first, then one blank column, then the annual columns.
    """
    filled_count = count("col_no").over(Window.partitionBy(*FILE_KEY).orderBy("col_no"))
    preceding_blanks = col("col_no") - (layout.SECTOR_FIRST_COLUMN - 1) - filled_count
    return sheet_columns.withColumn("in_annual_run", preceding_blanks == 1)


def find_annual_runs(cells: DataFrame) -> DataFrame:
    """Return the first and last annual column of every file in ``cells``, or nulls if it has none."""
    sheet_columns = cells.selectExpr(
        *FILE_KEY, f"if({IS_RUN_CELL}, col_no, NULL) AS col_no"
    ).distinct()
    return (
        mark_annual_run(sheet_columns)
        .groupBy(*FILE_KEY)
        .agg(
            expr("min(if(in_annual_run, col_no, NULL)) AS annual_first_col"),
            expr("max(if(in_annual_run, col_no, NULL)) AS annual_last_col"),
        )
    )


def summarize_blocks(sheet_rows: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`build_sheet_rows` into each file's anchor rows, block lengths and dates."""
    in_any_block = " OR ".join(block.member for block in BLOCKS)
    agg_exprs = (
        *(f"max({anchor.row}) AS {anchor.row}" for anchor in ANCHORS),
        *(
            f"nvl2(max({b.anchor.row}), int(count_if({b.member})), NULL) AS {b.length}"
            for b in BLOCKS
        ),
        "max(as_of) AS as_of",
        f"max(if(row_no = {SECOND_PRICE_ROW}, a_date, NULL)) AS second_price_date",
        f"count_if(({in_any_block}) AND a_date IS NULL) AS undated_rows",
    )
    return sheet_rows.groupBy(*FILE_KEY).agg(*map(expr, agg_exprs))


def summarize_workbooks(
    cells: DataFrame, sheet_rows: DataFrame | None = None
) -> DataFrame:
    """Return one row per file in ``cells``, valid or not, with its dates, anchors, block lengths and annual run.

    ``problem`` holds the validation error, if any. Pass the output of :func:`build_sheet_rows` if already available.
    """
    if sheet_rows is None:
        sheet_rows = build_sheet_rows(cells.filter(f"col_no IN {DATE_COLUMNS}"))
    return (
        find_annual_runs(cells)
        .join(summarize_blocks(sheet_rows), FILE_KEY, "left")
        .withColumns(
            {"file_date": file_date(), "vintage": date_to_quarter_label("as_of")}
        )
        .withColumn("problem", _validation_error())
    )


def _is_label(anchor: Anchor) -> str:
    """Build a SQL predicate that exactly matches one of the anchor's labels in column A of its sheet."""
    return f"col_no = 1 AND sheet = {anchor.sheet!r} AND text_val IN ({', '.join(map(repr, anchor.labels))})"


def _aggregate_cells_to_rows(cells: DataFrame) -> DataFrame:
    """Pivot cells into rows, keeping only numbers, dates and flags so that Spark can hash-aggregate without a sort."""
    sheet_names = sorted({anchor.sheet for anchor in ANCHORS})
    agg_exprs = (
        "bool_or(col_no = 1) AS a_filled",
        *(f"bool_or({_is_label(anchor)}) AS is_{anchor.name}" for anchor in ANCHORS),
        *(
            f"max(if(col_no = {n}, day, NULL)) AS {name}"
            for name, n in zip(("a_date", "d_date"), DATE_COLUMNS)
        ),
        *(
            f"max(if(col_no = {n}, num_val, NULL)) AS {letter}"
            for letter, n in NUMBER_COLUMNS.items()
        ),
    )
    return (
        cells.filter(col("sheet").isin(sheet_names))
        .filter(f"col_no <= {max(NUMBER_COLUMNS.values())} AND {HAS_VALUE}")
        .withColumn("day", when(col("col_no").isin(*DATE_COLUMNS), parse_cell_date()))
        .groupBy(*SHEET, "row_no")
        .agg(*map(expr, agg_exprs))
    )


def _validation_error() -> Column:
    """Return the message of the first check that a workbook summary fails, or null if all pass."""
    checks = {
        "file_date IS NULL": "its name holds no date",
        **{
            f"{anchor.row} IS NULL": f"the label {anchor.labels[0]} is missing"
            for anchor in ANCHORS
        },
        **{
            f"{block.length} = 0": f"the {block.name} block is empty"
            for block in BLOCKS
        },
        "annual_first_col IS NULL": "the sector sheet has no annual columns",
        "as_of IS NULL": "the as-of date is unreadable",
        "second_price_date IS NULL": "the date of the second price is unreadable",
        "undated_rows > 0": "a block has an unreadable date",
    }
    return expr(
        f"CASE {' '.join(f'WHEN {condition} THEN {reason!r}' for condition, reason in checks.items())} END"
    )
