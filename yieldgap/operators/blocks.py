"""Extract quarterly data from earnings workbooks: blocks of dated rows, and spot prices.

``cells`` has one row per cell, and ``rows`` is derived from it by :func:`yieldgap.operators.sheets.build_sheet_rows`.
Measures are read from numeric cells only. Any other value, including a number stored as text, becomes null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, min_by

from yieldgap import layout
from yieldgap.functions.periods import date_to_quarter_label
from yieldgap.layout import Block
from yieldgap.operators.margin_grid import FIRST_MARGIN, extract_margin_cells
from yieldgap.operators.sheets import NUMBER_COLUMNS, SECOND_PRICE_ROW
from yieldgap.operators.skew import top_row_per_key
from yieldgap.schemas import ACTUALS, FILE_KEY, QUARTER_KEY

FILE_QUARTER = [*FILE_KEY, "yr_qtr"]


def extract_block_rows(rows: DataFrame, block: Block, *extra_cols: Column) -> DataFrame:
    """Return a block's sheet rows with their date and quarter (null if unparseable) and their measures."""
    return rows.filter((col("sheet") == block.anchor.sheet) & col(block.member)).select(
        *FILE_KEY,
        "row_no",
        *extra_cols,
        expr(f"a_date AS {block.date_field}"),
        date_to_quarter_label("a_date").alias("yr_qtr"),
        *(expr(f"{letter} AS {name}") for name, letter in block.columns.items()),
    )


def forecast_rows(rows: DataFrame) -> DataFrame:
    """Extract the forecast block. The vintage comes from the sheet's as-of date, never from the file name."""
    return extract_block_rows(
        rows, layout.FORECAST_BLOCK, date_to_quarter_label("as_of").alias("vintage")
    )


def get_first_row_per_quarter(block_rows: DataFrame) -> DataFrame:
    """Deduplicate by file and quarter, keeping the first row in sheet order. Undated rows are dropped."""
    return top_row_per_key(
        block_rows.filter("yr_qtr IS NOT NULL"), FILE_QUARTER, "-row_no"
    ).drop("row_no")


def extract_spot_prices(rows: DataFrame) -> DataFrame:
    """Extract the two spot prices: one at the file's as-of date, and one from the row above the history block."""
    first_spot_sql = "if(row_no = as_of_row, d_date, NULL), d_below"
    second_spot_sql = f"if(row_no = {SECOND_PRICE_ROW}, a_date, NULL), B"
    return (
        rows.filter(col("sheet") == layout.MAIN_SHEET)
        .filter(f"row_no IN (as_of_row, {SECOND_PRICE_ROW})")
        .selectExpr(
            *FILE_KEY,
            "row_no",
            f"stack(2, 1, {first_spot_sql}, 2, {second_spot_sql}) AS (spot_no, price_date, price)",
        )
        .filter("price_date IS NOT NULL")
        .withColumn("yr_qtr", date_to_quarter_label("price_date"))
    )


def build_quarter_table(
    cells: DataFrame, rows: DataFrame, files: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build one row per file and quarter with the ``actuals`` columns. ``files`` must include ``margins_row``.

    Prices come from the quarter's history row, falling back to a spot price if there is no such row.
    ``rates`` has one row per index and quarter.
    """
    candidates = _extract_candidate_rows(
        rows.join(files.select(*FILE_KEY), FILE_KEY, "left_semi")
    )
    selected = (
        candidates.unionByName(
            extract_margin_cells(cells, files), allowMissingColumns=True
        )
        .groupBy(*FILE_QUARTER)
        .agg(
            max_by("figures", "price_merit").alias("priced"),
            min_by("figures", "fundamentals_row").alias("fundamentals"),
            expr(f"{FIRST_MARGIN} AS op_margin"),
        )
    )
    measures = selected.filter("priced IS NOT NULL").selectExpr(
        *FILE_QUARTER,
        "priced.day AS price_date",
        *(
            f"priced.{letter} AS {name}"
            for name, letter in layout.HISTORY_BLOCK.columns.items()
        ),
        *(
            f"fundamentals.{letter} AS {name}"
            for name, letter in layout.FUNDAMENTALS_BLOCK.columns.items()
        ),
        "op_margin",
    )
    return measures.join(
        rates.select(*QUARTER_KEY, "real_int_rate"), QUARTER_KEY, "left"
    ).select(*FILE_KEY, *ACTUALS.names[1:])


def _extract_candidate_rows(rows: DataFrame) -> DataFrame:
    """Extract dated history, spot price and fundamentals ``figures`` in one pass, with their ranking keys."""

    def build_candidate_sql(
        kind: str, condition: str, date_col: str, source_cols: dict[str, str]
    ) -> str:
        fields = ", ".join(
            f"double({source_cols.get(letter, 'NULL')}) AS {letter}"
            for letter in NUMBER_COLUMNS
        )
        return f"'{kind}', if({condition}, struct({date_col} AS day, {fields}), NULL)"

    def build_block_filter(block: Block) -> str:
        return f"sheet = {block.anchor.sheet!r} AND {block.member}"

    identity_map = {letter: letter for letter in NUMBER_COLUMNS}
    price_col = layout.HISTORY_BLOCK.columns["price"]
    candidates = (
        build_candidate_sql(
            "history", build_block_filter(layout.HISTORY_BLOCK), "a_date", identity_map
        ),
        build_candidate_sql(
            "spot",
            f"sheet = {layout.MAIN_SHEET!r} AND row_no = as_of_row",
            "d_date",
            {price_col: "d_below"},
        ),
        build_candidate_sql(
            "spot",
            f"sheet = {layout.MAIN_SHEET!r} AND row_no = {SECOND_PRICE_ROW}",
            "a_date",
            {price_col: "B"},
        ),
        build_candidate_sql(
            "fundamentals",
            build_block_filter(layout.FUNDAMENTALS_BLOCK),
            "a_date",
            identity_map,
        ),
    )
    priority_sql = f"struct(kind = 'history', figures.{price_col} IS NOT NULL, figures.day, -row_no)"
    return (
        rows.selectExpr(
            *FILE_KEY,
            "row_no",
            f"stack({len(candidates)}, {', '.join(candidates)}) AS (kind, figures)",
        )
        .filter("figures.day IS NOT NULL")
        .select(
            *FILE_KEY,
            date_to_quarter_label("figures.day").alias("yr_qtr"),
            "figures",
            expr(f"if(kind = 'fundamentals', NULL, {priority_sql}) AS price_merit"),
            expr("if(kind = 'fundamentals', row_no, NULL) AS fundamentals_row"),
        )
    )
