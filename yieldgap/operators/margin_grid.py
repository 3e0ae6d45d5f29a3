"""Parse the operating margin grid in earnings workbooks: one row per quarter under a header row of years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, first, when

from yieldgap.functions.parsing import parse_margin_quarter, parse_margin_year
from yieldgap.functions.periods import make_quarter_label
from yieldgap.layout import MARGIN_ROWS, MARGINS_ANCHOR
from yieldgap.operators.sheets import HAS_VALUE, collect_column_values
from yieldgap.schemas import FILE_KEY

FIRST_MARGIN = "min(margin).value"


def margins(cells: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return one ``op_margin`` per file and quarter, from the topmost, then leftmost, cell (null if blank).

    ``anchors`` lists the files to read and the ``margins_row`` of each.
    """
    return (
        extract_margin_cells(cells, anchors)
        .groupBy(*FILE_KEY, "yr_qtr")
        .agg(expr(f"{FIRST_MARGIN} AS op_margin"))
    )


def extract_margin_cells(cells: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return each grid cell with its ``yr_qtr`` and a ``margin`` struct of row offset, column and value."""
    # Column A sorts first in each file, and the year columns end at the first blank header after it.
    column_window = Window.partitionBy(*FILE_KEY).orderBy("col_no")
    return (
        _extract_grid_columns(cells, anchors)
        .withColumn("quarters", first("quarters").over(column_window))
        .withColumn("headers", count_if("has_header").over(column_window))
        .filter("headers = col_no AND yr IS NOT NULL")
        .selectExpr("*", "posexplode(quarters) AS (line, quarter)")
        .filter("quarter IS NOT NULL")
        .withColumn("margin", expr("struct(line, col_no, margins[line] AS value)"))
        .select(
            *FILE_KEY, make_quarter_label("yr", "quarter").alias("yr_qtr"), "margin"
        )
    )


def _extract_grid_columns(cells: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return one row per grid column, with its header year and the quarters and margins below the header.

    Years and quarters are parsed before the join to avoid shuffling text.
    """
    non_empty_cells = cells.filter(col("sheet") == MARGINS_ANCHOR.sheet).filter(
        HAS_VALUE
    )
    year = parse_margin_year(col("num_val"), "text_val").alias("yr")
    quarter = when(col("col_no") == 1, parse_margin_quarter("text_val")).alias(
        "quarter"
    )
    row_offsets = range(1, MARGIN_ROWS + 1)
    return (
        non_empty_cells.select(*FILE_KEY, "row_no", "col_no", "num_val", year, quarter)
        .join(anchors.select(*FILE_KEY, MARGINS_ANCHOR.row), FILE_KEY)
        .withColumn("row_no", col("row_no") - col(MARGINS_ANCHOR.row))
        .filter(f"row_no BETWEEN 0 AND {MARGIN_ROWS}")
        .groupBy(*FILE_KEY, "col_no")
        .agg(
            expr("bool_or(row_no = 0) AS has_header"),
            expr("max(if(row_no = 0, yr, NULL)) AS yr"),
            collect_column_values("quarter", row_offsets).alias("quarters"),
            collect_column_values("num_val", row_offsets).alias("margins"),
        )
    )
