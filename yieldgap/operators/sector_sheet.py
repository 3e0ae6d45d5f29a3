"""Parse the sector sheet of earnings workbooks: an operating and a reported table that share a header row.

Both tables have one row per series, starting with the index, and an EPS and a P/E column per year.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, when

from yieldgap import layout
from yieldgap.functions.parsing import parse_sector_header_year, parse_sector_name
from yieldgap.operators.sheets import (
    IS_RUN_CELL,
    collect_column_values,
    mark_annual_run,
)
from yieldgap.schemas import FILE_KEY, SECTOR_MEASURES

TABLE_ROWS = {
    basis: range(first_row, first_row + layout.SECTOR_SERIES)
    for basis, first_row in layout.SECTOR_FIRST_ROWS.items()
}


def sector_years(cells: DataFrame) -> DataFrame:
    """Extract annual EPS and P/E on both bases, with one row per file, year and named series.

    The reported table is matched to the operating table by position, ignoring its own labels. Duplicate
    names resolve to the topmost row, and duplicate headers to the leftmost column.
    """
    sectors = (
        extract_sector_labels(cells, "op")
        .groupBy(*FILE_KEY)
        .agg(expr("sort_array(collect_set(struct(sector_pos, sector))) AS sectors"))
    )
    index_series_expr = (
        f"array(struct(0 AS sector_pos, {layout.INDEX_SERIES!r} AS sector))"
    )
    return (
        _extract_measures_by_year(cells)
        .join(sectors, FILE_KEY, "left")
        .withColumn(
            "series", expr(f"{index_series_expr} || coalesce(sectors, array())")
        )
        .selectExpr("*", "posexplode(series) AS (place, one)")
        .filter("array_position(series.sector, one.sector) = place + 1")
        .selectExpr(
            *FILE_KEY,
            "yr",
            "one.sector",
            "one.sector_pos",
            "one.sector_pos = 0 AS is_index",
            *(f"{measure}[one.sector_pos] AS {measure}" for measure in SECTOR_MEASURES),
        )
    )


def extract_sector_labels(cells: DataFrame, *bases: str) -> DataFrame:
    """Parse each label into a nullable ``sector``, with its ``sector_pos`` in the table for its ``basis``."""
    stack_args = ", ".join(
        f"{basis!r}, row_no - {TABLE_ROWS[basis].start}" for basis in bases
    )
    return (
        _filter_row_ranges(cells, *(TABLE_ROWS[basis][1:] for basis in bases))
        .filter("col_no = 1")
        .selectExpr(
            *FILE_KEY,
            "text_val",
            f"stack({len(bases)}, {stack_args}) AS (basis, sector_pos)",
        )
        .filter(f"sector_pos > 0 AND sector_pos < {layout.SECTOR_SERIES}")
        .select(
            *FILE_KEY,
            "basis",
            "sector_pos",
            parse_sector_name("text_val").alias("sector"),
        )
    )


def _extract_measures_by_year(cells: DataFrame) -> DataFrame:
    """Return one row per file and year, with each of the four measures as an array indexed by series position."""
    is_header = col("row_no") == layout.SECTOR_HEADER_ROW
    sheet_columns = (
        _filter_row_ranges(
            cells,
            range(layout.SECTOR_HEADER_ROW, layout.SECTOR_HEADER_ROW + 1),
            *TABLE_ROWS.values(),
        )
        .filter(f"col_no >= {layout.SECTOR_FIRST_COLUMN}")
        .groupBy(*FILE_KEY, "col_no")
        .agg(
            expr(f"bool_or({IS_RUN_CELL}) AS filled"),
            F.max(when(is_header, parse_sector_header_year("text_val"))).alias("yr"),
            bool_or(is_header & col("text_val").endswith("EPS")).alias("is_eps"),
            *(
                collect_column_values("num_val", row_range).alias(basis)
                for basis, row_range in TABLE_ROWS.items()
            ),
        )
    )
    return (
        mark_annual_run(sheet_columns.filter("filled"))
        .filter("in_annual_run AND yr IS NOT NULL")
        .groupBy(*FILE_KEY, "yr")
        .agg(
            *(
                expr(f"min_by({basis}, if(is_eps, col_no, NULL)) AS {basis}_eps")
                for basis in TABLE_ROWS
            ),
            *(
                expr(f"min_by({basis}, if(is_eps, NULL, col_no)) AS {basis}_pe")
                for basis in TABLE_ROWS
            ),
        )
    )


def _filter_row_ranges(cells: DataFrame, *row_ranges: range) -> DataFrame:
    in_any_range = " OR ".join(
        f"row_no BETWEEN {row_range[0]} AND {row_range[-1]}" for row_range in row_ranges
    )
    return cells.filter(col("sheet") == layout.SECTOR_SHEET).filter(in_any_range)
