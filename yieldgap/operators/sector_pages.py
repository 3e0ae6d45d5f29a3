"""Build the tables for report pages 4 to 6, which cover each index's sectors.

Each index has about a dozen series over a few dozen years. Each page shuffles the table once to colocate
an index's rows; all subsequent aggregations and windows reuse that partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    expr,
    try_divide,
    zeroifnull,
)

from yieldgap.functions.parsing import format_sector_name, year_label
from yieldgap.functions.valuation import clip_negative, round_for_comparison
from yieldgap.operators.merge import IS_FINAL_YEAR
from yieldgap.schemas import YEAR_KEY

# Real estate only recently became a separate sector, so it is excluded from the report.
EXCLUDED_SERIES = "Real_Estate"
RATE_SERIES = "real int rate"
SERIES_PAIR = ["index_id", "series_a", "series_b"]


def filter_reported_series(sectors: DataFrame) -> DataFrame:
    """Keep the index-level rows and the rows of sectors shown in the report."""
    return sectors.filter(~col("sector").contains(EXCLUDED_SERIES))


def filter_reported_sectors(sectors: DataFrame) -> DataFrame:
    """Keep the rows of sectors shown in the report, excluding index-level rows."""
    return filter_reported_series(sectors).filter("NOT is_index")


def index_row_value(col_name: str) -> Column:
    """Return a column's index-level value on every row of the same year, or null if the year has no index row."""
    return expr(f"max(if(is_index, {col_name}, NULL)) OVER (PARTITION BY index_id, yr)")


def sector_pe(sectors: DataFrame) -> DataFrame:
    """Return each sector's operating P/E by year, with the index P/E as a benchmark (page 4)."""
    return (
        filter_reported_series(sectors)
        .withColumns(
            {"year_label": _year_label(), "index_op_pe": index_row_value("op_pe")}
        )
        .filter("NOT is_index")
        .select(
            *YEAR_KEY,
            "sector",
            "year_label",
            format_sector_name("sector").alias("sector_label"),
            "op_pe",
            "index_op_pe",
        )
    )


def build_pe_series(sectors: DataFrame) -> DataFrame:
    """Collect each index's operating P/Es and real rate into one ``by_year`` map per ``series``.

    Only years with a rate are included, whether or not their earnings are final.
    """
    rows_with_rate = (
        filter_reported_series(sectors)
        .filter(col("sector") != RATE_SERIES)
        .repartition("index_id")
        .withColumn("rate", index_row_value("real_int_rate"))
        .filter("rate IS NOT NULL")
    )
    return (
        rows_with_rate.selectExpr(
            *YEAR_KEY,
            f"stack(2, sector, op_pe, if(is_index, '{RATE_SERIES}', NULL), rate) AS (series, x)",
        )
        .filter("series IS NOT NULL")
        .groupBy("index_id", "series")
        .agg(expr("map_from_entries(collect_list(struct(yr, x))) AS by_year"))
    )


def compute_correlations(series: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations per index from :func:`build_pe_series`, over each pair's shared ``years``.

    The correlation is null if either series is constant over those years. This is checked by comparing min and max,
    since floating-point error can make the variance of a constant series nonzero.
    """
    paired = _build_matrix_cells(series, "by_year").selectExpr(
        *SERIES_PAIR, "b", "explode(a) AS (yr, x)"
    )
    observations = paired.selectExpr(
        *SERIES_PAIR, "nvl2(b[yr], x, NULL) AS x", "nvl2(x, b[yr], NULL) AS y"
    )
    pearson_expr = "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))"
    return observations.groupBy(*SERIES_PAIR).agg(
        count("x").alias("years"),
        expr(
            f"if(min(x) < max(x) AND min(y) < max(y), {pearson_expr}, NULL) AS correlation"
        ),
    )


def with_distances(matrix: DataFrame) -> DataFrame:
    """Add the Euclidean ``distance`` between each pair's rows in the :func:`compute_correlations` matrix.

    Two series are close if they have similar correlations with all the others. Null entries are skipped.
    """
    matrix_rows = matrix.groupBy("index_id", col("series_a").alias("series")).agg(
        expr(
            "map_from_entries(sort_array(collect_list(struct(series_b, struct(years, correlation))))) AS line"
        )
    )
    squared_diffs = "zip_with(map_values(a).correlation, map_values(b).correlation, (p, q) -> (p - q) * (p - q))"
    sum_of_squares = f"aggregate({squared_diffs}, double(NULL), (total, gap) -> coalesce(total + gap, total, gap))"
    return _build_matrix_cells(matrix_rows, "line").selectExpr(
        *SERIES_PAIR,
        "a[series_b].years AS years",
        "a[series_b].correlation AS correlation",
        f"sqrt({sum_of_squares}) AS distance",
    )


def sector_correlation(sectors: DataFrame) -> DataFrame:
    """Return the correlation matrix of sector P/Es, index P/E and real rate, with distances (page 5)."""
    return with_distances(compute_correlations(build_pe_series(sectors)))


def rank_sectors(sectors: DataFrame) -> DataFrame:
    """Return the reported series with ``earnings`` (losses clipped to zero), ``total`` and ``sector_rank``.

    Sectors are ranked by total earnings over all years, then by position in the sheet. The index ranks last.
    """
    series_window = Window.partitionBy("index_id", "sector")
    rank_window = Window.partitionBy("index_id").orderBy(
        "is_index", desc("total"), "first_pos", "sector"
    )
    return (
        filter_reported_series(sectors)
        .repartition("index_id")
        .withColumn("earnings", clip_negative(col("op_eps")))
        .withColumns(
            {
                "total": round_for_comparison(
                    zeroifnull(F.sum("earnings").over(series_window))
                ),
                "first_pos": F.min("sector_pos").over(series_window),
            }
        )
        .withColumn("sector_rank", dense_rank().over(rank_window))
    )


def sector_shares(sectors: DataFrame) -> DataFrame:
    """Return each sector's share of a year's positive earnings and the total share of higher-ranked sectors (page 6)."""
    year_window = Window.partitionBy(*YEAR_KEY)
    preceding_window = year_window.orderBy("sector_rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        rank_sectors(sectors)
        .withColumn("year_label", _year_label())
        .filter("NOT is_index")
        .withColumn(
            "share", try_divide("earnings", F.sum("earnings").over(year_window))
        )
        .withColumn("share_below", zeroifnull(F.sum("share").over(preceding_window)))
        .select(
            *YEAR_KEY, "sector", "year_label", "sector_rank", "share", "share_below"
        )
    )


def build_report_headings(sectors: DataFrame) -> DataFrame:
    """Compute the heading fields for each index's sector report, including the years covered and the largest sector."""
    agg_exprs = (
        f"max(if({IS_FINAL_YEAR}, yr, NULL)) AS latest_actual_year",
        "min(yr) AS first_year",
        "max(yr) AS last_year",
        f"size(collect_set(yr)) - count_if({IS_FINAL_YEAR}) AS estimated_years",
        "count_if(is_index AND real_int_rate IS NOT NULL) AS correlation_years",
        "bigint(max(if(is_index, 0, sector_rank))) AS sector_count",
        "max(if(sector_rank = 1 AND NOT is_index, sector, NULL)) AS largest_sector",
    )
    return rank_sectors(sectors).groupBy("index_id").agg(*map(expr, agg_exprs))


def _year_label() -> Column:
    return year_label("yr", index_row_value("rep_eps").isNotNull())


def _build_matrix_cells(series: DataFrame, value_col: str) -> DataFrame:
    """Return one row per ordered pair of an index's series, with their ``value_col`` values as ``a`` and ``b``."""
    panel_expr = f"collect_list(struct(series, {value_col})) OVER (PARTITION BY index_id) AS panel"
    with_panel = series.selectExpr(
        "index_id", "series AS series_a", f"{value_col} AS a", panel_expr
    )
    return with_panel.selectExpr(
        "index_id", "series_a", "a", "inline(panel) AS (series_b, b)"
    )
