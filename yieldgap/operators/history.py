"""Time-series metrics over each index's quarterly history.

Window frames span calendar quarters rather than rows, so an older quarter is never substituted for a missing one.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from yieldgap.functions.periods import quarter_label_to_ordinal
from yieldgap.functions.valuation import unpivot_by_basis, percent_of
from yieldgap.operators.merge import IS_FINAL_QUARTER
from yieldgap.schemas import BASES, QUARTER_KEY


def with_quarter_no(actuals: DataFrame) -> DataFrame:
    """Add the ``quarter_no`` column that :func:`quarter_window` orders by."""
    return actuals.withColumn("quarter_no", quarter_label_to_ordinal("yr_qtr"))


def quarter_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by index and ``keys``, ordered by quarter."""
    return Window.partitionBy("index_id", *keys).orderBy("quarter_no")


def trailing_year_sum(col_name: str) -> Column:
    """Return a column's trailing four-quarter sum, or null if any of the four values is missing."""
    year_window = quarter_window().rangeBetween(-3, 0)
    return when(
        count(col_name).over(year_window) == 4, F.sum(col_name).over(year_window)
    )


def fundamental_ratios(actuals: DataFrame) -> DataFrame:
    """Compute valuation ratios for each finalized quarter from trailing 12-month dividends, revenue and capex."""
    ttm_df = with_quarter_no(actuals).withColumns(
        {
            "dividends": trailing_year_sum("div_ps"),
            "revenue": trailing_year_sum("sales_ps"),
            "capex": trailing_year_sum("capex_ps"),
        }
    )
    return ttm_df.filter(IS_FINAL_QUARTER).select(
        *QUARTER_KEY,
        percent_of(col("dividends"), "price").alias("dividend_yield"),
        percent_of(col("dividends"), "rep_eps_12m").alias("payout_pct"),
        try_divide("price", "revenue").alias("price_to_revenue"),
        try_divide("price", "bk_val_ps").alias("price_to_book"),
        percent_of(col("capex"), "revenue").alias("capex_pct"),
    )


def decompose_returns(actuals: DataFrame) -> DataFrame:
    """Decompose the year-over-year price change into EPS and P/E factors, where prices and EPS are positive."""
    year_ago = quarter_window().rangeBetween(-4, -4)
    value_cols = ("price", *(f"{basis}_eps_12m" for basis in BASES))
    return (
        with_quarter_no(actuals)
        .withColumns({f"old_{name}": F.max(name).over(year_ago) for name in value_cols})
        .select(
            *QUARTER_KEY,
            "price",
            "old_price",
            unpivot_by_basis(eps="{}_eps_12m", old_eps="old_{}_eps_12m"),
        )
        .filter("price > 0 AND old_price > 0 AND eps > 0 AND old_eps > 0")
        .selectExpr(
            *QUARTER_KEY,
            "basis",
            "price / old_price AS price_factor",
            "eps / old_eps AS eps_factor",
        )
        .withColumn("pe_factor", try_divide("price_factor", "eps_factor"))
    )


def regress_yield_on_rate(actuals: DataFrame) -> DataFrame:
    """Fit a least-squares regression of trailing earnings yield on the real rate for each index.

    Requires at least three quarters and two distinct rates. ``r_squared`` is null if the yield is constant.
    """
    r_squared_sql = (
        "try_divide(pow(regr_sxy(y, x), 2), regr_sxx(y, x) * regr_syy(y, x))"
    )
    return (
        actuals.select(
            "index_id", "price", "real_int_rate", unpivot_by_basis(eps="{}_eps_12m")
        )
        .select(
            "index_id",
            "basis",
            col("real_int_rate").alias("x"),
            percent_of(col("eps"), "price").alias("y"),
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("index_id", "basis")
        .agg(
            expr("count(*) AS quarters"),
            expr("regr_slope(y, x) AS slope"),
            expr("regr_intercept(y, x) AS intercept"),
            expr(f"if(min(y) < max(y), {r_squared_sql}, NULL) AS r_squared"),
            expr("min(x) < max(x) AS rate_varies"),
        )
        .filter("quarters >= 3 AND rate_varies")
        .drop("rate_varies")
    )
