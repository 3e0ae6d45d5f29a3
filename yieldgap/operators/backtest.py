"""Backtest of whether high equity premiums were followed by high returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when, zeroifnull

from yieldgap.functions.valuation import (
    round_for_comparison,
    equity_premium,
    percent_of,
    trailing_premium,
)
from yieldgap.operators.history import quarter_window, with_quarter_no
from yieldgap.operators.index_pages import with_forward_eps
from yieldgap.operators.skew import ChunkedWindow
from yieldgap.schemas import BASES

QUINTILES = 5
HOLDING_QUARTERS = 4
CROSS_SECTION = ["premium_kind", "yr_qtr"]


def with_forward_return(
    actuals: DataFrame, quarters: int = HOLDING_QUARTERS
) -> DataFrame:
    """Add ``later_return``: price change plus dividends over the next calendar ``quarters``, as a percentage of price.

    It is null unless the start and end prices are positive and every quarter in the period has a non-null dividend.
    """
    holding_window = quarter_window().rangeBetween(1, quarters)
    end_price = F.max("price").over(quarter_window().rangeBetween(quarters, quarters))
    is_valid = (
        (col("price") > 0)
        & (end_price > 0)
        & (F.count("div_ps").over(holding_window) == quarters)
    )
    gain = end_price - col("price") + F.sum("div_ps").over(holding_window)
    return with_quarter_no(actuals).withColumn(
        "later_return", when(is_valid, percent_of(gain, "price"))
    )


def compute_quintile_returns(actuals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Rank indices into quintiles per premium type and quarter, and compute each quintile's forward return.

    Quintiles use only point-in-time data, and tied premiums share a quintile. Ties are pre-aggregated, so they can
    be of any size, and the cumulative count over a quarter's distinct premiums is computed in chunks.
    """
    kinds = {"trailing": trailing_premium()} | {
        f"forward_{b}": equity_premium(col(f"fwd_{b}_eps")) for b in BASES
    }
    wide_df = with_forward_eps(with_forward_return(actuals), estimates).withColumns(
        kinds
    )
    long_df = wide_df.unpivot(
        ["yr_qtr", "later_return"], list(kinds), "premium_kind", "premium"
    ).dropna(subset="premium")
    levels = long_df.groupBy(
        *CROSS_SECTION, round_for_comparison("premium").alias("level")
    ).agg(
        F.count("*").alias("indices"),
        F.sum("premium").alias("premiums"),
        F.count("later_return").alias("with_return"),
        F.sum("later_return").alias("returns"),
    )

    chunks = ChunkedWindow(CROSS_SECTION, ["level"])
    count = F.sum(F.sum("indices"))
    num_lower = (
        zeroifnull("before") + F.sum("indices").over(chunks.within) - col("indices")
    )
    ranked = chunks.carry(
        chunks.split(levels),
        before=count.over(chunks.earlier),
        total=count.over(chunks.group),
    )
    ranked = ranked.withColumn("lower", num_lower)
    quintiles = ranked.groupBy(
        *CROSS_SECTION, expr(f"int(1 + {QUINTILES} * lower DIV total) AS quintile")
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("indices", "premiums", "with_return", "returns")
        )
    )

    market_window = Window.partitionBy(*CROSS_SECTION)
    mean_return = try_divide("returns", "with_return")
    market_return = try_divide(
        F.sum("returns").over(market_window), F.sum("with_return").over(market_window)
    )
    return quintiles.select(
        *CROSS_SECTION,
        "quintile",
        "indices",
        (col("premiums") / col("indices")).alias("mean_premium"),
        "with_return",
        mean_return.alias("mean_return"),
        (mean_return - market_return).alias("relative_return"),
    )
