"""Index-level valuation tables for report pages 0 to 3.

All four limit history to vintage quarters (those in which forecasts were made) and retain quarters with null values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from yieldgap.functions import valuation
from yieldgap.functions.periods import is_year_end
from yieldgap.functions.valuation import unpivot_by_basis
from yieldgap.operators import forecasts
from yieldgap.schemas import BASES, QUARTER_KEY

ANNUAL_PRICE_GROWTH = 0.05
FORECAST_ALIASES = [f"{basis}_eps_12m AS {basis}_forecast" for basis in BASES]


def get_vintage_quarters(actuals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Filter ``actuals`` to the quarters that have a forecast vintage for the same index."""
    vintages = estimates.selectExpr("index_id", "vintage AS yr_qtr").distinct()
    return actuals.join(vintages, QUARTER_KEY, "left_semi")


def forecast_vs_actual(actuals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Build page 0: each quarter's calendar-year earnings forecasts, with actual earnings at year end."""
    annual_forecasts = forecasts.get_calendar_year_forecasts(estimates).selectExpr(
        "index_id", "vintage AS yr_qtr", "target_year", *FORECAST_ALIASES
    )
    return (
        get_vintage_quarters(actuals, estimates)
        .join(annual_forecasts, QUARTER_KEY, "left")
        .select(
            *QUARTER_KEY,
            "target_year",
            unpivot_by_basis(forecast="{}_forecast", eps="{}_eps_12m"),
        )
        .withColumn("actual", when(is_year_end("yr_qtr"), col("eps")))
        .select(*QUARTER_KEY, "basis", "target_year", "forecast", "actual")
    )


def pivot_by_target_year(page: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot page 0 for charting, with a column such as ``y2025`` for each of ``years``."""
    year_cols = (
        expr(f"max(if(target_year = {year}, forecast, NULL)) AS y{year}")
        for year in years
    )
    return page.groupBy(*QUARTER_KEY, "basis").agg(
        F.max("actual").alias("actual"), *year_cols
    )


def price_scenarios(
    actuals: DataFrame, estimates: DataFrame, annual_growth: float = ANNUAL_PRICE_GROWTH
) -> DataFrame:
    """Build one time series per basis from the vintage quarters and the current vintage's usable targets.

    ``base_price`` is the price in the last vintage quarter with earnings, not the latest price.
    ``growing_price`` equals it at the first target and compounds by one quarter for each subsequent target.
    """
    targets = (
        forecasts.with_position(forecasts.current_vintage(estimates))
        .filter("position IS NOT NULL")
        .selectExpr(*QUARTER_KEY, "position", *FORECAST_ALIASES)
    )
    base_price_sql = "max_by(price, if(eps IS NULL, NULL, yr_qtr)) OVER (PARTITION BY index_id, basis)"
    return (
        get_vintage_quarters(actuals, estimates)
        .join(targets, QUARTER_KEY, "full")
        .select(
            *QUARTER_KEY,
            "price",
            "position",
            unpivot_by_basis(eps="{}_eps_12m", forecast="{}_forecast"),
        )
        .withColumn("base_price", expr(base_price_sql))
        .withColumn(
            "growing_price",
            col("base_price") * valuation.growth_factor(annual_growth, col("position")),
        )
    )


def pe_scenarios(
    actuals: DataFrame, estimates: DataFrame, annual_growth: float = ANNUAL_PRICE_GROWTH
) -> DataFrame:
    """Build page 1: trailing P/E, projected from the current forecasts at both a constant and a growing price."""
    return price_scenarios(actuals, estimates, annual_growth).selectExpr(
        *QUARTER_KEY,
        "basis",
        "try_divide(price, eps) AS pe",
        "try_divide(base_price, forecast) AS fixed_pe",
        "try_divide(growing_price, forecast) AS growing_pe",
    )


def margin_quality_premium(actuals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Build page 2: operating margin, earnings quality and trailing equity premium, all in percent."""
    return get_vintage_quarters(actuals, estimates).select(
        *QUARTER_KEY,
        expr("op_margin * 100 AS margin"),
        valuation.earnings_quality().alias("quality"),
        valuation.trailing_premium().alias("premium"),
    )


def with_forward_eps(actuals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Join each quarter to the forward EPS forecast in that quarter, dropping quarters with no vintage."""
    return actuals.join(
        forecasts.forward_eps(estimates).withColumnRenamed("vintage", "yr_qtr"),
        QUARTER_KEY,
    )


def forward_premium(actuals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Build page 3: the spread of the forward earnings yield over the real rate in each quarter."""
    return (
        with_forward_eps(actuals, estimates)
        .select(
            *QUARTER_KEY, "price", "real_int_rate", unpivot_by_basis(eps="fwd_{}_eps")
        )
        .select(
            *QUARTER_KEY,
            "basis",
            *valuation.yield_and_premium(col("eps")),
            "real_int_rate",
        )
    )


def premiums(actuals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return the trailing (page 2) and forward (page 3) premiums in one row per vintage quarter."""
    forward_premiums = {
        basis: valuation.equity_premium(col(f"fwd_{basis}_eps")) for basis in BASES
    }
    return with_forward_eps(actuals, estimates).select(
        *QUARTER_KEY,
        valuation.trailing_premium().alias("trailing_premium"),
        *(
            premium.alias(f"forward_{basis}_premium")
            for basis, premium in forward_premiums.items()
        ),
    )
