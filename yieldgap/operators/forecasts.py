"""Operators on forecasts, keyed by vintage (the quarter they were made in) and target quarter (``yr_qtr``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, count_if, desc, expr, rank, when

from yieldgap.functions.periods import (
    is_year_end,
    quarter_label_to_year,
    quarter_label_to_ordinal,
)
from yieldgap.functions.valuation import unpivot_by_basis
from yieldgap.schemas import BASES, MEASURES, QUARTER_KEY, VINTAGE_KEY

FORWARD_QUARTERS = 4


def is_usable() -> Column:
    """Check that a forecast is complete and forward-looking. A null on either basis invalidates it for both."""
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in ("yr_qtr", "target_date", *MEASURES)
    )
    return expr(f"{not_null_sql} AND yr_qtr >= vintage")


def horizon() -> Column:
    """Return the number of calendar quarters from a forecast's vintage to its target."""
    return quarter_label_to_ordinal("yr_qtr") - quarter_label_to_ordinal("vintage")


def with_position(forecasts: DataFrame, keys: Sequence[str] = VINTAGE_KEY) -> DataFrame:
    """Add each usable target's zero-based ``position`` within its group, ignoring gaps. Unusable rows get null."""
    usable = is_usable()
    running_count = count_if(usable).over(Window.partitionBy(*keys).orderBy("yr_qtr"))
    return forecasts.withColumn(
        "position", when(usable, (running_count - 1).cast("int"))
    )


def get_forward_targets(
    estimates: DataFrame, quarters: int = FORWARD_QUARTERS
) -> DataFrame:
    """Return the earliest usable targets of each vintage, which may include the vintage quarter itself."""
    return with_position(estimates.filter(is_usable())).filter(f"position < {quarters}")


def forward_eps(
    forecasts: DataFrame,
    keys: Sequence[str] = VINTAGE_KEY,
    quarters: int = FORWARD_QUARTERS,
) -> DataFrame:
    """Sum the earliest usable targets of each group into ``fwd_op_eps`` and ``fwd_rep_eps``.

    ``first_target`` and ``last_target`` bound the summed range, which may contain gaps. A group with too few
    ``usable_targets`` is retained, with nulls in all four columns.
    """
    aggs = {
        f"fwd_{basis}_eps": f"sum(if(position < {quarters}, {basis}_eps, NULL))"
        for basis in BASES
    }
    aggs["first_target"] = "min(if(position = 0, yr_qtr, NULL))"
    aggs["last_target"] = f"min(if(position = {quarters - 1}, yr_qtr, NULL))"
    return (
        with_position(forecasts, keys)
        .groupBy(*keys)
        .agg(
            count("position").alias("usable_targets"),
            *(
                expr(f"if(count(position) >= {quarters}, {sql}, NULL) AS {name}")
                for name, sql in aggs.items()
            ),
        )
    )


def current_vintage(estimates: DataFrame) -> DataFrame:
    """Return the rows of each index's latest vintage. Each task drops older vintages before the shuffle."""
    vintage_rank = rank().over(Window.partitionBy("index_id").orderBy(desc("vintage")))
    return estimates.withColumn("age", vintage_rank).filter("age = 1").drop("age")


def get_calendar_year_forecasts(estimates: DataFrame) -> DataFrame:
    """Return the usable Q4 forecasts, whose 12-month EPS covers the ``target_year``."""
    return estimates.filter(is_usable() & is_year_end("yr_qtr")).withColumn(
        "target_year", quarter_label_to_year("yr_qtr")
    )


def compute_forecast_revisions(estimates: DataFrame) -> DataFrame:
    """Compute the change in each calendar-year forecast since the previous vintage and since the first."""
    window_sql = "OVER (PARTITION BY index_id, target_year, basis ORDER BY vintage)"
    first_forecast_sql = f"first(forecast) {window_sql}"
    return (
        get_calendar_year_forecasts(estimates)
        .select(
            "index_id",
            "target_year",
            "vintage",
            unpivot_by_basis(forecast="{}_eps_12m"),
        )
        .selectExpr(
            "index_id",
            "target_year",
            "basis",
            "vintage",
            "forecast",
            f"lag(vintage) {window_sql} AS prev_vintage",
            f"forecast - lag(forecast) {window_sql} AS revision",
            f"try_divide(forecast - {first_forecast_sql}, abs({first_forecast_sql})) * 100 AS drift_pct",
        )
    )


def with_outcomes(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left-join the actual earnings for each target quarter as ``op_actual`` and ``rep_actual``."""
    outcomes = actuals.selectExpr(
        *QUARTER_KEY, *(f"{basis}_eps AS {basis}_actual" for basis in BASES)
    )
    return forecasts.join(outcomes, QUARTER_KEY, "left")


def compute_errors_by_horizon(estimates: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute bias and accuracy metrics for quarterly forecasts by index, basis and horizon."""
    return (
        with_outcomes(estimates.filter(is_usable()), actuals)
        .select(
            "index_id",
            horizon().alias("horizon"),
            unpivot_by_basis(error="{0}_eps - {0}_actual"),
        )
        .filter("error IS NOT NULL")
        .groupBy("index_id", "basis", "horizon")
        .agg(
            expr("count(*) AS forecasts"),
            expr("count_if(error > 0) AS too_high"),
            expr("avg(error) AS mean_error"),
            expr("avg(abs(error)) AS mean_abs_error"),
            expr("sqrt(avg(error * error)) AS rmse"),
        )
    )
