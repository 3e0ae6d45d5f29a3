"""Data quality checks on the stored tables: coverage, completeness and consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lag, row_number

from yieldgap.functions.periods import ordinal_to_quarter_label
from yieldgap.functions.valuation import round_for_comparison, unpivot_by_basis
from yieldgap.operators import ledger, rates
from yieldgap.operators.history import (
    quarter_window,
    trailing_year_sum,
    with_quarter_no,
)
from yieldgap.operators.merge import IS_FINAL_QUARTER, IS_FINAL_YEAR, IS_OPEN_QUARTER
from yieldgap.schemas import BASES, QUARTER_KEY, QUARTER_METRICS

# Maximum combined rounding error of five values that are each rounded to the cent.
CENT_TOLERANCE = 0.025


def compute_coverage(
    actuals: DataFrame, estimates: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Summarize the history, forecast and sector-year coverage of each index present in any of the tables."""
    last_final = f"max(if({IS_FINAL_QUARTER}, struct(yr_qtr, price), NULL))"
    quarter_stats = actuals.groupBy("index_id").agg(
        expr(f"count_if({IS_FINAL_QUARTER}) AS final_quarters"),
        expr(f"count_if({IS_OPEN_QUARTER}) AS open_quarters"),
        expr(f"{last_final}.yr_qtr AS last_final_quarter"),
        expr(f"{last_final}.price AS last_final_price"),
    )
    vintage_stats = estimates.groupBy("index_id").agg(
        count_distinct("vintage").alias("vintages"),
        F.max("vintage").alias("current_vintage"),
    )
    year_stats = sectors.groupBy("index_id").agg(
        expr(f"count_if({IS_FINAL_YEAR}) AS final_years"),
        expr(f"max(if({IS_FINAL_YEAR}, yr, NULL)) AS latest_actual_year"),
    )
    coverage = quarter_stats.join(vintage_stats, "index_id", "full").join(
        year_stats, "index_id", "full"
    )
    return coverage.fillna(
        0, ["final_quarters", "open_quarters", "vintages", "final_years"]
    )


def find_missing_vintages(manifests: DataFrame, estimates: DataFrame) -> DataFrame:
    """Find quarters that a manifest records as loaded but that have no stored forecast.

    This happens when a file's name refers to one quarter and its as-of date falls in the previous one.
    """
    latest_files = ledger.get_latest_file_per_quarter(
        ledger.used_files(manifests)
    ).selectExpr(
        *QUARTER_KEY,
        "file_name",
        "yr_qtr = max(yr_qtr) OVER (PARTITION BY index_id) AS is_current",
    )
    return latest_files.join(
        estimates.selectExpr("index_id", "vintage AS yr_qtr").distinct(),
        QUARTER_KEY,
        "left_anti",
    )


def find_ignored_revisions(
    actuals: DataFrame, released_quarters: DataFrame
) -> DataFrame:
    """Find values that a release revises or fills in for quarters that are already final in the store."""
    stored = actuals.filter(IS_FINAL_QUARTER).alias("stored")
    released = released_quarters.filter(IS_FINAL_QUARTER).alias("released")
    stack_args = ", ".join(
        f"'{metric}', stored.{metric}, released.{metric}" for metric in QUARTER_METRICS
    )
    return (
        stored.join(released, QUARTER_KEY)
        .selectExpr(
            *QUARTER_KEY,
            "release_id",
            f"stack({len(QUARTER_METRICS)}, {stack_args}) AS (figure, stored_value, released_value)",
        )
        .filter(
            "released_value IS NOT NULL AND stored_value IS DISTINCT FROM released_value"
        )
        .select(*QUARTER_KEY, "figure", "release_id", "stored_value", "released_value")
        .withColumn(
            "change_kind", expr("if(stored_value IS NULL, 'filled', 'revised')")
        )
    )


def find_history_gaps(actuals: DataFrame) -> DataFrame:
    """Find each run of quarters without earnings between two final quarters, and count how many have a row."""

    def gap_size(col_name: str) -> Column:
        return col(col_name) - lag(col_name).over(quarter_window()) - 1

    return (
        with_quarter_no(actuals)
        .withColumn("row_no", row_number().over(quarter_window()).cast("long"))
        .filter(IS_FINAL_QUARTER)
        .withColumns(
            {"quarters": gap_size("quarter_no"), "open_rows": gap_size("row_no")}
        )
        .filter("quarters > 0")
        .select(
            "index_id",
            ordinal_to_quarter_label(expr("quarter_no - quarters")).alias(
                "first_quarter"
            ),
            ordinal_to_quarter_label(expr("quarter_no - 1")).alias("last_quarter"),
            "quarters",
            "open_rows",
        )
    )


def find_trailing_eps_mismatches(
    actuals: DataFrame, tolerance: float = CENT_TOLERANCE
) -> DataFrame:
    """Find quarters whose published 12-month EPS differs from the trailing four-quarter sum beyond ``tolerance``."""
    return (
        with_quarter_no(actuals)
        .withColumns(
            {f"{basis}_summed": trailing_year_sum(f"{basis}_eps") for basis in BASES}
        )
        .select(
            *QUARTER_KEY,
            unpivot_by_basis(stated_12m="{}_eps_12m", summed_12m="{}_summed"),
        )
        .withColumn("difference", expr("stated_12m - summed_12m"))
        .filter(round_for_comparison(F.abs("difference")) > tolerance)
    )


def reconcile_rates(actuals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare each stored rate (the last of its quarter) with the rate quoted as of the price date."""
    deduped_quotes = rates.deduplicate_quotes(quotes).withColumnRenamed(
        "real_int_rate", "quoted_rate"
    )
    prices = actuals.select(*QUARTER_KEY, "price_date", "real_int_rate")
    return rates.as_of_join(
        prices,
        "price_date",
        deduped_quotes.filter("quoted_rate IS NOT NULL"),
        "rate_date",
    ).selectExpr(
        *QUARTER_KEY,
        "price_date",
        "rate_date",
        "quoted_rate",
        "datediff(price_date, rate_date) AS age_days",
        "real_int_rate - quoted_rate AS rate_gap",
    )
