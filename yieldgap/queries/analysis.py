"""Analytical queries on forecasts, premiums and sectors that the report pages do not cover."""

from pyspark.sql import DataFrame, SparkSession

from yieldgap.functions.periods import quarter_label_to_ordinal
from yieldgap.operators import backtest, forecasts, history, premium, sector_trends
from yieldgap.sources.dataset import read_table, read_tables


def forward_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the next four forecast quarters of each vintage and flag whether they are consecutive."""
    forward_eps_df = forecasts.forward_eps(read_table(spark, data_dir, "estimates"))
    is_consecutive = (
        quarter_label_to_ordinal("last_target") - quarter_label_to_ordinal("vintage")
        == forecasts.FORWARD_QUARTERS - 1
    )
    return forward_eps_df.withColumn("consecutive", is_consecutive).withColumnRenamed(
        "last_target", "fourth_target"
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast bias and accuracy per index and horizon."""
    return forecasts.compute_errors_by_horizon(
        *read_tables(spark, data_dir, "estimates", "actuals")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revisions to each calendar year's earnings forecast between vintages."""
    return forecasts.compute_forecast_revisions(
        read_table(spark, data_dir, "estimates")
    )


def daily_forward_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward equity premium for each quote date, using the latest forecasts as of that date."""
    return premium.compute_daily_premiums(
        *read_tables(spark, data_dir, "rates", "forecast_releases")
    )


def premium_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank indices by forward operating premium within each quarter."""
    return premium.rank_by_premium(
        *read_tables(spark, data_dir, "actuals", "estimates")
    )


def premium_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which the trailing premium stayed below 2 points, above 4, or in between."""
    return premium.find_premium_regimes(read_table(spark, data_dir, "actuals"))


def premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the trailing premium across all indices for each quarter."""
    return premium.compute_premium_quantiles(read_table(spark, data_dir, "actuals"))


def realized_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quarter's forward premium with its realized premium."""
    return premium.compute_realized_premiums(
        *read_tables(spark, data_dir, "actuals", "estimates")
    )


def premium_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group indices into premium quintiles per quarter and compute each quintile's one-year forward return."""
    return backtest.compute_quintile_returns(
        *read_tables(spark, data_dir, "actuals", "estimates")
    )


def return_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's price return into earnings growth and change in P/E."""
    return history.decompose_returns(read_table(spark, data_dir, "actuals"))


def fundamental_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dividend yield and payout, price-to-sales, price-to-book and capex ratios per finalized quarter."""
    return history.fundamental_ratios(read_table(spark, data_dir, "actuals"))


def yield_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each index's trailing earnings yield on the real rate."""
    return history.regress_yield_on_rate(read_table(spark, data_dir, "actuals"))


def sector_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's earnings concentration and year-over-year change in sector mix."""
    return sector_trends.compute_share_shift(read_table(spark, data_dir, "sectors"))


def sector_pe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles of each sector's operating P/E across all indices."""
    return sector_trends.compute_pe_quartiles(read_table(spark, data_dir, "sectors"))
