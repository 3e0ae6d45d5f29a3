"""Equity premium analytics outside the report pages: daily, per workbook, realized and across indices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    percentile_approx,
    rank,
    row_number,
    struct,
    when,
    zeroifnull,
)

from yieldgap.functions.valuation import (
    round_for_comparison,
    equity_premium,
    unpivot_by_basis,
    trailing_premium,
    yield_and_premium,
)
from yieldgap.operators import blocks, forecasts, rates, releases
from yieldgap.operators.forecasts import FORWARD_QUARTERS
from yieldgap.operators.history import quarter_window, with_quarter_no
from yieldgap.operators.index_pages import with_forward_eps
from yieldgap.operators.skew import ChunkedWindow, top_row_per_key, skew_aware_join
from yieldgap.schemas import BASES, FILE_KEY, QUARTER_KEY, VINTAGE_KEY

# Thresholds drawn as reference lines on the premium charts, in percentage points.
LOW_PREMIUM = 2
HIGH_PREMIUM = 4


def compute_workbook_premiums(
    rows: DataFrame, outlines: DataFrame, quarter_rates: DataFrame
) -> DataFrame:
    """Compute the forward premium implied by each valid workbook on its as-of date, on both earnings bases."""
    valid_workbooks = outlines.filter("problem IS NULL").select(
        *FILE_KEY, "as_of", "vintage"
    )
    prices = (
        blocks.extract_spot_prices(rows)
        .filter("spot_no = 1")
        .select(*FILE_KEY, "price")
    )
    forward_eps = forecasts.forward_eps(
        blocks.get_first_row_per_quarter(blocks.forecast_rows(rows)), FILE_KEY
    )
    vintage_rates = quarter_rates.selectExpr(
        "index_id", "yr_qtr AS vintage", "real_int_rate"
    )
    return (
        skew_aware_join(
            valid_workbooks.join(prices, FILE_KEY).join(forward_eps, FILE_KEY),
            vintage_rates,
            VINTAGE_KEY,
        )
        .select("*", unpivot_by_basis(forward_eps="fwd_{}_eps"))
        .select(
            *FILE_KEY,
            "basis",
            "as_of",
            "vintage",
            "price",
            "forward_eps",
            "real_int_rate",
        )
        .select("*", *yield_and_premium(col("forward_eps")))
    )


def compute_release_forward_eps(valid_releases: DataFrame) -> DataFrame:
    """Replace each release's ``forecasts`` array with its ``fwd_op_eps``. Releases must be valid and deduplicated."""
    keys = [name for name in valid_releases.columns if name != "forecasts"]
    return forecasts.forward_eps(
        releases.explode_forecasts(valid_releases), keys
    ).select(*keys, "fwd_op_eps")


def compute_daily_premiums(
    quotes: DataFrame, forecast_releases: DataFrame
) -> DataFrame:
    """Compute the forward operating premium for each quote date, using the latest release as of that date."""
    valid_releases = releases.filter_valid_forecasts(forecast_releases).drop(
        "file_date", "arrived_at"
    )
    forward_eps = compute_release_forward_eps(
        top_row_per_key(valid_releases, ["index_id", "as_of"], "release_id")
    )
    return rates.as_of_join(
        rates.deduplicate_quotes(quotes), "rate_date", forward_eps, "as_of"
    ).select(
        "index_id",
        "rate_date",
        "release_id",
        "real_int_rate",
        *yield_and_premium(col("fwd_op_eps")),
    )


def compute_realized_premiums(actuals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each vintage's forward premium and its realized premium, based on the earnings published later."""
    eps_totals = (
        forecasts.with_outcomes(forecasts.get_forward_targets(estimates), actuals)
        .groupBy(*VINTAGE_KEY)
        .agg(
            *(F.sum(f"{basis}_eps").alias(f"{basis}_forward") for basis in BASES),
            *(F.sum(f"{basis}_actual").alias(f"{basis}_realized") for basis in BASES),
            *(count(f"{basis}_actual").alias(f"{basis}_published") for basis in BASES),
        )
    )
    return (
        eps_totals.join(
            actuals.selectExpr(
                "index_id", "yr_qtr AS vintage", "price", "real_int_rate"
            ),
            VINTAGE_KEY,
        )
        .select(
            "*",
            unpivot_by_basis(
                forward_eps="{}_forward",
                realized_eps="{}_realized",
                published="{}_published",
            ),
        )
        .filter(f"published = {FORWARD_QUARTERS}")
        .select(
            *VINTAGE_KEY,
            "basis",
            "forward_eps",
            "realized_eps",
            equity_premium(col("forward_eps")).alias("forward_premium"),
            equity_premium(col("realized_eps")).alias("realized_premium"),
        )
    )


def rank_by_premium(actuals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Rank all indices in each quarter by forward operating premium, with the change from the previous quarter.

    A quarter's partition contains every index, so it is ranked in chunks. A tie that spans chunk boundaries
    keeps the rank of its first row.
    """
    premiums = (
        with_forward_eps(actuals, estimates)
        .select(*QUARTER_KEY, equity_premium(col("fwd_op_eps")).alias("equity_premium"))
        .filter("equity_premium IS NOT NULL")
        .withColumn("level", round_for_comparison("equity_premium"))
    )
    chunks = ChunkedWindow(["yr_qtr"], [desc("level"), "index_id"])
    provisional_ranks = chunks.carry(
        chunks.split(premiums),
        ahead=F.sum(count("*")).over(chunks.earlier),
        ranked=F.sum(count("*")).over(chunks.group),
    ).withColumn(
        "place", zeroifnull("ahead") + rank().over(chunks.within.orderBy(desc("level")))
    )
    ranked = chunks.carry(
        provisional_ranks,
        lowest=F.min(F.min(struct("level", "place"))).over(chunks.earlier),
    ).withColumn("premium_rank", expr("if(level = lowest.level, lowest.place, place)"))
    previous_rank = F.max("premium_rank").over(quarter_window().rangeBetween(-1, -1))
    return with_quarter_no(ranked).select(
        "yr_qtr",
        "index_id",
        "equity_premium",
        "premium_rank",
        "ranked",
        (previous_rank - col("premium_rank")).alias("rank_change"),
    )


def find_premium_regimes(
    actuals: DataFrame, low: float = LOW_PREMIUM, high: float = HIGH_PREMIUM
) -> DataFrame:
    """Find runs of consecutive quarters with an index's trailing premium below, between or above the thresholds."""
    rounded_premium = round_for_comparison("premium")
    return (
        with_quarter_no(_get_trailing_premiums(actuals))
        .withColumn(
            "band",
            when(rounded_premium < low, "low")
            .when(rounded_premium > high, "high")
            .otherwise("middle"),
        )
        .withColumn(
            "spell", col("quarter_no") - row_number().over(quarter_window("band"))
        )
        .groupBy("index_id", "band", "spell")
        .agg(
            expr("min(yr_qtr) AS first_quarter"),
            expr("max(yr_qtr) AS last_quarter"),
            expr("count(*) AS quarters"),
            expr("min(premium) AS min_premium"),
            expr("max(premium) AS max_premium"),
        )
        .select(
            "index_id",
            "first_quarter",
            "last_quarter",
            "band",
            "quarters",
            "min_premium",
            "max_premium",
        )
    )


def compute_premium_quantiles(actuals: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of the trailing premium across all indices, per quarter.

    The percentiles are approximated from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    return (
        _get_trailing_premiums(actuals)
        .groupBy("yr_qtr")
        .agg(
            count("*").alias("indices"),
            percentile_approx("premium", [0.1, 0.5, 0.9], accuracy).alias("p"),
        )
        .selectExpr("yr_qtr", "indices", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90")
    )


def _get_trailing_premiums(actuals: DataFrame) -> DataFrame:
    return actuals.select(*QUARTER_KEY, trailing_premium().alias("premium")).filter(
        "premium IS NOT NULL"
    )
