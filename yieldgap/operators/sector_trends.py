"""Sector statistics over time and across indices, supplementing the report pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from yieldgap.operators.sector_pages import filter_reported_sectors
from yieldgap.schemas import YEAR_KEY


def compute_share_shift(sectors: DataFrame) -> DataFrame:
    """Compute the concentration of each year's positive earnings and the year-over-year shift in sector mix.

    Shares sum to one in both years, so the total gain equals half the total absolute change. Sectors
    that dropped out contribute no gain and therefore need no row.
    """
    prior_year_window = "(PARTITION BY index_id, sector ORDER BY yr RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    yearly_stats = (
        filter_reported_sectors(sectors)
        .filter("op_eps > 0")
        .repartition("index_id")
        .selectExpr(
            "*", "op_eps / sum(op_eps) OVER (PARTITION BY index_id, yr) AS share"
        )
        .selectExpr(
            "*", f"coalesce(max(share) OVER {prior_year_window}, 0) AS share_before"
        )
        .groupBy(*YEAR_KEY)
        .agg(
            expr("sum(share * share) AS concentration"),
            expr("min(struct(-op_eps, sector_pos, sector)).sector AS top_sector"),
            expr("max(share) AS top_share"),
            expr("sum(greatest(share - share_before, 0)) AS mix_shift"),
        )
    )
    has_prior_year = "lag(yr) OVER (PARTITION BY index_id ORDER BY yr) = yr - 1"
    return yearly_stats.withColumn(
        "mix_shift", expr(f"if({has_prior_year}, mix_shift, NULL)")
    )


def compute_pe_quartiles(sectors: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the quartiles of each sector's operating P/E across indices, per year and over ``all`` years.

    The quartiles are approximated with mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    return (
        filter_reported_sectors(sectors)
        .filter("op_pe IS NOT NULL")
        .selectExpr("sector", "op_pe", "explode(array(string(yr), 'all')) AS period")
        .groupBy("sector", "period")
        .agg(
            count("*").alias("observations"),
            percentile_approx("op_pe", [0.25, 0.5, 0.75], accuracy).alias("p"),
        )
        .selectExpr(
            "sector",
            "period",
            "observations",
            "p[0] AS p25",
            "p[1] AS p50",
            "p[2] AS p75",
        )
    )
