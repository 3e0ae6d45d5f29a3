"""Process feed releases: lists of forecasts, quarters or sector years that were published together.

Releases can arrive late, out of order or more than once. Every selection is an aggregate over a total order,
so results do not depend on delivery order and the input does not need to be deduplicated first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lead,
    row_number,
    struct,
    when,
    zeroifnull,
)

from yieldgap.functions.periods import date_to_quarter_label
from yieldgap.operators.skew import ChunkedWindow, top_row_per_key
from yieldgap.schemas import VINTAGE_KEY

RECENCY_COLUMNS = ("file_date", "release_id")


def filter_valid_forecasts(releases: DataFrame) -> DataFrame:
    """Keep non-empty forecast releases that have an as-of date and no undated entries, and add their ``vintage``."""
    return releases.filter(_forecast_rejection_reason().isNull()).withColumn(
        "vintage", date_to_quarter_label("as_of")
    )


def invalid_forecasts(releases: DataFrame) -> DataFrame:
    """Return the invalid forecast releases, deduplicated, with all their columns and the rejection ``reason``."""
    return _filter_rejected(releases, _forecast_rejection_reason())


def filter_valid_history(releases: DataFrame) -> DataFrame:
    """Keep history releases that have at least one quarter and no undated quarters, and drop ``sector_rows``."""
    return releases.filter(
        _list_rejection_reason("quarter_rows.price_date").isNull()
    ).drop("sector_rows")


def invalid_history(releases: DataFrame) -> DataFrame:
    """Return the invalid history releases, deduplicated, with all their columns and the rejection ``reason``."""
    return _filter_rejected(releases, _list_rejection_reason("quarter_rows.price_date"))


def get_latest_releases(
    releases: DataFrame, keys: Sequence[str] = ("index_id",)
) -> DataFrame:
    """Return the release with the latest ``file_date`` for each key, breaking ties by highest ``release_id``."""
    return top_row_per_key(releases, keys, *RECENCY_COLUMNS)


def explode_forecasts(releases: DataFrame) -> DataFrame:
    """Explode to one row per release and target quarter, keeping the first entry for each quarter."""
    return _select_entry_per_quarter(releases, "forecasts", "target_date")


def explode_quarters(releases: DataFrame) -> DataFrame:
    """Explode to one row per release and quarter, preferring entries with earnings, then a price, then a later date."""
    priority_exprs = ("op_eps IS NOT NULL", "price IS NOT NULL", "price_date")
    return _select_entry_per_quarter(
        releases, "quarter_rows", "price_date", *priority_exprs
    )


def get_latest_release_quarters(releases: DataFrame) -> DataFrame:
    """Return the quarters from each index's latest valid history release."""
    return explode_quarters(
        get_latest_releases(filter_valid_history(releases.drop("arrived_at")))
    )


def get_latest_release_sector_years(releases: DataFrame) -> DataFrame:
    """Return the sector years with a complete key from each index's latest release that contains any."""
    has_complete_key = " AND ".join(
        f"entry.{name} IS NOT NULL"
        for name in ("yr", "sector", "sector_pos", "is_index")
    )
    filtered = releases.selectExpr(
        "index_id",
        *RECENCY_COLUMNS,
        f"filter(sector_rows, entry -> {has_complete_key}) AS sector_rows",
    )
    entries = _entries(
        get_latest_releases(filtered.filter("size(sector_rows) > 0")), "sector_rows"
    )
    return top_row_per_key(entries, ["index_id", "yr", "sector"], "-place").drop(
        "place"
    )


def build_vintage_history(releases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vintage's active release, so that past reports can be reproduced.

    A release becomes active on arrival if it is newer than all releases that arrived before it.
    """
    chunks = ChunkedWindow(VINTAGE_KEY, ["arrived_at", "release_id"])
    arrivals = chunks.split(
        filter_valid_forecasts(releases)
        .select(*VINTAGE_KEY, "arrived_at", *RECENCY_COLUMNS)
        .distinct()
    )
    recency_key = struct(*RECENCY_COLUMNS)
    versions = (
        chunks.carry(
            arrivals, newest_earlier=F.max(F.max(recency_key)).over(chunks.earlier)
        )
        .withColumn(
            "newest_so_far",
            greatest("newest_earlier", F.max(recency_key).over(chunks.within)),
        )
        .filter(recency_key == col("newest_so_far"))
    )
    return chunks.carry(
        versions,
        earlier_holders=F.sum(count("*")).over(chunks.earlier),
        next_arrival=F.min(F.min("arrived_at")).over(chunks.later),
    ).select(
        *VINTAGE_KEY,
        (zeroifnull("earlier_holders") + row_number().over(chunks.within))
        .cast("int")
        .alias("version_no"),
        "release_id",
        "file_date",
        col("arrived_at").alias("valid_from"),
        coalesce(lead("arrived_at").over(chunks.within), "next_arrival").alias(
            "valid_to"
        ),
    )


def _filter_rejected(releases: DataFrame, reason: Column) -> DataFrame:
    return (
        releases.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .dropDuplicates(["release_id"])
    )


def _forecast_rejection_reason() -> Column:
    return when(isnull("as_of"), "it has no as-of date").otherwise(
        _list_rejection_reason("forecasts.target_date")
    )


def _list_rejection_reason(dates_col: str) -> Column:
    return expr(
        f"""CASE WHEN coalesce(array_size({dates_col}), 0) = 0 THEN 'it has no entries'
                 WHEN exists({dates_col}, day -> day IS NULL) THEN 'an entry has no date' END"""
    )


def _entries(releases: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column, keeping the release's other columns and each entry's position as ``place``."""
    other_cols = [name for name in releases.columns if name != array_col]
    exploded = releases.selectExpr(
        *other_cols, f"posexplode({array_col}) AS (place, entry)"
    )
    return exploded.select(*other_cols, "place", "entry.*")


def _select_entry_per_quarter(
    releases: DataFrame, array_col: str, date_col: str, *priority_exprs: str
) -> DataFrame:
    entries = _entries(releases, array_col).withColumn(
        "yr_qtr", date_to_quarter_label(date_col)
    )
    # Grouping by all release columns lets Spark reuse the partitioning from the step that selected the releases.
    keys = [name for name in releases.columns if name != array_col]
    return top_row_per_key(entries, [*keys, "yr_qtr"], *priority_exprs, "-place").drop(
        "place"
    )
