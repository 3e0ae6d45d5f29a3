"""Select the quarters, sector years and vintages to merge from an old store into the live store.

Each is merged in full or not at all. Data present in only one store is kept, and ties go to the live store, so the
merge is idempotent. Manifest arguments must already be parsed, and unparseable manifests are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from yieldgap.operators import ledger
from yieldgap.operators.merge import IS_FINAL_QUARTER, IS_FINAL_YEAR
from yieldgap.schemas import QUARTER_KEY, VINTAGE_KEY, YEAR_KEY


def find_indices_newer_in_old_store(
    live_manifests: DataFrame, old_manifests: DataFrame
) -> DataFrame:
    """Find indices for which the old store has loaded a newer file than any loaded by the live store."""
    live_latest = ledger.summarize_manifests(live_manifests).selectExpr(
        "index_id", "newest_used AS live"
    )
    summaries = ledger.summarize_manifests(old_manifests).join(
        live_latest, "index_id", "left"
    )
    return summaries.filter(
        "newest_used IS NOT NULL AND (live IS NULL OR newest_used > live)"
    ).select("index_id")


def select_quarters_to_merge(
    live_df: DataFrame, old_df: DataFrame, newer_indices: DataFrame
) -> DataFrame:
    """Select the old quarters that are missing from the live store or should replace an open live quarter.

    An open quarter is replaced if the old one is final or its index is in ``newer_indices``.
    """
    return _select_periods_to_merge(
        live_df, old_df, newer_indices, QUARTER_KEY, IS_FINAL_QUARTER
    )


def select_years_to_merge(
    live_df: DataFrame, old_df: DataFrame, newer_indices: DataFrame
) -> DataFrame:
    """Select the rows of the old sector years to merge, using the same rule as :func:`select_quarters_to_merge`."""
    return _select_periods_to_merge(
        live_df, old_df, newer_indices, YEAR_KEY, IS_FINAL_YEAR
    )


def select_vintages_to_merge(
    live_df: DataFrame,
    live_sources: DataFrame,
    live_manifests: DataFrame,
    old_df: DataFrame,
    old_manifests: DataFrame,
) -> DataFrame:
    """Select the old vintages that the live store lacks or loaded from an older file.

    Adds ``source_file`` and ``file_date``. An old vintage's source is the latest file its store used in that quarter.
    The same applies to a live vintage with no entry in ``live_sources``. The live vintage is kept if either source is
    unknown, or if it comes from a release with the same date.
    """
    recency_key = "struct(file_date, source_file IS NULL AS is_release, source_file)"
    live_vintages = (
        live_df.select(*VINTAGE_KEY)
        .distinct()
        .join(
            live_sources.selectExpr(*VINTAGE_KEY, f"{recency_key} AS holder"),
            VINTAGE_KEY,
            "left",
        )
        .join(
            _latest_file_per_vintage(live_manifests).selectExpr(
                *VINTAGE_KEY, f"{recency_key} AS used"
            ),
            VINTAGE_KEY,
            "left",
        )
        .selectExpr(*VINTAGE_KEY, "true AS is_live", "coalesce(holder, used) AS rival")
    )
    candidates = old_df.join(
        _latest_file_per_vintage(old_manifests), VINTAGE_KEY, "left"
    ).join(live_vintages, VINTAGE_KEY, "left")
    return candidates.filter(f"is_live IS NULL OR {recency_key} > rival").drop(
        "is_live", "rival"
    )


def _select_periods_to_merge(
    live_df: DataFrame,
    old_df: DataFrame,
    newer_indices: DataFrame,
    keys: list[str],
    is_final: str,
) -> DataFrame:
    live_status = live_df.groupBy(*keys).agg(expr(f"bool_or({is_final}) AS live_final"))
    candidates = old_df.selectExpr(
        "*", f"bool_or({is_final}) OVER (PARTITION BY {', '.join(keys)}) AS old_final"
    )
    joined = candidates.join(live_status, keys, "left").join(
        newer_indices.withColumn("fresher", lit(True)), "index_id", "left"
    )
    return joined.filter(
        "live_final IS NULL OR NOT live_final AND (old_final OR fresher)"
    ).select(old_df.columns)


def _latest_file_per_vintage(manifests: DataFrame) -> DataFrame:
    latest_files = ledger.get_latest_file_per_quarter(ledger.used_files(manifests))
    return latest_files.withColumnsRenamed(
        {"yr_qtr": "vintage", "file_name": "source_file"}
    )
