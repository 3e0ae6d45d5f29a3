"""Classify inbox files to determine how a refresh handles each one."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when

from yieldgap.layout import NamingConvention
from yieldgap.operators import ledger
from yieldgap.operators.merge import count_final_quarters
from yieldgap.operators.skew import skew_aware_join
from yieldgap.schemas import FILE_KEY


class FileStatus(StrEnum):
    """The processing outcome of a file. The first matching status takes precedence."""

    RATES = "rates"  # the index's rate workbook
    IGNORED = "ignored"  # not an earnings file
    HALTED = "halted"  # blocked until its index has a valid rate workbook and a parseable manifest
    SEEN = "seen"  # recorded by an earlier refresh
    REJECTED = "rejected"  # invalid, or would overwrite a longer history
    READ = "read"  # the latest valid file of its quarter
    STALE = "stale"  # valid, but superseded by a newer file in its quarter


# Files with these statuses are recorded in the manifest.
RECORDED_STATUSES = (FileStatus.REJECTED, FileStatus.READ, FileStatus.STALE)
# A rate workbook is edited in place, so these columns identify its version.
RATE_VERSION_KEYS = ["index_id", "size_bytes", "modified"]


def status_in(*statuses: FileStatus) -> Column:
    return col("status").isin([status.value for status in statuses])


def mark_seen(files: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Add a ``seen`` flag that is true for files recorded by an earlier refresh."""
    return files.join(
        seen_files.withColumn("seen", lit(True)), FILE_KEY, "left"
    ).fillna({"seen": False})


def attach_previous_rate_checks(
    files: DataFrame,
    previous_checks: DataFrame,
    manifests: DataFrame,
    naming: NamingConvention,
) -> DataFrame:
    """Join each rate workbook to its manifest summary and, if it is ``unchanged``, its previous ``rate_problem``."""
    flagged_checks = previous_checks.withColumn("unchanged", lit(True))
    return (
        files.filter(naming.is_rates())
        .select(*RATE_VERSION_KEYS)
        .join(flagged_checks, RATE_VERSION_KEYS, "left")
        .join(ledger.summarize_manifests(manifests), "index_id", "left")
        .fillna({"unchanged": False})
    )


def select_files_to_decode(
    files: DataFrame, rate_files: DataFrame, naming: NamingConvention
) -> DataFrame:
    """Select the unseen earnings files of indices that are not known to be halted.

    Also includes the rate workbooks for those files, and every rate workbook that has changed.
    """
    eligible_indices = rate_files.filter("rate_problem IS NULL AND parses IS NOT FALSE")
    new_files = files.filter(naming.is_earnings() & ~col("seen")).join(
        eligible_indices, "index_id", "left_semi"
    )
    affected_indices = (
        new_files.select("index_id")
        .union(rate_files.filter("NOT unchanged").select("index_id"))
        .distinct()
    )
    return new_files.union(
        files.filter(naming.is_rates()).join(affected_indices, "index_id", "left_semi")
    )


def build_index_states(
    rate_files: DataFrame,
    open_errors: DataFrame,
    quarter_rates: DataFrame,
    actuals: DataFrame,
) -> DataFrame:
    """Return any ``halt`` reason and the baseline for validating new files, for each index with a rate workbook."""
    date_checks = quarter_rates.groupBy("index_id").agg(
        expr("bool_and(yr_qtr IS NOT NULL) AS all_dated")
    )
    problem = """CASE WHEN unchanged THEN rate_problem
                      WHEN open_error IS NOT NULL THEN 'the rate workbook does not open: ' || open_error
                      WHEN all_dated IS NULL THEN 'the rate workbook has no rates'
                      WHEN NOT all_dated THEN 'the rate workbook has a row without a date' END"""
    return (
        rate_files.join(open_errors, "index_id", "left")
        .join(date_checks, "index_id", "left")
        .join(count_final_quarters(actuals), "index_id", "left")
        .selectExpr(
            *RATE_VERSION_KEYS,
            "unchanged",
            f"{problem} AS rate_problem",
            "parses",
            "newest_used",
            "final_quarters",
        )
        .withColumn(
            "halt", expr("if(NOT parses, 'the manifest does not parse', rate_problem)")
        )
    )


def validate_files(
    files: DataFrame,
    workbook_summaries: DataFrame,
    index_states: DataFrame,
    naming: NamingConvention,
) -> DataFrame:
    """Validate each file independently and assign its ``status`` and any ``reason``. Valid new files start as stale.

    ``files`` must have the columns ``seen`` and ``open_error``.
    """
    summaries = workbook_summaries.select(
        *FILE_KEY, "problem", "vintage", "history_rows", "margins_row"
    )
    halt_reason = expr("if(has_rates, halt, 'there is no rate workbook')")
    reject_reason = expr(
        f"""CASE WHEN open_error IS NOT NULL THEN 'it does not open: ' || open_error
                 WHEN problem IS NOT NULL THEN problem
                 WHEN history_rows IS NULL THEN 'it has no cells'
                 WHEN history_rows < final_quarters AND (newest_used IS NULL OR {ledger.RECENCY_KEY_EXPR} > newest_used)
                 THEN format_string('it has %d history rows for %d final quarters', history_rows, final_quarters)
            END"""
    )
    status = (
        when(naming.is_rates(), FileStatus.RATES.value)
        .when(~naming.is_earnings(), FileStatus.IGNORED.value)
        .when(halt_reason.isNotNull(), FileStatus.HALTED.value)
        .when(col("seen"), FileStatus.SEEN.value)
        .when(reject_reason.isNotNull(), FileStatus.REJECTED.value)
        .otherwise(FileStatus.STALE.value)
    )
    reason = when(status_in(FileStatus.RATES, FileStatus.HALTED), halt_reason).when(
        status_in(FileStatus.REJECTED), reject_reason
    )
    index_states = index_states.selectExpr(
        "index_id", "true AS has_rates", "halt", "newest_used", "final_quarters"
    )
    enriched = skew_aware_join(
        ledger.with_file_date(files).join(summaries, FILE_KEY, "left"),
        index_states,
        ["index_id"],
    )
    return enriched.withColumn("status", status).withColumn("reason", reason)


def select_latest_valid_files(validated: DataFrame, manifests: DataFrame) -> DataFrame:
    """Mark each quarter's latest valid file as read, and flag the source of the history with ``gives_history``.

    Invalid files are filtered out before ranking, so they never supersede a valid file.
    """
    latest_files = ledger.find_superseding_files(
        validated.filter(status_in(FileStatus.STALE)), manifests
    ).select(*FILE_KEY, "is_newest")
    return validated.join(latest_files, FILE_KEY, "left").withColumns(
        {
            "status": expr(f"if(is_newest IS NULL, status, '{FileStatus.READ}')"),
            "gives_history": expr("is_newest IS TRUE"),
        }
    )


def skipped_indices(outcomes: DataFrame) -> DataFrame:
    """Return the indices that were halted or had no usable earnings file, each with its ``reason``."""
    halt_reason = F.max(
        when(status_in(FileStatus.RATES, FileStatus.HALTED), col("reason"))
    )
    indices = outcomes.groupBy("index_id").agg(
        coalesce(halt_reason, lit("there is no usable earnings workbook")).alias(
            "reason"
        ),
        bool_or(status_in(FileStatus.SEEN, FileStatus.READ, FileStatus.STALE)).alias(
            "served"
        ),
    )
    return indices.filter("NOT served").drop("served")
