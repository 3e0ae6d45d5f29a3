"""Streaming jobs for forecast and history releases. Invalid releases are quarantined and never overwrite data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yieldgap.operators import releases
from yieldgap.operators.merge import IS_FINAL_QUARTER, IS_OPEN_QUARTER
from yieldgap.operators.releases import RECENCY_COLUMNS
from yieldgap.operators.skew import top_row_per_key
from yieldgap.parallel import run_concurrently
from yieldgap.plans.feeds import INVALID_FORECASTS, INVALID_HISTORY
from yieldgap.plans.updates import upsert_forecast_releases
from yieldgap.schemas import DATE, LONG, QUARTER_KEY, STRING, make_struct
from yieldgap.sources.slices import PartitionSpec, Touched
from yieldgap.sources.store import ACTUALS_WITH_LINEAGE, Store, Table
from yieldgap.streaming.commit import BatchContext, commit_batches, quarantine
from yieldgap.streaming.rated_quarters import (
    append_to_quote_log,
    build_seed_rates,
    write_quarters_with_rates,
)

LATEST_HISTORY_RELEASE = Table(
    "newest_history_release",
    make_struct(index_id=STRING, file_date=DATE, release_id=LONG),
    PartitionSpec(),
)


def follow_vintages(
    store: Store, forecast_releases: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest valid release of each vintage in ``estimates``, no matter how late it arrives."""
    steps = [
        replace_vintages,
        quarantine(INVALID_FORECASTS, releases.invalid_forecasts),
    ]
    return commit_batches(forecast_releases, store, "vintages", steps, every=every)


def follow_history(
    store: Store, history_releases: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Finalize each quarter in ``actuals`` with the first earnings to arrive. Open quarters use the latest release."""
    steps = [upsert_quarters, quarantine(INVALID_HISTORY, releases.invalid_history)]
    return commit_batches(history_releases, store, "history", steps, every=every)


def replace_vintages(batch: BatchContext) -> None:
    """Upsert the batch's releases that are newer than the stored ones, rewriting only the affected partitions."""
    upsert_forecast_releases(batch.draft, batch.rows, batch.keep)


def upsert_quarters(batch: BatchContext) -> None:
    """Upsert a batch's quarters with their rates. Only a newer release replaces open rows written by a batch job."""
    draft = batch.draft
    valid = releases.filter_valid_history(batch.rows)
    if not (index_scope := Touched.by(valid)):
        return
    # A release also supersedes open quarters that it does not contain.
    incoming, open_quarters = run_concurrently(
        draft.store.spark,
        lambda: batch.keep(_deduplicate_quarters(releases.explode_quarters(valid))),
        lambda: batch.keep(
            index_scope.within(
                draft.read(ACTUALS_WITH_LINEAGE, index_scope).filter(IS_OPEN_QUARTER)
            )
        ),
    )
    columns = LATEST_HISTORY_RELEASE.schema.names
    seed_rates = build_seed_rates(open_quarters, draft)
    candidates = (
        draft.read(LATEST_HISTORY_RELEASE, index_scope)
        .union(valid.select(columns))
        .union(open_quarters.select(columns))
    )
    quarter_scope, *_ = run_concurrently(
        draft.store.spark,
        lambda: Touched.by(
            incoming.select(QUARTER_KEY).union(open_quarters.select(QUARTER_KEY)),
            "yr_qtr",
        ),
        lambda: draft.write(
            LATEST_HISTORY_RELEASE,
            releases.get_latest_releases(candidates),
            index_scope,
        ),
        lambda: append_to_quote_log(
            draft, seed_rates, Touched.by(seed_rates, "yr_qtr")
        ),
    )
    latest_releases = index_scope.within(
        draft.read(LATEST_HISTORY_RELEASE, index_scope)
    )
    latest_releases = latest_releases.selectExpr(
        "index_id", "release_id AS newest_release", "true AS in_batch"
    )
    deduplicated = _deduplicate_quarters(
        draft.read(ACTUALS_WITH_LINEAGE, quarter_scope).unionByName(
            incoming, allowMissingColumns=True
        )
    )
    retain_condition = (
        f"in_batch IS NULL OR {IS_FINAL_QUARTER} OR release_id <=> newest_release"
    )
    merged = batch.keep(
        deduplicated.join(latest_releases, "index_id", "left").filter(retain_condition)
    )
    write_quarters_with_rates(
        draft,
        merged,
        merged.filter("in_batch AND arrived_at IS NOT NULL"),
        quarter_scope,
    )


def _deduplicate_quarters(quarters: DataFrame) -> DataFrame:
    """Return each quarter's earliest final row (batch job rows first, then by arrival), or else its latest row."""
    arrival_priority = (
        "struct(arrived_at IS NULL, -unix_micros(arrived_at), ~release_id)"
    )
    return top_row_per_key(
        quarters,
        QUARTER_KEY,
        f"if({IS_FINAL_QUARTER}, {arrival_priority}, NULL)",
        *RECENCY_COLUMNS,
    )
