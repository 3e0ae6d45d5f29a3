"""Merge published releases into a store. Each job publishes one version and retains the previous one.

Loaded rows carry their ``release_id``. Invalid releases are written in full to a quarantine table with a
reason, and never overwrite stored data. Rerunning a job does not change any values.
"""

from pyspark.sql import DataFrame

from yieldgap.operators import merge, rates, releases
from yieldgap.parallel import run_concurrently
from yieldgap.plans import updates
from yieldgap.schemas import FORECAST_RELEASES, HISTORY_RELEASES, QUARTER_KEY, STRING
from yieldgap.sources.scratch import workspace
from yieldgap.sources.slices import Touched
from yieldgap.sources.store import ACTUALS, Store, Table, Version

INVALID_HISTORY = Table("invalid_history_releases", HISTORY_RELEASES).plus(
    reason=STRING
)
INVALID_FORECASTS = Table("invalid_forecast_releases", FORECAST_RELEASES).plus(
    reason=STRING
)


def load_quarters(
    store: Store, history_releases: DataFrame, quotes: DataFrame | None = None
) -> Version:
    """Merge the quarters of each index's latest valid release, joining rates from ``quotes`` if given."""
    draft = store.current().draft()
    batch = releases.get_latest_release_quarters(history_releases)
    if quotes is not None:
        batch = batch.join(
            rates.get_quarter_end_quotes(quotes).select(*QUARTER_KEY, "real_int_rate"),
            QUARTER_KEY,
            "left",
        )
    run_concurrently(
        store.spark,
        lambda: updates.merge_quarters(draft, batch, Touched.by(history_releases)),
        lambda: draft.write(
            INVALID_HISTORY, releases.invalid_history(history_releases)
        ),
    )
    return draft.publish()


def load_sector_years(store: Store, history_releases: DataFrame) -> Version:
    """Merge the sector years of each index's latest release, with year-end rates from the stored quarters."""
    draft = store.current().draft()
    indices = Touched.by(history_releases)
    batch = merge.with_year_end_rate(
        releases.get_latest_release_sector_years(history_releases),
        draft.read(ACTUALS, indices),
    )
    updates.merge_years(draft, batch, indices)
    return draft.publish()


def load_vintages(store: Store, forecast_releases: DataFrame) -> Version:
    """Upsert a vintage from the latest valid release of each index and quarter, skipping stale releases."""
    draft = store.current().draft()
    with workspace(store.spark) as materialize:
        run_concurrently(
            store.spark,
            lambda: updates.upsert_forecast_releases(
                draft, forecast_releases, materialize
            ),
            lambda: draft.write(
                INVALID_FORECASTS, releases.invalid_forecasts(forecast_releases)
            ),
        )
    return draft.publish()
