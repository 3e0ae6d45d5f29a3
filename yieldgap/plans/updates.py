"""Apply incremental updates to a draft's three data tables. All jobs and streams use the same partitioning.

Each function reads and rewrites only the affected partitions, so cost scales with the update rather than the store.
Forecasts are always written together with their *vintage sources*, the release or workbook each vintage came from.
That small lineage table is enough to detect stale releases, so they are skipped without reading any forecasts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldgap.operators import merge, releases
from yieldgap.schemas import DATE, LONG, STRING, VINTAGE_KEY, make_struct
from yieldgap.sources.scratch import Materialize
from yieldgap.sources.slices import FULL_SCOPE, Scope, PartitionSpec, Touched
from yieldgap.sources.store import (
    ACTUALS_WITH_LINEAGE,
    ESTIMATES_WITH_LINEAGE,
    SECTORS_WITH_LINEAGE,
    Draft,
    Table,
    Version,
)

VINTAGE_SOURCES = Table(
    "vintage_holders",
    make_struct(
        index_id=STRING,
        vintage=STRING,
        file_date=DATE,
        release_id=LONG,
        source_file=STRING,
    ),
    PartitionSpec(),
)

MergeRule = Callable[[DataFrame, DataFrame], DataFrame]


def read_vintage_sources(version: Version, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Read the vintage sources in ``scope``. A vintage of unknown origin has no row, so any release can replace it.

    Forecasts adopted from outside the store have no sources table until their first update, so their sources are
    derived from the forecast rows. They are also unpartitioned, so that first update reads all of them.
    """
    if VINTAGE_SOURCES.name in version.folders:
        return version.read(VINTAGE_SOURCES, scope)
    return _extract_vintage_sources(version.read(ESTIMATES_WITH_LINEAGE, scope))


def read_vintage(version: Version, vintage: str) -> DataFrame:
    """Read one vintage's forecasts for all indices, scanning only the partitions for its year."""
    return version.read(
        ESTIMATES_WITH_LINEAGE, Scope.of_years(int(vintage[:4]))
    ).filter(col("vintage") == vintage)


def merge_quarters(draft: Draft, quarters: DataFrame, indices: Touched) -> None:
    """Merge new quarters for the given indices into ``actuals``."""
    _merge(draft, ACTUALS_WITH_LINEAGE, merge.merge_quarters, quarters, indices)


def merge_years(draft: Draft, sector_years: DataFrame, indices: Touched) -> None:
    """Merge new years for the given indices into ``sectors``."""
    _merge(draft, SECTORS_WITH_LINEAGE, merge.merge_years, sector_years, indices)


def upsert_forecast_releases(
    draft: Draft, forecast_releases: DataFrame, materialize: Materialize
) -> None:
    """Upsert each vintage from its latest valid release, if that release is newer than the stored source."""
    valid_releases = releases.filter_valid_forecasts(
        forecast_releases.drop("arrived_at", "price")
    )
    scope = (
        Touched.by(valid_releases)
        if len(draft.locations(VINTAGE_SOURCES.name)) > 1
        else FULL_SCOPE
    )
    newer_releases = merge.filter_newer_vintages(
        read_vintage_sources(draft, scope),
        releases.get_latest_releases(valid_releases, VINTAGE_KEY),
    )
    forecasts = materialize(releases.explode_forecasts(newer_releases))
    replace_vintages(draft, forecasts, Touched.by(forecasts, "vintage"))


def replace_vintages(
    draft: Draft,
    forecasts: DataFrame,
    vintages: Touched,
    sources: DataFrame | None = None,
) -> None:
    """Upsert entire vintages and their lineage, which is taken from ``sources`` if given, otherwise ``forecasts``."""
    if vintages:
        existing = {
            ESTIMATES_WITH_LINEAGE: draft.read(ESTIMATES_WITH_LINEAGE, vintages),
            VINTAGE_SOURCES: read_vintage_sources(draft, vintages),
        }
        incoming = {
            ESTIMATES_WITH_LINEAGE: forecasts,
            VINTAGE_SOURCES: _extract_vintage_sources(
                forecasts if sources is None else sources
            ),
        }
        merged = {
            table: vintages.outside(existing[table]).unionByName(
                incoming[table].to(table.schema)
            )
            for table in incoming
        }
        draft.write_all(merged, vintages)


def replace_rows(
    draft: Draft, table: Table, df: DataFrame, affected_keys: Touched
) -> None:
    """Replace all stored rows matching ``affected_keys`` with the rows in ``df``."""
    if affected_keys:
        draft.write(
            table,
            affected_keys.outside(draft.read(table, affected_keys)).unionByName(
                df.to(table.schema)
            ),
            affected_keys,
        )


def _merge(
    draft: Draft,
    table: Table,
    merge_rule: MergeRule,
    batch: DataFrame,
    indices: Touched,
) -> None:
    """Apply ``merge_rule`` to the given indices. Other indices in the same partitions are copied and skip its shuffle."""
    replace_rows(
        draft,
        table,
        merge_rule(indices.within(draft.read(table, indices)), batch),
        indices,
    )


def _extract_vintage_sources(df: DataFrame) -> DataFrame:
    return df.to(VINTAGE_SOURCES.schema).filter("file_date IS NOT NULL").distinct()
