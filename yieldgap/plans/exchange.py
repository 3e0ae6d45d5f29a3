"""Export store tables to the wide formats used by legacy readers, and import data from those formats.

Each export folder is itself a versioned store, so the previous export is retained as a backup.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldgap.layout import INDEX_SERIES
from yieldgap.operators import wide_forms
from yieldgap.operators.skew import top_row_per_key
from yieldgap.plans import updates
from yieldgap.schemas import VINTAGE_KEY
from yieldgap.sources.scratch import workspace
from yieldgap.sources.slices import Touched
from yieldgap.sources.store import Store, StoreError, Table, Version

MAX_SERIES = 500


def export_history(actuals: DataFrame, output_store: Store) -> DataFrame:
    """Export the quarterly history in compact format and return the exported table."""
    return _export(output_store, "compact_actuals", wide_forms.compact_history(actuals))


def export_vintages(
    estimates: DataFrame, output_store: Store, vintages: Sequence[str]
) -> DataFrame:
    """Export the given vintages as one struct column each and return the exported table."""
    return _export(
        output_store, "packed_estimates", wide_forms.pack_vintages(estimates, vintages)
    )


def export_sectors(sectors: DataFrame, output_store: Store) -> DataFrame:
    """Export the sector table pivoted to four columns per series and return the exported table."""
    ordered_sectors = (
        sectors.groupBy("sector")
        .agg(F.min("sector_pos").alias("place"))
        .orderBy("place", "sector")
    )
    series = [row.sector for row in ordered_sectors.take(MAX_SERIES + 1)]
    if len(series) > MAX_SERIES or len(set(map(str.lower, series))) < len(series):
        raise StoreError(
            "the sector names are too many or too alike for one table; export a folder per index instead"
        )
    return _export(
        output_store,
        "sector_panels",
        wide_forms.pivot_sectors(sectors, series or [INDEX_SERIES]),
    )


def import_history(compact_history: DataFrame, store: Store) -> Version:
    """Merge a compact history into a store, preserving stored quarters that are already final."""
    draft = store.current().draft()
    updates.merge_quarters(
        draft,
        wide_forms.rename_legacy_columns(compact_history),
        Touched.by(compact_history),
    )
    return draft.publish()


def import_sectors(
    panels: DataFrame, store: Store, series: Sequence[str] | None = None
) -> Version:
    """Merge wide sector panels into a store, preserving stored years that are already final.

    ``series`` restores the original casing when the column names have lost it. If given, it must list every series.
    """
    panel_series = [
        INDEX_SERIES if name == INDEX_SERIES.lower() else name
        for name in wide_forms.extract_series_names(panels.columns)
    ]
    if series and (
        unlisted := set(map(str.lower, panel_series)) - set(map(str.lower, series))
    ):
        raise StoreError(
            f"the panels also have the series {', '.join(sorted(unlisted))}"
        )
    draft = store.current().draft()
    updates.merge_years(
        draft,
        wide_forms.unpivot_sector_panels(panels, series or panel_series),
        Touched.by(panels),
    )
    return draft.publish()


def import_vintages(packed_vintages: DataFrame, store: Store) -> Version:
    """Upsert packed vintages into a store, keeping the first row for each target quarter in a vintage.

    Packed vintages have no file date, so they never replace a vintage with a known source release or workbook.
    """
    draft = store.current().draft()
    forecasts = wide_forms.unpack_vintages(packed_vintages).filter("yr_qtr IS NOT NULL")
    importable = forecasts.join(
        updates.read_vintage_sources(draft, Touched.by(packed_vintages)),
        VINTAGE_KEY,
        "left_anti",
    )
    with workspace(store.spark) as materialize:
        batch = materialize(
            top_row_per_key(importable, [*VINTAGE_KEY, "yr_qtr"], "-slot_no")
        )
        updates.replace_vintages(draft, batch, Touched.by(batch, "vintage"))
    return draft.publish()


def _export(output_store: Store, table_name: str, df: DataFrame) -> DataFrame:
    table = Table(table_name, df.schema)
    draft = output_store.current().draft()
    draft.write(table, df)
    return draft.publish().read(table)
