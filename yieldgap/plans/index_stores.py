"""Merge legacy single-index stores into the multi-index store, and export indices back to the legacy format."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from yieldgap.layout import INDEX_SERIES
from yieldgap.operators import ledger, merge, uniting
from yieldgap.operators.ledger import SOURCE_KEYS, Sources
from yieldgap.operators.skew import top_row_per_key
from yieldgap.parallel import for_each_row, run_concurrently
from yieldgap.plans import updates
from yieldgap.plans.bookkeeping import CORRUPT_MANIFESTS
from yieldgap.schemas import INT, QUARTER_KEY, VINTAGE_KEY
from yieldgap.sources import inbox
from yieldgap.sources import index_folders as old
from yieldgap.sources.files import (
    child_location,
    make_folder,
    qualify_path,
    write_if_absent,
)
from yieldgap.sources.index_folders import FileNames
from yieldgap.sources.manifests import (
    DOCUMENTS,
    parse_manifests,
    read_manifests,
    replace_manifests,
)
from yieldgap.sources.scratch import Materialize, workspace
from yieldgap.sources.slices import Touched
from yieldgap.sources.store import (
    ACTUALS,
    ESTIMATES,
    SECTORS,
    ACTUALS_WITH_LINEAGE,
    Draft,
    Store,
    Version,
)


def import_stores(
    source_path: str,
    store: Store,
    index_id: str | None = None,
    index_series: str = INDEX_SERIES,
    file_names: FileNames = FileNames(),
    source_keys: Sources = SOURCE_KEYS,
) -> Version:
    """Import the folders under ``source_path``, each named after its index, or that path itself if ``index_id`` is set.

    The target store may be empty or populated. Its final values, newer vintages, seen files and recorded sources are
    preserved (:mod:`yieldgap.operators.uniting`), and only partitions that receive data are rewritten.
    ``index_series`` names the series for the index itself, and ``source_keys`` are the legacy manifests' keys for the
    two sources. Manifests are saved last. Legacy manifests that fail to parse are listed in ``torn_manifests``, and
    are copied only for indices that have no manifest in the store.
    """
    spark = store.spark
    draft = store.current().draft()
    if index_id is None:
        folders = inbox.list_index_folders(spark, source_path)
    else:
        folders = spark.createDataFrame(
            [(index_id, inbox.require_folder(spark, source_path))], inbox.FOLDER_SCHEMA
        )
    quarters = old.read_per_index(
        folders, file_names.history, old.history_rows, ACTUALS.schema
    )
    forecasts = old.read_per_index(
        folders,
        file_names.forecasts,
        old.forecast_rows,
        ESTIMATES.plus(slot_no=INT).schema,
    )
    years = old.read_per_index(
        folders,
        file_names.sectors,
        partial(old.sector_rows, index_series=index_series),
        SECTORS.schema,
    )
    documents = old.read_per_index(
        folders,
        file_names.manifest,
        lambda body: [[body.decode(errors="replace")]],
        DOCUMENTS.schema,
    )

    # Deduplicate quarters: a legacy history may contain a second, price-only row for the same quarter.
    quarters = top_row_per_key(
        quarters.dropna(subset="yr_qtr"),
        QUARTER_KEY,
        merge.IS_FINAL_QUARTER,
        "price_date",
    )
    forecasts = top_row_per_key(
        forecasts.dropna(subset="yr_qtr"), [*VINTAGE_KEY, "yr_qtr"], "-slot_no"
    )
    years = years.withColumn(
        "sector", when(col("is_index"), INDEX_SERIES).otherwise(col("sector"))
    )
    with workspace(spark) as materialize:
        manifests = materialize(
            ledger.rename_sources(parse_manifests(documents), source_keys, SOURCE_KEYS)
        )
        _merge_into_store(
            draft,
            Touched.by(folders),
            quarters,
            years,
            forecasts,
            manifests,
            materialize,
        )
    return draft.publish()


def export_stores(
    version: Version,
    target_path: str,
    file_names: FileNames = FileNames(),
    source_keys: Sources = SOURCE_KEYS,
) -> None:
    """Write one folder per index under ``target_path``, with values as 32-bit floats. Files are never overwritten."""
    spark = version.store.spark
    root = qualify_path(spark, target_path)
    manifest_name = file_names.manifest

    def save_manifest(index_id: str, body: str) -> None:
        write_if_absent(
            f"{child_location(root, index_id)}/{manifest_name}", body.encode()
        )

    make_folder(root)
    run_concurrently(
        spark,
        lambda: old.write_per_index(
            version.read(ACTUALS), root, file_names.history, old.history_file
        ),
        lambda: old.write_per_index(
            version.read(ESTIMATES), root, file_names.forecasts, old.forecasts_file
        ),
        lambda: old.write_per_index(
            version.read(SECTORS), root, file_names.sectors, old.panel_file
        ),
    )
    manifests = ledger.rename_sources(read_manifests(version), SOURCE_KEYS, source_keys)
    for_each_row(manifests.select("index_id", "body"), save_manifest)


def list_store_contents(version: Version) -> DataFrame:
    """List every ``item`` in a version by index, for comparing a store before and after a merge.

    ``kind`` identifies the item as a quarter, year or vintage (with its total ``op_eps``, plus ``price`` for a
    quarter), a seen or used file, or the earnings or rates source.
    """

    def sum_op_eps(df: DataFrame, kind: str, period_col: str) -> DataFrame:
        totals = df.groupBy("index_id", period_col).agg(F.sum("op_eps").alias("op_eps"))
        return totals.selectExpr(
            "index_id", f"'{kind}' AS kind", f"string({period_col}) AS item", "op_eps"
        )

    manifests = read_manifests(version)
    files_by_kind = {
        "seen": ledger.seen_files(manifests),
        "used": ledger.get_latest_file_per_quarter(ledger.used_files(manifests)),
    }
    sources = manifests.selectExpr("index_id", "explode(sources) AS (kind, item)")
    item_dfs = (
        version.read(ACTUALS).selectExpr(
            "index_id", "'quarter' AS kind", "yr_qtr AS item", "op_eps", "price"
        ),
        sum_op_eps(version.read(SECTORS), "year", "yr"),
        sum_op_eps(version.read(ESTIMATES), "vintage", "vintage"),
        *(
            df.selectExpr("index_id", f"'{kind}' AS kind", "file_name AS item")
            for kind, df in files_by_kind.items()
        ),
        sources.filter(col("kind").isin(*SOURCE_KEYS) & (col("item") != "")),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), item_dfs)


def _merge_into_store(
    draft: Draft,
    indices: Touched,
    quarters: DataFrame,
    years: DataFrame,
    forecasts: DataFrame,
    legacy_manifests: DataFrame,
    materialize: Materialize,
) -> None:
    current_manifests = materialize(read_manifests(draft, indices).drop("body"))
    newer_in_legacy = uniting.find_indices_newer_in_old_store(
        current_manifests, legacy_manifests
    )

    def merge_quarters() -> None:
        batch = materialize(
            uniting.select_quarters_to_merge(
                draft.read(ACTUALS, indices), quarters, newer_in_legacy
            )
        )
        updates.replace_rows(
            draft, ACTUALS_WITH_LINEAGE, batch, Touched.by(batch, "yr_qtr")
        )

    def merge_years() -> None:
        batch = materialize(
            uniting.select_years_to_merge(
                draft.read(SECTORS, indices), years, newer_in_legacy
            )
        )
        updates.merge_years(draft, batch, Touched.by(batch))

    def merge_vintages() -> None:
        current_tables = (
            draft.read(ESTIMATES, indices),
            updates.read_vintage_sources(draft, indices),
            current_manifests,
        )
        batch = materialize(
            uniting.select_vintages_to_merge(
                *current_tables, forecasts, legacy_manifests
            )
        )
        updates.replace_vintages(draft, batch, Touched.by(batch, "vintage"))

    merged_manifests, *_ = run_concurrently(
        draft.store.spark,
        lambda: materialize(
            ledger.merge_manifests(current_manifests, legacy_manifests)
        ),
        lambda: draft.write(CORRUPT_MANIFESTS, legacy_manifests.filter("NOT parses")),
        merge_quarters,
        merge_years,
        merge_vintages,
    )
    replace_manifests(draft, merged_manifests)
