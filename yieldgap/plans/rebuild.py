"""Rebuild a store from scratch using all archived workbooks.

A rebuild is a refresh that starts with empty tables and no manifests. The previous version is retained as a backup.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from yieldgap.layout import DEFAULT_NAMING, NamingConvention
from yieldgap.operators.ledger import LATEST_USED_FILE_EXPR
from yieldgap.operators.triage import FileStatus
from yieldgap.plans.refresh import WorkbookIngestor, RefreshReport
from yieldgap.sources.inbox import list_inbox
from yieldgap.sources.manifests import read_manifests
from yieldgap.sources.scratch import workspace
from yieldgap.sources.store import (
    ACTUALS,
    ESTIMATES,
    SECTORS,
    Draft,
    Store,
    StoreError,
    Version,
)


def rebuild(
    spark: SparkSession,
    archive_root: str,
    inbox_root: str,
    store_root: str,
    naming: NamingConvention = DEFAULT_NAMING,
) -> RefreshReport:
    """Rebuild from the archived raw earnings files and the rate workbooks, which remain in the inboxes."""
    earnings_files = list_inbox(spark, archive_root).filter(naming.is_earnings())
    listing = earnings_files.unionByName(
        list_inbox(spark, inbox_root).filter(naming.is_rates())
    )
    return _rebuild_store(
        Store(spark, store_root), naming, lambda ingestor: ingestor.take_files(listing)
    )


def rebuild_from_cells(
    cells: DataFrame, store_root: str, naming: NamingConvention = DEFAULT_NAMING
) -> RefreshReport:
    """Rebuild from an archive of decoded cells that also includes the rate workbooks."""
    return _rebuild_store(
        Store(cells.sparkSession, store_root),
        naming,
        lambda ingestor: ingestor.take_cells(cells),
    )


def summarize_store(version: Version) -> DataFrame:
    """Summarize the files, quarters, sector years and forecasts in a version, with one row per index."""
    input_dfs = (
        read_manifests(version).selectExpr(
            "index_id",
            f"{LATEST_USED_FILE_EXPR}.file_name AS latest",
            "array_size(array_distinct(prev_files)) AS seen",
            "array_size(prev_used_files) AS used",
        ),
        version.read(ACTUALS).select("index_id", "yr_qtr"),
        version.read(SECTORS).select("index_id", "yr"),
        version.read(ESTIMATES).select("index_id", "vintage", "op_eps"),
    )
    agg_exprs = (
        "max(latest) AS latest_used_file",
        "coalesce(sum(seen), 0) AS seen_files",
        "coalesce(sum(used), 0) AS used_files",
        "count(yr_qtr) AS quarters",
        "bigint(size(collect_set(yr))) AS sector_years",
        "bigint(size(collect_set(vintage))) AS vintages",
        "count(vintage) AS forecast_rows",
        "sum(op_eps) AS forecast_op_eps",
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )
    return combined.groupBy("index_id").agg(*map(expr, agg_exprs))


def _rebuild_store(
    store: Store,
    naming: NamingConvention,
    ingest: Callable[[WorkbookIngestor], RefreshReport],
) -> RefreshReport:
    current = store.current()
    draft = Draft(store, current.number + 1)
    with workspace(store.spark) as materialize:
        report = ingest(WorkbookIngestor(draft, materialize, naming))
    if current.folders and not report.counts[FileStatus.READ]:
        raise StoreError(
            f"the archive has no usable workbook, so {store.root} was left as it is"
        )
    draft.publish()
    return report
