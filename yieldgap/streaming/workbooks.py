"""Streaming jobs that poll one inbox folder per index for raw workbooks.

On each trigger, the executors list the inboxes and compare each folder with its stored digest. Only changed folders
are reconciled against the files recorded in the store, so an idle trigger opens no manifest, ledger or workbook.
A trigger that finds changes reads and rewrites only the partitions of the changed indices.

Spark's file source is unsuitable here. It reports each path only once, whereas rate workbooks are repaired in place and
halted files must be retried. It also skips some file names, and it lists and tracks all paths in a single process.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from yieldgap.functions.periods import date_to_quarter_label
from yieldgap.layout import AS_OF_ANCHOR, DEFAULT_NAMING, NamingConvention
from yieldgap.operators import ledger, sheets
from yieldgap.plans.bookkeeping import archive_once
from yieldgap.plans.refresh import (
    LAST_RECORDED_FILES,
    WorkbookIngestor,
    archive_recorded,
)
from yieldgap.schemas import BOOLEAN, DATE, FILE_KEY, LONG, STRING, make_struct
from yieldgap.sources import inbox
from yieldgap.sources.manifests import read_manifests
from yieldgap.sources.scratch import Materialize
from yieldgap.sources.slices import PartitionSpec
from yieldgap.sources.store import Store, Table
from yieldgap.sources.watch import FolderChangeTracker
from yieldgap.streaming.commit import BatchContext, commit_batches, read_tick_stream

NEW_WORKBOOKS = Table(
    "new_workbooks",
    make_struct(
        index_id=STRING,
        file_name=STRING,
        file_date=DATE,
        size_bytes=LONG,
        opens=BOOLEAN,
        as_of=DATE,
        vintage=STRING,
        path=STRING,
    ),
    PartitionSpec(),
)
LAST_RECORDED_WORKBOOKS = Table("last_entered_workbooks", LAST_RECORDED_FILES.schema)


def follow_inbox(
    store: Store,
    inbox_root: str,
    archive_root: str,
    naming: NamingConvention = DEFAULT_NAMING,
    every: str | None = None,
) -> StreamingQuery:
    """Run the whole refresh on each trigger. A backlog forms one batch, so the result matches a single refresh."""
    inbox_root = inbox.require_folder(store.spark, inbox_root)
    archive = partial(archive_recorded, archive_root=archive_root)

    def ingest_files(batch: BatchContext) -> None:
        archive(batch.draft)
        WorkbookIngestor(batch.draft, batch.keep, naming).take_files(
            inbox.list_inbox(store.spark, inbox_root)
        )

    return commit_batches(
        read_tick_stream(store.spark),
        store,
        "inbox_refresh",
        [ingest_files],
        archive,
        every,
    )


def record_new_workbooks(
    store: Store,
    inbox_root: str,
    archive_root: str,
    naming: NamingConvention = DEFAULT_NAMING,
    every: str | None = None,
) -> StreamingQuery:
    """Record each earnings file not listed in a manifest once in :data:`NEW_WORKBOOKS`, then archive it."""
    inbox_root = inbox.require_folder(store.spark, inbox_root)
    archive = partial(
        archive_once, log=LAST_RECORDED_WORKBOOKS, archive_root=archive_root
    )

    def record_files(batch: BatchContext) -> None:
        draft = batch.draft
        materialize = batch.keep
        tracker = FolderChangeTracker("ledger", batch.draft, naming)
        archive(draft)
        listing = materialize(
            inbox.list_inbox(store.spark, inbox_root).filter(naming.is_earnings())
        )
        if changed := tracker.changes(listing, materialize):
            recorded = draft.read(NEW_WORKBOOKS, changed)
            unrecorded = changed.within(listing).join(
                changed.within(recorded), FILE_KEY, "left_anti"
            )
            new_files = materialize(
                ledger.find_unseen_files(
                    unrecorded, materialize(read_manifests(draft, changed).drop("body"))
                )
            )
            if not new_files.isEmpty():
                entries = recorded.unionByName(
                    _add_workbook_metadata(new_files, materialize).to(
                        NEW_WORKBOOKS.schema
                    )
                )
                draft.write_all(
                    {NEW_WORKBOOKS: entries, LAST_RECORDED_WORKBOOKS: new_files},
                    changed,
                )
            tracker.remember(listing)

    return commit_batches(
        read_tick_stream(store.spark),
        store,
        "inbox_ledger",
        [record_files],
        archive,
        every,
    )


def _add_workbook_metadata(
    earnings_files: DataFrame, materialize: Materialize
) -> DataFrame:
    """Add each workbook's file name date, as-of date and vintage, and a flag for whether it can be opened."""
    decoded = inbox.decode_workbooks(earnings_files, sheets=[AS_OF_ANCHOR.sheet])
    decoded = materialize(
        decoded.filter(
            col("col_no").isin(*sheets.DATE_COLUMNS) | isnotnull("open_error")
        )
    )
    dates = (
        sheets.build_sheet_rows(inbox.select_decoded_cells(decoded))
        .filter("row_no = as_of_row")
        .select(*FILE_KEY, "as_of")
    )
    return (
        ledger.with_file_date(earnings_files)
        .join(inbox.select_unreadable_files(decoded), FILE_KEY, "left")
        .join(dates, FILE_KEY, "left")
        .withColumns(
            {"opens": isnull("open_error"), "vintage": date_to_quarter_label("as_of")}
        )
    )
