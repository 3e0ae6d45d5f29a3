"""Incrementally ingest new workbooks from the inboxes into the store.

1. List the inboxes and select the indices whose folder or manifest has changed since the last run.
2. Decode the data sheets of their earnings files that are not in a manifest, plus any rate workbooks that those files
   need or that have changed. Assign a status to each file.
3. Merge the selected files into their partitions of ``actuals``, ``sectors`` and ``estimates``, quarantine rejected
   files, and write ``outcomes`` and ``skipped_indices``.
4. Save the manifests, then publish all changes as one new version.
5. Copy the recorded files to the archive.

A run that fails before publishing has no effect on readers. If it completed step 3 and the files and manifests are
unchanged, the next run resumes from there. If it fails after step 4, the next run completes the archiving. Files
remain in the inbox until their owner removes them.
"""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, when

from yieldgap.functions.parsing import file_date
from yieldgap.layout import DATA_SHEETS, DEFAULT_NAMING, NamingConvention
from yieldgap.operators import (
    blocks,
    ledger,
    merge,
    rates,
    sector_sheet,
    sheets,
    triage,
)
from yieldgap.operators.ledger import Sources
from yieldgap.operators.skew import top_row_per_key
from yieldgap.operators.triage import RECORDED_STATUSES, FileStatus, status_in
from yieldgap.parallel import run_concurrently
from yieldgap.plans import updates
from yieldgap.plans.bookkeeping import archive_once
from yieldgap.schemas import (
    BOOLEAN,
    DATE,
    FILE_KEY,
    INT,
    LONG,
    STRING,
    VINTAGE_KEY,
    make_struct,
)
from yieldgap.sources import inbox
from yieldgap.sources.manifests import read_manifests, replace_manifests
from yieldgap.sources.scratch import Materialize, workspace
from yieldgap.sources.slices import FULL_SCOPE, Scope, PartitionSpec, Touched
from yieldgap.sources.store import ACTUALS, Draft, Store, Table, Version
from yieldgap.sources.unfinished import resumable
from yieldgap.sources.watch import FolderChangeTracker

log = logging.getLogger(__name__)

# Each file's outcome from the last time its folder was processed, and the store version of that run.
OUTCOMES = Table(
    "outcomes",
    make_struct(
        index_id=STRING,
        file_name=STRING,
        file_date=DATE,
        yr_qtr=STRING,
        status=STRING,
        reason=STRING,
        gives_history=BOOLEAN,
        vintage=STRING,
        margins_row=INT,
        size_bytes=LONG,
        path=STRING,
        version_no=INT,
    ),
    PartitionSpec(),
)
SKIPPED_INDICES = Table(
    "skipped_indices", make_struct(index_id=STRING, reason=STRING), PartitionSpec()
)
# Each rate workbook's validation error, if any, from the last time it was opened.
RATE_CHECKS = Table(
    "rate_checks",
    make_struct(index_id=STRING, size_bytes=LONG, modified=LONG, rate_problem=STRING),
    PartitionSpec(),
)
LAST_RECORDED_FILES = Table(
    "last_recorded_files", make_struct(index_id=STRING, file_name=STRING, path=STRING)
)

AuditHook = Callable[[Draft], None]


@dataclass(frozen=True)
class RefreshReport:
    """Results of a refresh, read lazily from its draft."""

    draft: Draft

    @cached_property
    def outcomes(self) -> DataFrame:
        """One :data:`OUTCOMES` row per inbox file. Files recorded by an earlier refresh are reported as seen."""
        is_previously_recorded = status_in(*RECORDED_STATUSES) & (
            col("version_no") != self.draft.number
        )
        seen_values = {
            "status": FileStatus.SEEN.value,
            "reason": None,
            "gives_history": False,
        }
        overrides = {
            name: when(is_previously_recorded, value).otherwise(col(name))
            for name, value in seen_values.items()
        }
        return self.draft.read(OUTCOMES).withColumns(overrides)

    @cached_property
    def counts(self) -> Counter[str]:
        """The number of files by status."""
        return Counter(dict(self.outcomes.groupBy("status").count().collect()))

    def rejected_files(self) -> DataFrame:
        return self.outcomes.filter(status_in(FileStatus.REJECTED)).select(
            *FILE_KEY, "reason"
        )

    def skipped_indices(self) -> DataFrame:
        return self.draft.read(SKIPPED_INDICES)


def refresh(
    spark: SparkSession,
    inbox_root: str,
    store_root: str,
    archive_root: str,
    naming: NamingConvention = DEFAULT_NAMING,
    audit: AuditHook | None = None,
    sources: Sources | None = None,
) -> RefreshReport:
    """Update a store from the inboxes. If they are unchanged, no files are opened and nothing is written.

    ``audit`` runs after the tables are written and before the manifests are saved, and can abort the run by raising.
    ``sources`` is recorded in the manifest of each index that ingests a file.
    """
    version = Store(spark, store_root).current()
    archive_recorded(version, archive_root)
    draft = version.draft()
    with workspace(spark) as materialize:
        report = WorkbookIngestor(
            draft, materialize, naming, audit, sources
        ).take_files(inbox.list_inbox(spark, inbox_root))
    if draft.folders != version.folders:
        archive_recorded(draft.publish(), archive_root)
    return report


def archive_recorded(version: Version, archive_root: str) -> None:
    """Archive the files recorded by a version's last refresh, unless they are already archived."""
    archive_once(version, LAST_RECORDED_FILES, archive_root)


@dataclass
class WorkbookIngestor:
    """Ingests workbooks into a draft, which the caller then publishes. ``keep`` materializes intermediate results."""

    draft: Draft
    keep: Materialize
    naming: NamingConvention = DEFAULT_NAMING
    audit: AuditHook | None = None
    sources: Sources | None = None

    def take_files(self, listing: DataFrame) -> RefreshReport:
        """Ingest raw files listed by :func:`yieldgap.sources.inbox.list_inbox`, skipping unchanged indices."""
        tracker = FolderChangeTracker("refresh", self.draft, self.naming)
        if tracker.is_first_look:
            tracker.remember(self._open_and_take(listing, FULL_SCOPE))
        elif changed := tracker.changes(listing := self.keep(listing), self.keep):
            self._open_and_take(changed.within(listing), changed)
            tracker.remember(listing)
        return RefreshReport(self.draft)

    def take_cells(self, cells: DataFrame) -> RefreshReport:
        """Ingest workbooks that are already decoded."""
        manifests, files, rate_files = self._recall(
            cells.select(*FILE_KEY).distinct().to(inbox.LISTING_SCHEMA), FULL_SCOPE
        )
        opened_files = files.selectExpr("*", "string(NULL) AS open_error")
        self._save(self._take(opened_files, rate_files, cells, manifests, FULL_SCOPE))
        return RefreshReport(self.draft)

    def _open_and_take(self, listing: DataFrame, scope: Scope) -> DataFrame:
        """Ingest the files of all indices in ``scope`` and return the snapshot of the listing that was processed."""
        manifests, files, rate_files = self._recall(listing, scope)

        def write_tables() -> DataFrame:
            files_to_decode = self.keep(
                triage.select_files_to_decode(files, rate_files, self.naming)
            )
            decoded = self.keep(
                inbox.decode_workbooks(files_to_decode, self.naming, DATA_SHEETS)
            )
            files_with_open_status = files.join(
                inbox.select_unreadable_files(decoded), FILE_KEY, "left"
            )
            return self._take(
                files_with_open_status,
                rate_files,
                inbox.select_decoded_cells(decoded),
                manifests,
                scope,
            )

        inputs = (
            [files, manifests, scope.keys]
            if isinstance(scope, Touched)
            else [files, manifests]
        )
        with resumable(
            self.draft, write_tables, inputs, (self.naming, self.sources)
        ) as updated_manifests:
            self._save(updated_manifests)
        return files

    def _recall(
        self, listing: DataFrame, scope: Scope
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the manifests, the listing with seen files flagged, and the rate workbooks with their last checks."""
        manifests = self.keep(read_manifests(self.draft, scope).drop("body"))
        files = self.keep(triage.mark_seen(listing, ledger.seen_files(manifests)))
        rate_checks = self.draft.read(RATE_CHECKS, scope)
        return (
            manifests,
            files,
            triage.attach_previous_rate_checks(
                files, rate_checks, manifests, self.naming
            ),
        )

    def _take(
        self,
        files: DataFrame,
        rate_files: DataFrame,
        all_cells: DataFrame,
        manifests: DataFrame,
        scope: Scope,
    ) -> DataFrame:
        """Write all tables and return the updated manifests for the caller to save."""
        spark = all_cells.sparkSession
        draft = self.draft
        cells = all_cells.filter(self.naming.is_earnings())

        def check_rates() -> tuple[DataFrame, DataFrame]:
            quarter_end_rates = self.keep(
                rates.get_quarter_end_rows(rates.rate_rows(all_cells, self.naming))
            )
            errors = files.filter(self.naming.is_rates()).select(
                "index_id", "open_error"
            )
            return quarter_end_rates, self.keep(
                triage.build_index_states(
                    rate_files, errors, quarter_end_rates, draft.read(ACTUALS, scope)
                )
            )

        sheet_rows, (quarter_rates, index_states) = run_concurrently(
            spark, lambda: self.keep(sheets.build_sheet_rows(cells)), check_rates
        )
        validated = self.keep(
            triage.validate_files(
                files,
                sheets.summarize_workbooks(cells, sheet_rows),
                index_states,
                self.naming,
            )
        )
        classified = triage.select_latest_valid_files(validated, manifests).withColumn(
            "version_no", lit(draft.number)
        )
        outcomes = self.keep(classified.to(OUTCOMES.schema))
        status_summary = (
            outcomes.groupBy("status")
            .agg(F.count("*"), bool_or("gives_history"))
            .collect()
        )
        counts = {status: count for status, count, _ in status_summary}
        log.info("files of the changed folders by status: %s", counts)

        recorded = outcomes.filter(status_in(*RECORDED_STATUSES)).withColumn(
            "usable", ~status_in(FileStatus.REJECTED)
        )
        status_tables = {
            OUTCOMES: outcomes,
            SKIPPED_INDICES: triage.skipped_indices(outcomes),
            RATE_CHECKS: index_states,
        }
        jobs = [
            lambda: self.keep(
                ledger.update_manifests(manifests, recorded, sources=self.sources)
            )
        ]
        jobs += [
            partial(self._note, table, df, scope) for table, df in status_tables.items()
        ]
        if counts.keys() & RECORDED_STATUSES:
            jobs.append(
                lambda: draft.write(
                    LAST_RECORDED_FILES, recorded.filter("path IS NOT NULL")
                )
            )
        if FileStatus.REJECTED in counts:
            rejected = outcomes.filter(
                status_in(FileStatus.REJECTED) & isnotnull("path")
            )
            jobs.append(
                lambda: inbox.copy_to(rejected, f"{draft.store.root}/quarantine")
            )
        if FileStatus.READ in counts:
            jobs.append(
                lambda: self._merge_forecasts(
                    sheet_rows, outcomes.filter(status_in(FileStatus.READ))
                )
            )
        if any(provides_history for _, _, provides_history in status_summary):
            jobs.append(
                lambda: self._merge_history(
                    cells, sheet_rows, quarter_rates, outcomes.filter("gives_history")
                )
            )
        return run_concurrently(spark, *jobs)[0]

    def _save(self, updated_manifests: DataFrame) -> None:
        if self.audit:
            self.audit(self.draft)
        replace_manifests(self.draft, updated_manifests)

    def _note(self, table: Table, df: DataFrame, scope: Scope) -> None:
        """Overwrite a table's rows for the indices in ``scope``."""
        if isinstance(scope, Touched):
            updates.replace_rows(self.draft, table, df, scope)
        else:
            self.draft.write(table, df)

    def _merge_history(
        self,
        cells: DataFrame,
        sheet_rows: DataFrame,
        quarter_rates: DataFrame,
        files: DataFrame,
    ) -> None:
        """Merge quarters before sector years, because the year-end rates come from the merged quarters."""
        draft, indices = self.draft, Touched.by(files)
        quarters = blocks.build_quarter_table(
            cells, sheet_rows, files, quarter_rates
        ).withColumn("file_date", file_date())
        _, years = run_concurrently(
            cells.sparkSession,
            lambda: updates.merge_quarters(draft, quarters, indices),
            lambda: self.keep(
                sector_sheet.sector_years(cells.join(files, FILE_KEY, "left_semi"))
            ),
        )
        updates.merge_years(
            draft,
            merge.with_year_end_rate(years, draft.read(ACTUALS, indices)),
            indices,
        )

    def _merge_forecasts(self, sheet_rows: DataFrame, files: DataFrame) -> None:
        """Merge the forecasts from the latest file for each vintage.

        The vintage comes from dates inside the workbook, so files from different quarters can share one.
        """
        latest_files = top_row_per_key(
            files.select(*FILE_KEY, "vintage", "file_date"),
            VINTAGE_KEY,
            "file_date",
            "file_name",
        )
        forecasts = blocks.get_first_row_per_quarter(
            blocks.forecast_rows(sheet_rows.join(latest_files, FILE_KEY, "left_semi"))
        )
        batch = forecasts.withColumn("file_date", file_date()).withColumnRenamed(
            "file_name", "source_file"
        )
        vintage_sources = latest_files.withColumnRenamed("file_name", "source_file")
        updates.replace_vintages(
            self.draft, batch, Touched.by(files, "vintage"), vintage_sources
        )
