"""Queries that refresh and rebuild the store. Inboxes are populated from the dataset's ``workbooks`` table."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from yieldgap.layout import DEFAULT_NAMING
from yieldgap.operators.ledger import Sources
from yieldgap.parallel import run_concurrently
from yieldgap.plans.rebuild import summarize_store, rebuild_from_cells
from yieldgap.plans.refresh import AuditHook, RefreshReport, refresh
from yieldgap.plans.weekly import run_weekly_pipeline
from yieldgap.schemas import FILE_KEY, STRING
from yieldgap.sources.dataset import Sandbox
from yieldgap.sources.inbox import write_to_inbox
from yieldgap.sources.store import ACTUALS, ESTIMATES, SECTORS, Draft

SOURCES = Sources(
    earnings="https://earnings.example/weekly", rates="https://rates.example/daily"
)


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh end to end and return the processing status of each inbox file."""
    outcomes_df = _refresh(_set_up_sandbox(spark, data_dir)).outcomes
    file_date = when(DEFAULT_NAMING.is_earnings(), col("file_date")).alias("file_date")
    return outcomes_df.select(*FILE_KEY, file_date, "status", "gives_history")


def refresh_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and return the quarterly actuals. Finalized quarters remain unchanged."""
    sandbox = _set_up_sandbox(spark, data_dir)
    _refresh(sandbox)
    return sandbox.store.current().read(ACTUALS)


def refresh_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and return the annual sector table, with year-end rates added to new years."""
    sandbox = _set_up_sandbox(spark, data_dir)
    _refresh(sandbox)
    return sandbox.store.current().read(SECTORS)


def refresh_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and return the forecast vintages, with the source file of each new row."""
    sandbox = _set_up_sandbox(spark, data_dir)
    _refresh(sandbox)
    return sandbox.store.current().read(ESTIMATES.plus(source_file=STRING))


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline: refresh, publish all seven pages and return each index's headline metrics."""
    sandbox = _set_up_sandbox(spark, data_dir)
    return run_weekly_pipeline(
        spark,
        sandbox.inbox,
        sandbox.store.root,
        sandbox.archive,
        sandbox.output.root,
        SOURCES,
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: summarize the published store after a refresh is interrupted, resumed and rerun."""
    sandbox = _set_up_sandbox(spark, data_dir)
    with suppress(InterruptedError):
        _refresh(sandbox, audit=_simulate_crash)
    versions_by_phase = {"stopped": sandbox.store.current()}
    for phase in ("resumed", "repeated"):
        _refresh(sandbox)
        versions_by_phase[phase] = sandbox.store.current()

    indices_df = sandbox.read("workbooks").select("index_id").distinct()
    phase_dfs = (
        indices_df.join(summarize_store(version), "index_id", "left").withColumn(
            "phase", lit(phase)
        )
        for phase, version in versions_by_phase.items()
    )
    summary_df = reduce(DataFrame.unionByName, phase_dfs)
    return summary_df.select(
        "phase", "index_id", "seen_files", "latest_used_file", "vintages"
    ).fillna(0)


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store from the archived ``sheet_cells`` and summarize its contents per index."""
    sandbox = Sandbox(spark, data_dir)
    rebuild_from_cells(sandbox.read("sheet_cells"), sandbox.store.root)
    return summarize_store(sandbox.store.current()).filter("used_files > 0")


def _set_up_sandbox(spark: SparkSession, data_dir: str) -> Sandbox:
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(
        spark,
        lambda: sandbox.stocked_with("manifests", "actuals", "estimates", "sectors"),
        lambda: write_to_inbox(sandbox.read("workbooks"), sandbox.inbox),
    )
    return sandbox


def _refresh(sandbox: Sandbox, audit: AuditHook | None = None) -> RefreshReport:
    return refresh(
        sandbox.spark, sandbox.inbox, sandbox.store.root, sandbox.archive, audit=audit
    )


def _simulate_crash(draft: Draft) -> None:
    raise InterruptedError(
        f"version {draft.number} was stopped before its manifests were saved"
    )
