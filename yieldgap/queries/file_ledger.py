"""Queries that track arrived, seen and used workbooks by file name, without reading their contents."""

from pyspark.sql import DataFrame, SparkSession

from yieldgap.operators import ledger
from yieldgap.plans.bookkeeping import LEDGER, record_arrivals, publish_manifest_ledger
from yieldgap.schemas import FILE_KEY
from yieldgap.sources.dataset import Sandbox, read_table
from yieldgap.sources.manifests import parse_manifests, read_manifests
from yieldgap.sources.scratch import materialize


def workbook_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the earnings workbooks delivered to each inbox, with the date and quarter parsed from their names."""
    return _read_arrived_files(spark, data_dir).select(
        *FILE_KEY, "file_date", "yr_qtr", "first_arrived_at", "drops"
    )


def manifest_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the JSON manifests of all indices into one ledger of seen and used files."""
    return publish_manifest_ledger(
        Sandbox(spark, data_dir).stocked_with("manifests").store
    ).read(LEDGER)


def manifest_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all file arrivals in the JSON manifests, then read the manifests back."""
    sandbox = Sandbox(spark, data_dir).stocked_with("manifests")
    version = record_arrivals(sandbox.store, sandbox.read("file_arrivals"))
    manifests_df = read_manifests(version).filter("parses")
    return manifests_df.select(
        "index_id", "latest_used_file", "prev_used_files", "prev_files"
    )


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List workbooks not yet recorded by a refresh, flagging those older than the latest used file as backfills."""
    is_backfill = "nvl2(file_date, (file_date < newest_used.file_date) IS TRUE, NULL) AS is_backfill"
    unseen_df = ledger.find_unseen_files(
        _read_arrived_files(spark, data_dir), _load_manifests(spark, data_dir)
    )
    return unseen_df.selectExpr(*FILE_KEY, "file_date", "first_arrived_at", is_backfill)


def files_to_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new workbooks that would become their quarter's source file if they pass validation."""
    manifests_df = materialize(_load_manifests(spark, data_dir).drop("body"))
    return ledger.find_superseding_files(
        ledger.find_unseen_files(_read_arrived_files(spark, data_dir), manifests_df),
        manifests_df,
    ).drop("is_newest")


def latest_file_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest workbook per index and quarter across all arrivals."""
    arrivals_df = ledger.filter_earnings_arrivals(
        read_table(spark, data_dir, "file_arrivals")
    )
    return ledger.get_latest_file_per_quarter(arrivals_df)


def latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest workbook per quarter for each index's four most recent quarters."""
    latest_df = ledger.get_recent_quarter_files(
        ledger.filter_earnings_arrivals(read_table(spark, data_dir, "file_arrivals"))
    )
    return latest_df.select("index_id", "recency", "yr_qtr", "file_name", "file_date")


def inbox_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of indices and delivered workbooks per quarter, per year and overall."""
    return ledger.estimate_distinct_deliveries(
        read_table(spark, data_dir, "file_arrivals")
    )


def _read_arrived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.deduplicate_arrivals(read_table(spark, data_dir, "file_arrivals"))


def _load_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_manifests(read_table(spark, data_dir, "manifests"))
