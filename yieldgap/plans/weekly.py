"""Weekly pipeline: refresh the store, publish all seven report pages, and summarize them in one row per index."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from yieldgap.layout import INDEX_SERIES, DEFAULT_NAMING, NamingConvention
from yieldgap.operators.ledger import Sources
from yieldgap.operators.sector_pages import RATE_SERIES
from yieldgap.operators.triage import FileStatus, status_in
from yieldgap.plans.refresh import RefreshReport, refresh
from yieldgap.plans.reports import INDEX_HEADINGS, write_index_pages, write_sector_pages
from yieldgap.schemas import STRING, make_struct
from yieldgap.sources.manifests import read_manifests
from yieldgap.sources.store import SECTORS, Store, Table

UNSERVED_INDICES = Table(
    "unserved_indices",
    make_struct(index_id=STRING, not_refreshed_because=STRING, no_pages_because=STRING),
)


def run_weekly_pipeline(
    spark: SparkSession,
    inbox_root: str,
    store_root: str,
    archive_root: str,
    output_root: str,
    sources: Sources | None = None,
    naming: NamingConvention = DEFAULT_NAMING,
) -> DataFrame:
    """Publish all pages as one version, and return headline metrics for every index in the inboxes or the store.

    Indices that the refresh skips, or that get no index pages, are listed in :data:`UNSERVED_INDICES` and do not
    block the others.
    """
    report = refresh(
        spark, inbox_root, store_root, archive_root, naming, sources=sources
    )
    version = Store(spark, store_root).current()
    draft = Store(spark, output_root).current().draft()
    pages = [*write_index_pages(version, draft), *write_sector_pages(version, draft)]

    inbox_and_sector_ids = (
        report.outcomes.select("index_id")
        .union(version.read(SECTORS).select("index_id"))
        .distinct()
    )
    headings = (
        draft.read(INDEX_HEADINGS)
        .withColumn("known", lit(True))
        .join(inbox_and_sector_ids, "index_id", "full")
    )
    indices = headings.selectExpr(
        "index_id",
        "if(known, skipped_because, 'it has no manifest') AS no_pages_because",
    )
    skipped_indices = report.skipped_indices().withColumnRenamed(
        "reason", "not_refreshed_because"
    )
    draft.write(
        UNSERVED_INDICES,
        indices.join(skipped_indices, "index_id", "left").dropna(thresh=2),
    )
    draft.publish()

    ingestion_summary = _summarize_ingestion(
        report, read_manifests(version), indices.select("index_id")
    )
    return ingestion_summary.join(_build_headline_metrics(pages), "index_id", "left")


def _summarize_ingestion(
    report: RefreshReport, manifests: DataFrame, indices: DataFrame
) -> DataFrame:
    read_counts = (
        report.outcomes.filter(status_in(FileStatus.READ))
        .groupBy("index_id")
        .agg(count("*").alias("files_read"))
    )
    source_exprs = (
        f"nullif(sources['{name}'], '') AS {name}_source" for name in Sources._fields
    )
    indices_with_counts = indices.join(read_counts, "index_id", "left").fillna(
        {"files_read": 0}
    )
    return indices_with_counts.join(
        manifests.selectExpr("index_id", *source_exprs), "index_id", "left"
    )


def _build_headline_metrics(pages: list[DataFrame]) -> DataFrame:
    """Return each page's latest non-null metric per index, using the operating basis for pages with two bases."""
    index_rate_filter = f"series_a = {INDEX_SERIES!r} AND series_b = {RATE_SERIES!r}"
    # One entry per page: (metric name, row filter, value column, chronological sort expression).
    metric_specs = [
        ("year_forecast", "basis = 'op'", "forecast", "struct(yr_qtr, -target_year)"),
        ("fixed_pe", "basis = 'op'", "fixed_pe", "yr_qtr"),
        ("trailing_premium", "true", "premium", "yr_qtr"),
        ("forward_premium", "basis = 'op'", "equity_premium", "yr_qtr"),
        ("index_op_pe", "true", "index_op_pe", "yr"),
        ("rate_correlation", index_rate_filter, "correlation", "0"),
        ("largest_sector", "sector_rank = 1", "sector", "yr"),
    ]
    metric_dfs = (
        page.filter(condition)
        .dropna(subset=value_col)
        .selectExpr("index_id", f"struct({sort_expr}, {value_col} AS value) AS {name}")
        for page, (name, condition, value_col, sort_expr) in zip(pages, metric_specs)
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined.groupBy("index_id").agg(
        *(F.max(name)["value"].alias(name) for name, *_ in metric_specs)
    )
