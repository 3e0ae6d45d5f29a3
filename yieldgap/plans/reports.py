"""Publish the report page tables for all indices.

The output folder is itself a versioned store with tables ``page_0`` to ``page_6``, so a report's pages are
published atomically and earlier versions remain readable.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from yieldgap.operators import index_pages, sector_pages
from yieldgap.operators.index_pages import ANNUAL_PRICE_GROWTH
from yieldgap.operators.ledger import LATEST_USED_FILE_EXPR
from yieldgap.schemas import DATE, STRING, make_struct
from yieldgap.sources.manifests import MANIFESTS, read_manifests
from yieldgap.sources.store import (
    ACTUALS,
    ESTIMATES,
    SECTORS,
    Draft,
    Store,
    Table,
    Version,
)

# One row per index in the store, with the report date for its page titles or the reason it was skipped.
INDEX_HEADINGS = Table(
    "index_headings",
    make_struct(index_id=STRING, report_date=DATE, skipped_because=STRING),
)


def publish_index_reports(
    spark: SparkSession,
    store_root: str,
    output_root: str,
    annual_growth: float = ANNUAL_PRICE_GROWTH,
) -> DataFrame:
    """Publish pages 0 to 3 and return their quarter coverage, with one row per index and page.

    Indices that cannot be reported on are listed in :data:`INDEX_HEADINGS` and do not block the others.
    """
    source = Store(spark, store_root).current()
    source.require(MANIFESTS, ACTUALS.name, ESTIMATES.name)
    draft = Store(spark, output_root).current().draft()
    pages = write_index_pages(source, draft, annual_growth)
    draft.publish()

    page_quarters = (
        page.selectExpr("index_id", f"{n} AS page_no", "report_date", "yr_qtr")
        for n, page in enumerate(pages)
    )
    return (
        reduce(DataFrame.unionByName, page_quarters)
        .groupBy("index_id", "page_no", "report_date")
        .agg(
            expr("bigint(size(collect_set(yr_qtr))) AS quarters"),
            expr("min(yr_qtr) AS first_quarter"),
            expr("max(yr_qtr) AS last_quarter"),
        )
    )


def publish_sector_reports(
    spark: SparkSession, store_root: str, output_root: str
) -> DataFrame:
    """Publish pages 4 to 6 and ``sector_headings``, and return the headings."""
    source = Store(spark, store_root).current()
    source.require(SECTORS.name)
    draft = Store(spark, output_root).current().draft()
    *_, headings = write_sector_pages(source, draft)
    draft.publish()
    return headings


def write_index_pages(
    source: Version, draft: Draft, annual_growth: float = ANNUAL_PRICE_GROWTH
) -> list[DataFrame]:
    """Write :data:`INDEX_HEADINGS` and pages 0 to 3 to a draft, and return the pages read back from it."""
    actuals = source.read(ACTUALS)
    estimates = source.read(ESTIMATES)
    draft.write(
        INDEX_HEADINGS,
        _build_index_headings(read_manifests(source), actuals, estimates),
    )
    report_dates = (
        draft.read(INDEX_HEADINGS)
        .filter("skipped_because IS NULL")
        .drop("skipped_because")
    )
    pages = [
        index_pages.forecast_vs_actual(actuals, estimates),
        index_pages.pe_scenarios(actuals, estimates, annual_growth),
        index_pages.margin_quality_premium(actuals, estimates),
        index_pages.forward_premium(actuals, estimates),
    ]
    return _write_tables(
        draft,
        {
            f"page_{n}": page.join(report_dates, "index_id")
            for n, page in enumerate(pages)
        },
    )


def write_sector_pages(source: Version, draft: Draft) -> list[DataFrame]:
    """Write pages 4 to 6 and ``sector_headings`` to a draft, and return the tables read back from it."""
    sectors = source.read(SECTORS)
    tables = {
        "page_4": sector_pages.sector_pe(sectors),
        "page_5": sector_pages.sector_correlation(sectors),
        "page_6": sector_pages.sector_shares(sectors),
        "sector_headings": sector_pages.build_report_headings(sectors),
    }
    return _write_tables(draft, tables)


def _build_index_headings(
    manifests: DataFrame, actuals: DataFrame, estimates: DataFrame
) -> DataFrame:
    quarters = actuals.groupBy("index_id").agg(collect_set("yr_qtr").alias("quarters"))
    vintages = estimates.groupBy("index_id").agg(
        collect_set("vintage").alias("vintages")
    )
    report_dates = manifests.selectExpr(
        "index_id", "parses", f"{LATEST_USED_FILE_EXPR}.file_date AS report_date"
    )
    reason = """CASE WHEN parses IS NULL THEN 'it has no manifest'
                     WHEN NOT parses THEN 'its manifest does not parse'
                     WHEN report_date IS NULL THEN 'its manifest names no used file'
                     WHEN arrays_overlap(quarters, vintages) IS NOT TRUE
                     THEN 'no quarter has both history and forecasts' END"""
    joined = report_dates.join(quarters, "index_id", "full").join(
        vintages, "index_id", "full"
    )
    return joined.withColumn("skipped_because", expr(reason))


def _write_tables(draft: Draft, dfs_by_name: dict[str, DataFrame]) -> list[DataFrame]:
    tables = {Table(name, df.schema): df for name, df in dfs_by_name.items()}
    draft.write_all(tables)
    return list(map(draft.read, tables))
