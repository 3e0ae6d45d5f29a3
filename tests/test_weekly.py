"""Tests for the weekly pipeline's published pages and the headline metrics derived from them."""

from collections import Counter

import pandas as pd
import pytest

from tests.support import by_hand
from tests.support.comparing import assert_same_rows
from yieldgap.plans.weekly import UNSERVED_INDICES, run_weekly_pipeline
from yieldgap.queries import reports
from yieldgap.queries.refreshes import SOURCES
from yieldgap.sources.dataset import Sandbox
from yieldgap.sources.inbox import write_to_inbox
from yieldgap.sources.store import ACTUALS, ESTIMATES, SECTORS

INPUTS = ("workbooks", "manifests", "actuals", "estimates", "sectors")
PAGES = [
    reports.report_forecast_vs_actual,
    reports.report_pe_scenarios,
    reports.report_margin_quality_premium,
    reports.report_forward_premium,
    reports.report_sector_pe,
    reports.report_sector_correlation,
    reports.report_sector_shares,
]


@pytest.fixture(scope="module")
def week(spark, odd_dir):
    """Run the weekly pipeline and return the sandbox, headline rows and published pages."""
    sandbox = Sandbox(spark, odd_dir).stocked_with(*INPUTS[1:])
    write_to_inbox(sandbox.read("workbooks"), sandbox.inbox)
    headlines_df = run_weekly_pipeline(
        spark,
        sandbox.inbox,
        sandbox.store.root,
        sandbox.archive,
        sandbox.output.root,
        SOURCES,
    )
    for table in (ACTUALS, ESTIMATES, SECTORS):
        sandbox.store.current().read(table).write.parquet(
            f"{sandbox.root}/refreshed/{table.name}.parquet"
        )
    output_version = sandbox.output.current()
    return (
        sandbox,
        headlines_df.collect(),
        [spark.read.parquet(*output_version.locations(f"page_{n}")) for n in range(7)],
    )


@pytest.mark.parametrize("number", range(7))
def test_published_page_matches_report_on_refreshed_store(spark, week, number):
    sandbox, _, pages = week
    expected_df = PAGES[number](spark, f"{sandbox.root}/refreshed")
    if number < 4:
        skipped_df = (
            sandbox.output.current()
            .read(UNSERVED_INDICES)
            .where("no_pages_because IS NOT NULL")
        )
        expected_df = expected_df.join(skipped_df, "index_id", "left_anti")
    assert not pages[number].isEmpty()
    assert_same_rows(pages[number].drop("report_date"), expected_df)


def test_headlines_match_latest_non_null_page_values(week, odd_dir):
    _, headlines, pages = week
    pages = [page.toPandas() for page in pages]
    manifests = by_hand.records(odd_dir, "manifests")
    read_counts = Counter(
        row[0]
        for row in by_hand.reference_refresh(odd_dir).outcomes
        if row[3] == "read"
    )

    def get_latest_values(page: pd.DataFrame, value_col: str, *order_cols: str) -> dict:
        non_null_df = page.dropna(subset=value_col).sort_values(
            list(order_cols), ascending=[name != "target_year" for name in order_cols]
        )
        return dict(zip(non_null_df.index_id, non_null_df[value_col].tolist()))

    metrics = [
        get_latest_values(
            pages[0].query("basis == 'op'"), "forecast", "yr_qtr", "target_year"
        ),
        get_latest_values(pages[1].query("basis == 'op'"), "fixed_pe", "yr_qtr"),
        get_latest_values(pages[2], "premium", "yr_qtr"),
        get_latest_values(pages[3].query("basis == 'op'"), "equity_premium", "yr_qtr"),
        get_latest_values(pages[4], "index_op_pe", "yr"),
        get_latest_values(
            pages[5].query("series_b == 'Index' and series_a == 'real int rate'"),
            "correlation",
            "index_id",
        ),
        get_latest_values(pages[6].query("sector_rank == 1"), "sector", "yr"),
    ]

    def get_expected_sources(index_id: str) -> list[str | None]:
        stored_sources = (by_hand.parse_manifest(manifests[index_id]) or {}).get(
            "sources", {}
        )
        return (
            list(SOURCES)
            if read_counts[index_id]
            else [stored_sources.get(name) or None for name in SOURCES._fields]
        )

    index_ids = {
        index_id for name in INPUTS for index_id in by_hand.records(odd_dir, name)
    }
    assert all(metrics) and read_counts
    assert_same_rows(
        headlines,
        [
            (
                i,
                read_counts[i],
                *get_expected_sources(i),
                *(metric.get(i) for metric in metrics),
            )
            for i in index_ids
        ],
    )
