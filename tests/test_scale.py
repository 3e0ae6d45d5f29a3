"""Tests of query plan scalability that run times on small datasets cannot reveal."""

import json
import re
from datetime import UTC, date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support.comparing import assert_same_rows, run_sql
from tests.support.frames import make_df
from tests.support.settings import LARGE_SCALE_CONF, configured
from yieldgap import queries
from yieldgap.models import peers
from yieldgap.operators import premium, releases
from yieldgap.operators.skew import ChunkedWindow, skew_aware_join
from yieldgap.plans import bookkeeping
from yieldgap.schemas import ACTUALS, ESTIMATES, FORECAST_RELEASES, MEASURES
from yieldgap.sources.scratch import materialize
from yieldgap.sources.store import Store

QUERIES = queries.discover_queries()

# Number of shuffles each query needs when no table is small enough to broadcast.
SHUFFLE_COUNTS = {
    "report_forward_premium": 2,
    "report_margin_quality_premium": 2,
    "report_forecast_vs_actual": 3,
    "report_pe_scenarios": 5,
    "report_sector_pe": 1,
    "report_sector_correlation": 1,
    "report_sector_shares": 1,
    "history_block": 2,
    "estimates_block": 2,
    "margin_block": 2,
    "enrich_quarters": 9,
    "last_rate_per_quarter": 1,
    "premium_regimes": 1,
    "fundamental_ratios": 1,
    "unpack_vintages": 0,
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plans_are_jvm_only_and_within_shuffle_budget(spark, odd_dir, capsys, name):
    with configured(spark, LARGE_SCALE_CONF):
        plan = get_query_plan(QUERIES[name](spark, odd_dir), capsys)
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|Broadcast|SinglePartition", plan
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_COUNTS[name]
    )


def test_block_query_pushes_down_sheet_filter(spark, odd_dir, capsys):
    assert "EqualTo(sheet,QUARTERLY DATA)" in get_query_plan(
        QUERIES["fundamentals_block"](spark, odd_dir), capsys
    )


def test_skew_aware_join_splits_hot_key_when_joining_aggregate(spark, capsys):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, LARGE_SCALE_CONF | low_skew_threshold_conf):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_chunked_window_splits_skewed_group_evenly(spark):
    df = spark.range(23_000).withColumn("key", lit("hot"))
    with configured(spark, LARGE_SCALE_CONF):
        chunk_sizes_df = (
            ChunkedWindow(["key"], ["id"]).split(df).groupBy("chunk").count()
        )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 2_000


@pytest.mark.parametrize(
    "name",
    [
        "premium_ranking",
        "premium_backtest",
        "workbook_restatements",
        "vintage_holder_history",
    ],
)
def test_ordered_scans_are_exact_across_chunks(spark, odd_dir, name):
    with configured(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            QUERIES[name](spark, odd_dir),
            run_sql(queries.load_duckdb_sql()[name], odd_dir),
        )


def test_premium_ranking_handles_large_tie_group(spark):
    target_quarters = [f"2025-Q{quarter}" for quarter in range(1, 5)]
    rates = [(f"i{n}", 150.0 if n % 3 == 0 else float(n)) for n in range(300)]
    actuals_df = make_df(
        spark,
        ACTUALS,
        "index_id real_int_rate",
        rates,
        yr_qtr=target_quarters[0],
        price=100.0,
    )
    defaults = dict.fromkeys(MEASURES, 1.0) | dict(
        vintage=target_quarters[0], target_date=date(2025, 1, 1)
    )
    estimates_df = make_df(
        spark,
        ESTIMATES,
        "index_id yr_qtr",
        [(i, t) for i, _ in rates for t in target_quarters],
        **defaults,
    )
    expected = [
        (index_id, 1 + sum(other_rate < rate for _, other_rate in rates), 300)
        for index_id, rate in rates
    ]
    with configured(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            premium.rank_by_premium(actuals_df, estimates_df).select(
                "index_id", "premium_rank", "ranked"
            ),
            expected,
        )


def test_peer_search_cell_sizes_are_bounded_with_duplicate_vectors(spark):
    mixes_df = spark.range(3000).selectExpr(
        "string(id) AS index_id", "if(id % 3 = 0, 0.5D, id / 3000) AS share"
    )
    mixes_df = mixes_df.selectExpr("index_id", "map('a', share, 'b', 1 - share) AS mix")
    cell_sizes_df = peers.cells(mixes_df, 10, 200, materialize).groupBy("cell").count()
    max_size, total_rows = cell_sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_size <= 200 and total_rows == 6000


def test_margin_block_does_not_shuffle_text_column(spark, odd_dir, capsys):
    with configured(spark, LARGE_SCALE_CONF):
        shuffle_inputs = re.findall(
            r"\) Exchange\n(.*)",
            get_query_plan(QUERIES["margin_block"](spark, odd_dir), capsys),
        )
    assert shuffle_inputs and not any(
        "text_val" in columns for columns in shuffle_inputs
    )


def test_manifest_supports_over_one_million_file_names(spark, tmp_path):
    arrivals_df = spark.range(1_000_001).selectExpr(
        "'a' AS index_id", "'index-eps' || id || '.xlsx' AS file_name"
    )
    bookkeeping.record_arrivals(Store(spark, tmp_path), arrivals_df)
    (manifest_path,) = tmp_path.rglob("a.json")
    assert len(set(json.loads(manifest_path.read_text())["prev_files"])) == 1_000_001


def test_vintage_history_is_correct_when_vintage_spans_all_chunks(spark):
    rng = Random(3)
    day = date(2025, 1, 1)
    start = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        (
            start + timedelta(hours=n // 50),
            n,
            day + timedelta(n // 9 + rng.randint(0, 40)),
        )
        for n in range(500)
    ]
    effective_releases = [
        row
        for n, row in enumerate(rows)
        if all(row[2] >= earlier[2] for earlier in rows[:n])
    ]
    valid_to = [*(release[0] for release in effective_releases[1:]), None]
    expected = [
        (n + 1, release_id, file_date, valid_from, valid_to[n])
        for n, (valid_from, release_id, file_date) in enumerate(effective_releases)
    ]

    defaults = dict(as_of=day, forecasts=[{"target_date": day}])
    feed_df = make_df(
        spark,
        FORECAST_RELEASES,
        "arrived_at release_id file_date",
        rows * 2,
        **defaults,
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            releases.build_vintage_history(feed_df).drop("index_id", "vintage"),
            expected,
        )
