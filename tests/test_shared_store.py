"""Tests of batch and streaming jobs that write to the same store."""

from datetime import date

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.feeds import (
    QUARTER_END,
    create_feed_stream,
    forecasts,
    history,
    utc_midnight,
    quotes,
    get_rewritten_slices,
    run_stream,
)
from tests.support.site import Site
from yieldgap.operators import index_pages
from yieldgap.plans import updates
from yieldgap.plans.feeds import load_quarters, load_vintages
from yieldgap.sources.store import (
    ACTUALS,
    ESTIMATES,
    ACTUALS_WITH_LINEAGE,
    ESTIMATES_WITH_LINEAGE,
)
from yieldgap.streaming.all_feeds import follow_feeds
from yieldgap.streaming.quotes import follow_rates
from yieldgap.streaming.releases import follow_history, follow_vintages

APRIL = date(2025, 4, 2)
MAY = date(2025, 5, 9)
JUNE = date(2025, 6, 20)
AUGUST = date(2025, 8, 15)
IDS_COVERING_ALL_BUCKETS = "abcdefghijkl"


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def test_stale_release_is_noop_and_newer_release_rewrites_one_partition(spark, site):
    load_vintages(site.store, forecasts(spark, JUNE, 6.0))
    run_stream(site, follow_vintages, forecasts(spark, APRIL, 4.0, "abcdefgh"))
    assert site.stored(ESTIMATES, "index_id", "op_eps") == dict.fromkeys(
        "bcdefgh", 4.0
    ) | {"a": 6.0}

    snapshots = [set(site.store.current().folders["estimates"])]
    for index_id, day in (("a", APRIL), ("b", JUNE)):
        run_stream(site, follow_vintages, forecasts(spark, day, 9.0, index_id))
        snapshots.append(set(site.store.current().folders["estimates"]))
    assert snapshots[0] == snapshots[1] and len(snapshots[2] - snapshots[1]) == 1 < len(
        snapshots[2]
    )

    load_vintages(site.store, forecasts(spark, APRIL, 1.0, "b"))
    assert site.stored(ESTIMATES, "index_id", "op_eps")["b"] == 9.0


def test_stale_streamed_releases_do_not_overwrite_refreshed_data(spark, site):
    site.drop_rates()
    site.drop_earnings(JUNE)
    site.refresh()
    refreshed_version = site.store.current()
    run_stream(site, follow_vintages, forecasts(spark, APRIL, 4.0))
    run_stream(site, follow_history, history(spark, APRIL))
    for table in (ACTUALS, ESTIMATES):
        assert_same_rows(
            site.store.current().read(table), refreshed_version.read(table)
        )


@pytest.mark.parametrize("order", [list, reversed])
def test_streamed_quarter_premiums_use_rate_as_of_earnings_release(spark, site, order):
    load_vintages(site.store, forecasts(spark, JUNE, 2.0))
    quote_rows = [
        (1, JUNE, 1.0, utc_midnight(JUNE)),
        (2, QUARTER_END, 1.5, utc_midnight(QUARTER_END)),
    ]
    quote_rows.append((3, QUARTER_END, 9.0, utc_midnight(date(2026, 1, 1))))
    feeds = [
        (follow_rates, quotes(spark, *quote_rows)),
        (follow_history, history(spark, AUGUST, op_eps=1.0, rep_eps_12m=5.0)),
    ]
    for start_stream, df in order(feeds):
        run_stream(site, start_stream, df)
    tables = [site.store.current().read(table) for table in (ACTUALS, ESTIMATES)]
    assert_same_rows(
        index_pages.margin_quality_premium(*tables).select("premium"), [(3.5,)]
    )
    assert_same_rows(
        index_pages.forward_premium(*tables).select("real_int_rate", "equity_premium"),
        [(1.5, 6.5)] * 2,
    )


@pytest.mark.parametrize("order", [list, reversed])
def test_jobs_rewrite_one_bucket_and_keep_vintage_sources_consistent_in_any_order(
    spark, site, order
):
    load_vintages(site.store, forecasts(spark, APRIL, 1.0, IDS_COVERING_ALL_BUCKETS))
    load_quarters(
        site.store,
        history(
            spark, APRIL, IDS_COVERING_ALL_BUCKETS, [date(1999, 12, 31), QUARTER_END]
        ),
    )
    jobs = [
        (
            ESTIMATES,
            1,
            lambda: load_vintages(site.store, forecasts(spark, MAY, 2.0, "b")),
        ),
        (
            ESTIMATES,
            1,
            lambda: run_stream(site, follow_vintages, forecasts(spark, JUNE, 3.0, "c")),
        ),
        (
            ACTUALS,
            1,
            lambda: run_stream(
                site, follow_rates, quotes(spark, (1, JUNE, 1.0, utc_midnight(JUNE)))
            ),
        ),
        # These two jobs also end the open 1999 quarter, so they rewrite a second partition.
        (ACTUALS, 2, lambda: load_quarters(site.store, history(spark, MAY, "d"))),
        (
            ACTUALS,
            2,
            lambda: run_stream(site, follow_history, history(spark, JUNE, "e")),
        ),
    ]
    for table, n_partitions, job in order(jobs):
        job()
        rewritten = get_rewritten_slices(
            site.store.backup(), site.store.current(), table.name
        )
        assert (
            len(rewritten) == n_partitions
            and len({partition[:2] for partition in rewritten}) == 1
        )
    version = site.store.current()
    assert_same_rows(
        updates.read_vintage_sources(version),
        version.read(ESTIMATES_WITH_LINEAGE)
        .to(updates.VINTAGE_SOURCES.schema)
        .distinct(),
    )


def test_quarter_retains_quote_after_batch_load_and_quotes_for_other_years(spark, site):
    quarter_ends = [date(2024, 12, 31), date(2025, 3, 31)]
    load_quarters(site.store, history(spark, APRIL, "a", quarter_ends))
    run_stream(
        site,
        follow_rates,
        quotes(spark, (1, quarter_ends[0], 1.0, utc_midnight(APRIL))),
    )
    load_quarters(
        site.store, history(spark, MAY, IDS_COVERING_ALL_BUCKETS[1:], quarter_ends)
    )
    run_stream(
        site, follow_rates, quotes(spark, (2, quarter_ends[1], 2.0, utc_midnight(MAY)))
    )
    actuals_df = (
        site.store.current().read(ACTUALS_WITH_LINEAGE).filter("index_id = 'a'")
    )
    assert_same_rows(
        actuals_df.select("quote_id", "rate_date", "real_int_rate"),
        [(1, quarter_ends[0], 1.0), (2, quarter_ends[1], 2.0)],
    )


def test_streamed_releases_preserve_open_quarters_of_other_indices_in_same_partition(
    spark, site
):
    run_stream(site, follow_history, history(spark, APRIL, "a"))
    load_quarters(site.store, history(spark, MAY, "a", price=120.0))
    run_stream(site, follow_history, history(spark, JUNE, IDS_COVERING_ALL_BUCKETS[1:]))
    assert site.stored(ACTUALS, "index_id", "price") == dict.fromkeys(
        IDS_COVERING_ALL_BUCKETS, 100.0
    ) | {"a": 120.0}


def test_combined_feeds_produce_expected_premiums(spark, site):
    quotes_df = quotes(
        spark,
        (1, QUARTER_END, 1.5, utc_midnight(QUARTER_END)),
        (2, QUARTER_END, 9.0, utc_midnight(date(2026, 1, 1))),
    )
    forecasts_df = forecasts(spark, JUNE, 2.0).union(forecasts(spark, APRIL, 7.0))
    feeds = {
        "history": history(spark, AUGUST, op_eps=1.0, rep_eps_12m=5.0),
        "forecasts": forecasts_df,
        "quotes": quotes_df,
    }
    follow_feeds(
        site.store, *(create_feed_stream(site, *feed) for feed in feeds.items())
    ).awaitTermination()
    premiums_df = index_pages.premiums(
        *(site.store.current().read(table) for table in (ACTUALS, ESTIMATES))
    )
    assert_same_rows(premiums_df, [("a", "2025-Q2", 5 - 1.5, 4 * 2 - 1.5, 4 * 2 - 1.5)])
