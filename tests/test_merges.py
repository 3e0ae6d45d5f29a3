"""Tests for the quarter, year and vintage merge rules and the jobs that apply them to feeds."""

from datetime import date

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.frames import make_df
from yieldgap import schemas
from yieldgap.operators import merge
from yieldgap.plans import exchange, feeds, updates
from yieldgap.queries.exports import PACKED_VINTAGES
from yieldgap.sources.dataset import Sandbox, read_tables
from yieldgap.sources.slices import Touched
from yieldgap.sources.store import (
    ACTUALS,
    ESTIMATES,
    SECTORS,
    ESTIMATES_WITH_LINEAGE,
    Store,
)


def test_merge_keeps_final_quarters_and_drops_open_quarters_missing_from_batch(spark):
    stored = [
        ("a", "Q1", 50.0),
        ("a", "Q2", None),
        ("a", "Q3", None),
        ("b", "Q3", None),
    ]
    batch = [("a", "Q1", 51.0), ("a", "Q2", 55.0), ("a", "Q4", None)]
    dfs = (
        make_df(spark, schemas.ACTUALS, "index_id yr_qtr op_eps", rows)
        for rows in (stored, batch)
    )
    merged = merge.merge_quarters(*dfs)
    expected = [
        ("a", "Q1", 50.0),
        ("a", "Q2", 55.0),
        ("a", "Q4", None),
        ("b", "Q3", None),
    ]
    assert_same_rows(merged.select("index_id", "yr_qtr", "op_eps"), expected)


def test_merge_keeps_final_years_and_retains_open_years_missing_from_batch(spark):
    stored = [
        (2023, True, 190.0),
        (2024, True, None),
        (2024, False, 5.0),
        (2025, True, None),
    ]
    batch = [(2023, True, 191.0), (2023, False, 1.0), (2024, True, 210.0)]
    merged = merge.merge_years(
        *(
            make_df(spark, schemas.SECTORS, "yr is_index rep_eps", r)
            for r in (stored, batch)
        )
    )
    expected = [(2023, True, 190.0), (2024, True, 210.0), (2025, True, None)]
    assert_same_rows(merged.select("yr", "is_index", "rep_eps"), expected)


def test_replace_vintages_overwrites_entire_vintage(spark, tmp_path):
    stored = [("v1", "a", 1.0), ("v1", "b", 1.0), ("v2", "b", 1.0), ("v2", "c", 1.0)]
    dfs = (
        make_df(spark, schemas.ESTIMATES, "vintage yr_qtr op_eps", rows)
        for rows in (stored, [("v2", "c", 2.0)])
    )
    draft = Store(spark, tmp_path).current().draft()
    for forecasts in dfs:
        updates.replace_vintages(draft, forecasts, Touched.by(forecasts, "vintage"))
    merged = draft.read(ESTIMATES).select("vintage", "yr_qtr", "op_eps")
    assert_same_rows(merged, [("v1", "a", 1.0), ("v1", "b", 1.0), ("v2", "c", 2.0)])


def test_invalid_releases_are_quarantined_and_do_not_replace_valid_ones(
    spark, tmp_path
):
    day = date(2025, 3, 31)
    valid = [{"target_date": day, "op_eps": 1.0}]
    rows = [
        (1, day, valid),
        (2, None, valid),
        (3, day, []),
        (3, day, []),
        (4, day, None),
        (5, day, [*valid, None]),
    ]
    releases = make_df(
        spark,
        schemas.FORECAST_RELEASES,
        "release_id as_of forecasts",
        rows,
        file_date=day,
    )
    version = feeds.load_vintages(Store(spark, tmp_path / "new store"), releases)

    assert_same_rows(
        version.read(ESTIMATES_WITH_LINEAGE).select("vintage", "release_id"),
        [("2025-Q1", 1)],
    )
    reasons = {
        2: "it has no as-of date",
        3: "it has no entries",
        4: "it has no entries",
        5: "an entry has no date",
    }
    assert_same_rows(
        version.read(feeds.INVALID_FORECASTS).select("release_id", "reason"),
        reasons.items(),
    )


@pytest.mark.parametrize(
    ("load", "feed", "table"),
    [
        (feeds.load_quarters, "history_releases", ACTUALS),
        (feeds.load_sector_years, "history_releases", SECTORS),
        (feeds.load_vintages, "forecast_releases", ESTIMATES),
    ],
)
def test_merge_is_idempotent(spark, odd_dir, load, feed, table):
    sandbox = Sandbox(spark, odd_dir).stocked_with("actuals", "sectors", "estimates")
    first_version, second_version = (
        load(sandbox.store, sandbox.read(feed)) for _ in range(2)
    )
    assert_same_rows(second_version.read(table), first_version.read(table))
    assert_same_rows(sandbox.store.version(1).read(table), sandbox.read(table.name))


def test_exported_tables_round_trip_within_float_precision(spark, odd_dir, tmp_path):
    estimates, panels = read_tables(spark, odd_dir, "estimates", "sector_panels")
    output = Store(spark, tmp_path / "output")
    store = Store(spark, tmp_path / "store")
    packed_df = exchange.export_vintages(estimates, output, PACKED_VINTAGES)
    assert_same_rows(
        exchange.import_vintages(packed_df, store).read(ESTIMATES),
        estimates,
        tolerance=1e-7,
    )
    wide_df = exchange.export_sectors(
        exchange.import_sectors(panels, store).read(SECTORS), output
    )
    assert_same_rows(wide_df.to(panels.schema), panels)


def test_export_history_uses_legacy_column_names_and_sorts_each_index_by_quarter(
    spark, odd_dir, tmp_path
):
    exported = exchange.export_history(
        *read_tables(spark, odd_dir, "actuals"), Store(spark, tmp_path)
    )
    assert {"date", "op_p/e", "rep_p/e", "12m_op_eps", "12m_rep_eps"} <= set(
        exported.columns
    )
    assert exported.toPandas().groupby("index_id").yr_qtr.is_monotonic_increasing.all()
