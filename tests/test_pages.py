"""Tests for the report pages, using examples small enough to verify by hand."""

from datetime import date

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.frames import make_df
from yieldgap.operators import forecasts, index_pages, sector_pages
from yieldgap.schemas import ACTUALS, ESTIMATES, MEASURES, SECTORS

COMPLETE_FORECAST = dict.fromkeys(MEASURES, 1.0) | {"target_date": date(2025, 1, 1)}


@pytest.fixture
def actuals(spark):
    rows = [
        ("2024-Q3", 3800.0, 49.0, 190.0, 171.0, 0.11, 1.5),
        ("2024-Q4", 4000.0, 52.0, 200.0, 179.8, 0.12, 2.0),
        ("2025-Q1", 4400.0, None, None, None, None, 1.5),
    ]
    return make_df(
        spark,
        ACTUALS,
        "yr_qtr price op_eps op_eps_12m rep_eps_12m op_margin real_int_rate",
        rows,
    )


@pytest.fixture
def estimates(spark):
    targets = [
        "2024-Q3",
        "2024-Q4",
        "2025-Q1",
        "2025-Q2",
        "2025-Q3",
        "2025-Q4",
        "2026-Q1",
    ]
    older = zip(targets, [99, 50, 54, 56, 60, 62], [190, 198, 204, 210, 220, 232])
    newer = zip(targets[2:], [50, 55, 60, 66, 69], [200, 205, 217, 231, 250])
    rows = [("2024-Q4", *row) for row in older] + [("2025-Q1", *row) for row in newer]
    return make_df(
        spark, ESTIMATES, "vintage yr_qtr op_eps op_eps_12m", rows, **COMPLETE_FORECAST
    )


def filter_operating_basis(page):
    return page.filter("basis = 'op'").drop("index_id", "basis")


def panel(spark, measure: str, series: dict[str, list], **constant_columns):
    rows = [
        (2023 + n, name, position, name == "Index", value)
        for position, (name, values) in enumerate(series.items())
        for n, value in enumerate(values)
    ]
    return make_df(
        spark,
        SECTORS,
        f"yr sector sector_pos is_index {measure}",
        rows,
        **constant_columns,
    )


def test_forecast_vs_actual(actuals, estimates):
    page = index_pages.forecast_vs_actual(actuals, estimates)
    expected = [
        ("2024-Q4", 2024, 198.0, 200.0),
        ("2024-Q4", 2025, 232.0, 200.0),
        ("2025-Q1", 2025, 231.0, None),
    ]
    assert_same_rows(filter_operating_basis(page), expected)
    chart = index_pages.pivot_by_target_year(page, [2024, 2025])
    assert_same_rows(
        filter_operating_basis(chart),
        [("2024-Q4", 200.0, 198.0, 232.0), ("2025-Q1", None, None, 231.0)],
    )


def test_pe_scenarios_start_from_latest_price_with_earnings(actuals, estimates):
    expected = [
        ("2024-Q4", 20.0, None, None),
        ("2025-Q1", None, 20.0, 20.0),
        ("2025-Q2", None, 19.5122, 19.7517),
        ("2025-Q3", None, 18.4332, 18.8884),
        ("2025-Q4", None, 17.3160, 17.9614),
        ("2026-Q1", None, 16.0, 16.8),
    ]
    assert_same_rows(
        filter_operating_basis(index_pages.pe_scenarios(actuals, estimates)),
        expected,
        tolerance=1e-5,
    )


def test_margin_quality_premium(actuals, estimates):
    page = index_pages.margin_quality_premium(actuals, estimates).drop("index_id")
    assert_same_rows(
        page, [("2024-Q4", 12.0, 89, 2.495), ("2025-Q1", None, None, None)]
    )


def test_forward_premium(actuals, estimates):
    page = index_pages.forward_premium(actuals, estimates)
    assert_same_rows(
        filter_operating_basis(page),
        [("2024-Q4", 5.5, 3.5, 2.0), ("2025-Q1", 5.25, 3.75, 1.5)],
    )


def test_forward_eps_skips_forecasts_with_any_null_and_requires_four_targets(spark):
    quarters = ["2025-Q1", "2025-Q2", "2025-Q3", "2025-Q4", "2026-Q1"]
    rows = [
        (v, q, 10.0**n, None if n == 1 else 1.0)
        for v in quarters[:2]
        for n, q in enumerate(quarters)
    ]
    sums = forecasts.forward_eps(
        make_df(
            spark, ESTIMATES, "vintage yr_qtr op_eps rep_pe", rows, **COMPLETE_FORECAST
        )
    )
    expected = [("2025-Q1", 4, 11101.0), ("2025-Q2", 3, None)]
    assert_same_rows(sums.select("vintage", "usable_targets", "fwd_op_eps"), expected)


def test_shares_stack_from_largest_sector_and_count_losses_as_zero(spark):
    series = {
        "Index": [35, 100],
        "A": [30, 20],
        "B": [10, 50],
        "C": [-5, 30],
        "Real_Estate": [99, 99],
    }
    page = sector_pages.sector_shares(panel(spark, "op_eps", series, rep_eps=1.0))
    expected = [
        *[
            ("2023", "A", 2, 0.75, 0.25),
            ("2023", "B", 1, 0.25, 0.0),
            ("2023", "C", 3, 0.0, 1.0),
        ],
        *[
            ("2024", "A", 2, 0.2, 0.5),
            ("2024", "B", 1, 0.5, 0.0),
            ("2024", "C", 3, 0.3, 0.7),
        ],
    ]
    assert_same_rows(
        page.select("year_label", "sector", "sector_rank", "share", "share_below"),
        expected,
    )


def test_null_does_not_propagate_to_other_sector_shares(spark):
    page = sector_pages.sector_shares(
        panel(spark, "op_eps", {"B": [None, -1], "A": [4, -1]})
    )
    expected = [("2023E", "A", 1.0, 0.0), ("2023E", "B", None, 1.0)]
    expected += [("2024E", "A", None, 0.0), ("2024E", "B", None, 0.0)]
    assert_same_rows(
        page.select("year_label", "sector", "share", "share_below"), expected
    )


def test_totals_tied_within_float_error_rank_in_sheet_order(spark):
    sectors = panel(spark, "op_eps", {"Z": [0.3, 0.0], "A": [0.1, 0.2]})
    assert sector_pages.build_report_headings(sectors).first().largest_sector == "Z"


def test_correlations_drop_nulls_pairwise_and_are_null_for_constant_series(spark):
    sectors = panel(
        spark, "op_pe", {"Index": [2, 3, 4, 9], "A": [1, 2, 4, None]}, real_int_rate=0.1
    )
    result = (
        sector_pages.sector_correlation(sectors)
        .filter("series_a = 'A'")
        .drop("index_id", "series_a")
    )
    expected = [
        ("A", 3, 1.0, 0.0),
        ("Index", 3, 0.981981, 0.025483),
        ("real int rate", 3, None, None),
    ]
    assert_same_rows(result, expected, tolerance=1e-6)


def test_correlations_exclude_years_without_a_rate(spark):
    assert sector_pages.sector_correlation(
        panel(spark, "op_pe", {"Index": [2, 3], "A": [1, 2]})
    ).isEmpty()
