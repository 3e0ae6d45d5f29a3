"""Tests for equity premium quintiles and their forward returns."""

from tests.support.comparing import assert_same_rows
from tests.support.frames import make_df
from tests.support.settings import LARGE_SCALE_CONF, configured
from yieldgap.operators import backtest
from yieldgap.schemas import ACTUALS, ESTIMATES

FORECAST_QUARTERS = ["2024-Q4", "2025-Q1", "2025-Q2", "2025-Q3", "2025-Q4"]


def test_forward_return_requires_both_prices_and_all_four_dividends(spark):
    def make_rows(index_id, last_price, dividends):
        return [
            (index_id, *row)
            for row in zip(
                FORECAST_QUARTERS,
                [100.0, None, 0.0, 1.0, last_price],
                [9.0, *dividends],
            )
        ]

    rows = (
        make_rows("whole", 110.0, [1.0] * 4)
        + make_rows("unpaid", 110.0, [1.0, None, 1.0, 1.0])
        + make_rows("zero", 0.0, [1.0] * 4)
    )
    rows += [
        row for row in make_rows("gap", 110.0, [1.0] * 4) if row[1] != "2025-Q2"
    ] + [("gap", "2026-Q1", 120.0, 1.0)]
    returns_df = backtest.with_forward_return(
        make_df(spark, ACTUALS, "index_id yr_qtr price div_ps", rows)
    )
    assert_same_rows(
        returns_df.select("index_id", "yr_qtr", "later_return").dropna(),
        [("whole", "2024-Q4", 14.0)],
    )


def test_tied_premiums_share_a_quintile_and_can_leave_another_empty(spark):
    premiums = [0.0] * 50 + [float(n) for n in range(1, 51)]
    rows = [
        (str(n), FORECAST_QUARTERS[0], 100.0, premium)
        for n, premium in enumerate(premiums)
    ]
    rows += [
        (str(n), quarter, 100.0 + n, None)
        for n in (0, 90)
        for quarter in FORECAST_QUARTERS[1:]
    ]
    actuals_df = make_df(
        spark,
        ACTUALS,
        "index_id yr_qtr price rep_eps_12m",
        rows,
        real_int_rate=0.0,
        div_ps=0.0,
    )
    estimates_df = make_df(
        spark,
        ESTIMATES,
        "index_id",
        [(str(n),) for n in range(100)],
        vintage=FORECAST_QUARTERS[0],
        yr_qtr=FORECAST_QUARTERS[0],
    )
    expected_quintiles = [
        (1, 50, 0.0, 1, 0.0, -45.0),
        (3, 10, 5.5, 0, None, None),
        (4, 20, 20.5, 0, None, None),
    ]
    expected_quintiles.append((5, 20, 40.5, 1, 90.0, 45.0))
    with configured(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            backtest.compute_quintile_returns(actuals_df, estimates_df),
            [("trailing", FORECAST_QUARTERS[0], *row) for row in expected_quintiles],
        )
