"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col, lit

from tests.support.frames import make_df
from yieldgap.functions import parsing, periods, valuation
from yieldgap.schemas import DATE, DOUBLE, STRING, TIMESTAMP, double_fields, make_struct


def assert_maps(spark, data_type, expression, cases: dict):
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``cases`` to its value."""
    input_df = make_df(
        spark, make_struct(x=data_type), "x", [(value,) for value in cases]
    )
    assert (
        dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))
        == cases
    )


def test_parses_dates_from_file_names(spark):
    cases = {
        "index-eps-est 2025 06 17.xlsx": date(2025, 6, 17),
        "index-eps-est 2024 2 29.v2.xlsx": date(2024, 2, 29),
        "index-eps.v2 2025 6 7.xlsx": date(2025, 6, 7),
        "index-eps-est 2025 02 29.xlsx": None,
        "index-eps-est 0000 01 01.xlsx": None,
        "index-eps-est 2025 06 17 (2).xlsx": None,
        "index-eps-est 2025 06 17\n.xlsx": None,
        "index-eps est 2025 06 17.xlsx": None,
        "index-eps-est_2025_06_17.xlsx": None,
        "index-eps-est 2025 06 17": None,
        "2025-06-17": None,
        "": None,
    }
    assert_maps(spark, STRING, parsing.file_date("x"), cases)


def test_parses_dates_from_text_cells(spark):
    cases = {
        "3/31/2025": date(2025, 3, 31),
        "03/01/2025 (75% in)": date(2025, 3, 1),
        "31/3/2025": None,
        "3/31/25": None,
        "3/31/2025*": None,
        " 3/31/2025": None,
        "2025-03-31": None,
        None: None,
    }
    assert_maps(spark, STRING, parsing.parse_cell_date(lit(None), "x"), cases)


def test_parses_sector_names(spark):
    cases = {
        "Alpha 80 Real Estate (note) (another)": "Real_Estate",
        "Alpha 80 Öl & Gas  ": "Öl_&_Gas",
        "Alpha  80 Banks": "80_Banks",
        "Alpha 80 Banks(new)": "Banks(new)",
        "Alpha 80 (Banks)": None,
        "Alpha 80 ": None,
        "Banks": None,
    }
    assert_maps(spark, STRING, parsing.parse_sector_name("x"), cases)


def test_parses_headers_and_row_labels(spark):
    headers = {
        "2024 EPS": 2024,
        "2025E P/E": 2025,
        "2024 eps": None,
        "FY24 EPS": None,
        "2024 EPS ": None,
    }
    assert_maps(spark, STRING, parsing.parse_sector_header_year("x"), headers)
    text_years = {
        "2008*": 2008,
        "2008* restated": 2008,
        "2008": 2008,
        "2008 *": None,
        "08": None,
    }
    assert_maps(
        spark,
        STRING,
        parsing.parse_margin_year(lit(None).cast("double"), "x"),
        text_years,
    )
    numeric_years = {2008.0: 2008, 2008.5: None, 999.0: None, 1e300: None}
    assert_maps(
        spark, DOUBLE, parsing.parse_margin_year(col("x"), lit(None)), numeric_years
    )
    assert_maps(
        spark,
        STRING,
        parsing.parse_margin_quarter("x"),
        {"Q4 margin": 4, "Q1": 1, "Q5": None, "Q1:": None},
    )


def test_quarter_labels_and_ordinals_cross_year_boundaries(spark):
    labels = {
        date(2024, 12, 31): "2024-Q4",
        date(2025, 1, 1): "2025-Q1",
        date(999, 6, 30): "0999-Q2",
        None: None,
    }
    assert_maps(spark, DATE, periods.date_to_quarter_label("x"), labels)
    next_quarter = periods.ordinal_to_quarter_label(
        periods.quarter_label_to_ordinal("x") + 1
    )
    assert_maps(
        spark, STRING, next_quarter, {"2024-Q3": "2024-Q4", "2024-Q4": "2025-Q1"}
    )


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC): date(year, 12, 31)
        for year in (1969, 2024)
    }
    assert_maps(spark, TIMESTAMP, periods.utc_date("x"), cases)


def test_earnings_quality_truncates_toward_zero_and_is_null_on_int32_overflow(spark):
    pairs = [
        (89.9, 100.0),
        (-89.9, 100.0),
        (130.2, 100.0),
        (1e9, 1.0),
        (1.0, 0.0),
        (None, 1.0),
    ]
    df = make_df(
        spark,
        make_struct(**double_fields("rep_eps_12m", "op_eps_12m")),
        "rep_eps_12m op_eps_12m",
        pairs,
    )
    assert [row[0] for row in df.select(valuation.earnings_quality()).collect()] == [
        89,
        -89,
        130,
        None,
        None,
        None,
    ]


def test_clip_negative_preserves_nulls(spark):
    assert_maps(
        spark,
        DOUBLE,
        valuation.clip_negative(col("x")),
        {-1.0: 0.0, 2.0: 2.0, None: None},
    )
