"""Tests of block detection and extraction. The misspelled labels and malformed dates are synthetic."""

from datetime import date

from tests.support.comparing import assert_same_rows
from tests.support.workbooks import (
    MAIN,
    QUARTERLY,
    SECTOR,
    make_cells_df,
    earnings_book,
    earnings_file_name,
    rate_book,
)
from yieldgap import layout
from yieldgap.operators import blocks, rates, sheets, workbook_checks
from yieldgap.operators.margin_grid import margins
from yieldgap.operators.sector_sheet import sector_years

DAY = date(2025, 5, 15)
NAME = earnings_file_name(DAY)


def make_column_a_cells(*values, sheet=MAIN):
    return {(sheet, row, 1): value for row, value in enumerate(values, start=1)}


def test_block_ends_at_blank_cell_stop_label_or_end_of_sheet(spark):
    workbooks = {
        "blank": make_column_a_cells("ACTUALS", DAY, " ", None, DAY),
        "stop": make_column_a_cells("ESTIMATES", DAY, DAY, "Actuals", DAY, "ACTUALS"),
        "stop after a higher label": make_column_a_cells(
            "ACTUALS", None, "ESTIMATES", DAY, "Actuals", DAY
        ),
        "empty": make_column_a_cells("ESTIMATES", "ACTUALS"),
        "misspelt": make_column_a_cells("ESTIMATES ", DAY, "actuals", DAY),
        "other sheet": make_column_a_cells("ACTUALS", DAY, sheet=QUARTERLY),
    }
    expected = [
        ("blank", None, 2),
        ("stop", 2, 2),
        ("stop after a higher label", 1, 0),
        ("empty", 0, 0),
        ("misspelt", None, None),
        ("other sheet", None, None),
    ]
    cells_df = make_cells_df(spark, workbooks)
    block_lengths_df = sheets.summarize_workbooks(cells_df.union(cells_df)).select(
        "file_name", "forecast_rows", "history_rows"
    )
    assert_same_rows(block_lengths_df, expected)


def test_annual_column_range_is_between_first_two_blanks(spark):
    populated_columns = {
        "usual": [3, 4, 6, 7, 9],
        "no quarters": [4, 5],
        "two blanks": [3, 6, 7],
        "no years": [2, 3, 4],
    }
    workbooks = {
        name: {(SECTOR, 8, column): 1.0 for column in columns}
        for name, columns in populated_columns.items()
    }
    ranges_df = sheets.summarize_workbooks(make_cells_df(spark, workbooks)).select(
        "file_name", "annual_first_col", "annual_last_col"
    )
    expected = [
        ("usual", 6, 7),
        ("no quarters", 4, 5),
        ("two blanks", None, None),
        ("no years", None, None),
    ]
    assert_same_rows(ranges_df, expected)


def test_reports_reason_for_each_validation_failure(spark):
    overrides_by_reason = {
        "the label QTR is missing": {(MAIN, 18, 1): "Qtr"},
        "the fundamentals block is empty": {(QUARTERLY, 4, 1): None},
        "the sector sheet has no annual columns": {(SECTOR, 8, 5): None},
        "the as-of date is unreadable": {(MAIN, 2, 4): 45792.0},
        "the date of the second price is unreadable": {(MAIN, 10, 1): None},
        "a block has an unreadable date": {(MAIN, 14, 1): "Sep 2024"},
        None: {(MAIN, 14, 3): "#N/A"},
    }
    file_names = {
        reason: earnings_file_name(DAY, str(n))
        for n, reason in enumerate(overrides_by_reason)
    }
    workbooks = {
        file_names[reason]: earnings_book(DAY) | overrides
        for reason, overrides in overrides_by_reason.items()
    }
    summary_df = sheets.summarize_workbooks(
        make_cells_df(spark, workbooks | {"index-eps.xlsx": earnings_book(DAY)})
    )
    expected = [*file_names.items(), ("its name holds no date", "index-eps.xlsx")]
    assert_same_rows(summary_df.select("problem", "file_name"), expected)


def test_text_measures_become_null_and_undated_rows_are_retained(spark):
    workbook = make_column_a_cells("ACTUALS", "3/31/2025 (prelim.)", "soon") | {
        (MAIN, 2, 2): "12.5",
        (MAIN, 3, 2): 7.0,
    }
    history_df = blocks.extract_block_rows(
        sheets.build_sheet_rows(make_cells_df(spark, {NAME: workbook})),
        layout.HISTORY_BLOCK,
    )
    assert_same_rows(
        history_df.select("row_no", "yr_qtr", "price"),
        [(2, "2025-Q1", None), (3, None, 7.0)],
    )


def test_margin_grid_deduplicates_by_topmost_then_leftmost_cell(spark):
    headers = {2: 2024.0, 3: "note", 4: "2024*", 5: "2023*", 7: 2022.0}
    workbook = make_column_a_cells("QTR", "Q2 margin", "total", "Q2", "Q1", "Q3")
    workbook |= {(MAIN, 1, column): header for column, header in headers.items()}
    workbook |= {
        (MAIN, row, column): row + column / 10
        for row in range(2, 7)
        for column in range(2, 8)
    }
    cells_df = make_cells_df(spark, {NAME: workbook | {(MAIN, 2, 5): None}})
    margins_df = margins(
        cells_df, sheets.find_anchor_rows(cells_df, layout.MARGINS_ANCHOR)
    )
    expected = [("2024-Q2", 2.2), ("2024-Q1", 5.2), ("2023-Q2", None), ("2023-Q1", 5.5)]
    assert_same_rows(margins_df.select("yr_qtr", "op_margin"), expected)


def test_reported_sectors_are_matched_by_position_and_deduplicated(spark):
    workbook = earnings_book(
        DAY, history=1, sectors=["Banks", "", "Banks", "Index", "Farm Products (new)"]
    )
    workbook |= {
        (SECTOR, 64, 1): "Alpha 80 Fuels",
        (SECTOR, 64, 7): 3.0,
        (SECTOR, 6, 8): "2024 EPS",
    }
    cells_df = make_cells_df(spark, {NAME: workbook})
    sectors_df = (
        sector_years(cells_df)
        .filter("yr = 2024")
        .select("sector", "sector_pos", "op_eps", "op_pe", "rep_eps")
    )
    expected = [
        ("Index", 0, 10.0, None, 10.0),
        ("Banks", 1, 10.0, None, 3.0),
        ("Farm_Products", 5, 10.0, None, 10.0),
    ]
    assert_same_rows(sectors_df, expected)
    mismatched_df = workbook_checks.find_mismatched_sectors(cells_df).filter(
        "rep_sector IS NOT NULL"
    )
    assert_same_rows(
        mismatched_df.select("sector_pos", "op_sector", "rep_sector"),
        [(1, "Banks", "Fuels")],
    )


def test_quarter_has_one_price_row_and_latest_rate_even_if_null_or_after_as_of(spark):
    workbook = earnings_book(DAY, history=1) | {(MAIN, 10, 1): date(2025, 4, 30)}
    quotes = [(date(2025, 6, 30), 1.0), (date(2025, 6, 30), 2.0)]
    quotes += [(date(2024, 12, 31), "#N/A"), (date(2024, 12, 1), 9.0)]
    cells_df = make_cells_df(spark, {NAME: workbook})
    quarterly_rates_df = rates.get_valid_rates(
        rates.rate_rows(make_cells_df(spark, {"real-rate.xlsx": rate_book(quotes)}))
    )
    quarters_df = blocks.build_quarter_table(
        cells_df,
        sheets.build_sheet_rows(cells_df),
        sheets.summarize_workbooks(cells_df),
        quarterly_rates_df,
    )
    expected = [
        ("2024-Q4", 900.0, 10.0, None, 0.1, 2.0),
        ("2025-Q2", 1000.0, None, 2.0, 0.1, None),
    ]
    assert_same_rows(
        quarters_df.select(
            "yr_qtr", "price", "op_eps", "real_int_rate", "op_margin", "div_ps"
        ),
        expected,
    )


def test_missing_dates_are_reported_for_overlapping_locations_and_blank_rows(spark):
    workbooks = {
        "twice": make_column_a_cells("ESTIMATES", "n/a", None, "ACTUALS"),
        "blank": make_column_a_cells(None, None, None, "ACTUALS"),
    }
    cells_df = make_cells_df(spark, workbooks)
    missing_dates_df = workbook_checks.find_missing_dates(
        cells_df, sheets.build_sheet_rows(cells_df), rates.rate_rows(cells_df)
    )
    expected = [("twice", "forecast", 2, "n/a"), ("twice", "second_price", 2, "n/a")]
    expected += [("blank", "second_price", 2, None)]
    assert_same_rows(
        missing_dates_df.select("file_name", "place", "row_no", "found_text"), expected
    )


def test_duplicate_workbook_detection_ignores_only_blank_and_repeated_cells(spark):
    workbook = {(MAIN, 1, 1): "x" * 30_000, (MAIN, 1, 2): 0.0, (MAIN, 2, 1): 1.0}
    workbooks = {
        "b": workbook,
        "a": workbook | {(MAIN, 9, 9): None, (MAIN, 1, 2): -0.0},
        "last letter": workbook | {(MAIN, 1, 1): "x" * 29_999 + "y"},
        "swapped": workbook | {(MAIN, 1, 2): 1.0, (MAIN, 2, 1): 0.0},
        "as text": workbook | {(MAIN, 2, 1): "1.0"},
        "blank": {(MAIN, 1, 1): None},
        "also blank": {(MAIN, 1, 1): None},
    }
    duplicates_df = workbook_checks.copies(
        make_cells_df(spark, workbooks).union(make_cells_df(spark, {"b": workbook}))
    )
    assert_same_rows(duplicates_df.drop("index_id"), [("a", "a", 2), ("b", "a", 2)])
