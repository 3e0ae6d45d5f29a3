"""Tests for parsing individual XLSX files. The corrupt files are synthetic."""

import io
import tracemalloc
from datetime import date
from zipfile import BadZipFile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.workbooks import build_xlsx_package, to_xlsx
from yieldgap.sources import xlsx

CELL_ADDRESSES = st.tuples(
    st.sampled_from(["A&B", "Übersicht"]), st.integers(1, 2**20), st.integers(1, 2**14)
)
CELL_VALUES = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False),
    st.dates(date(1904, 1, 1)),
    st.text(
        st.characters(
            categories=["L", "N", "P", "S", "Zs"], include_characters="\n\r\t"
        ),
        min_size=1,
    ),
    st.just("_x0041_"),
)


def read_cells(content: bytes, **options) -> dict:
    cells = list(xlsx.read_cells(io.BytesIO(content), **options))
    assert len(cells) == len(dict(cells))
    return dict(cells)


def read_row_values(cells: str, **options) -> list:
    return list(
        read_cells(build_xlsx_package({"S": f"<row>{cells}</row>"}, **options)).values()
    )


@settings(database=None, deadline=None)
@given(st.dictionaries(CELL_ADDRESSES, CELL_VALUES), st.booleans(), st.booleans())
def test_cells_round_trip(cells, from_1904, shared_strings):
    assert read_cells(to_xlsx(cells, from_1904, shared_strings)) == cells


def test_formulas_errors_and_booleans_return_displayed_values():
    cells = (
        '<c><f>1+1</f><v>2</v></c><c t="str"><f>"n/a"</f><v>n/a</v></c><c t="e"><v>#N/A</v></c>'
        '<c t="b"><v>1</v></c><c t="b"><v>0</v></c><c t="d"><v>2025-03-31T12:00:00</v></c>'
    )
    assert read_row_values(cells) == [
        2.0,
        "n/a",
        "#N/A",
        "TRUE",
        "FALSE",
        date(2025, 3, 31),
    ]


def test_rich_text_is_concatenated_without_phonetic_hints():
    rich_text = (
        "<r><t>ACT</t></r><r><rPr><b/></rPr><t>UALS</t></r><rPh><t>hint</t></rPh>"
    )
    cells = f'<c t="s"><v>0</v></c><c t="inlineStr"><is>{rich_text}</is></c>'
    assert read_row_values(cells, strings=[rich_text]) == ["ACTUALS", "ACTUALS"]


def test_empty_cells_are_skipped_without_shifting_addresses():
    rows = '<row r="4"><c s="1"/><c t="s"><v>0</v></c><c><f>A1</f></c><c><v>1</v></c></row><row><c><v>2</v></c></row>'
    assert read_cells(build_xlsx_package({"S": rows}, strings=["<t/>"])) == {
        ("S", 4, 4): 1.0,
        ("S", 5, 1): 2.0,
    }


@pytest.mark.parametrize("code", [14, 22, r"yyyy\-mm\-dd", "[$-409]mmm", "d/m/yy h:mm"])
def test_date_formats_return_dates_in_1900_and_1904_systems(code):
    cell = '<c s="1"><v>45747.75</v></c>'
    assert read_row_values(cell, formats=[0, code]) == [date(2025, 3, 31)]
    assert read_row_values(cell, formats=[0, code], from_1904=True) == [
        date(2029, 4, 1)
    ]


@pytest.mark.parametrize(
    "code",
    [2, 20, "General", r"0.00;[Red]\-0.00", '0 "days"', r"0\d", "[h]:mm", "mm:ss"],
)
def test_non_date_formats_return_numbers(code):
    assert read_row_values('<c s="1"><v>45747.75</v></c>', formats=[0, code]) == [
        45747.75
    ]


def test_handles_1900_leap_year_bug_and_out_of_range_serials():
    cells = "".join(f'<c s="1"><v>{serial}</v></c>' for serial in (1, 59, 61, 1e12))
    assert read_row_values(cells) == [
        date(1900, 1, 1),
        date(1900, 2, 28),
        date(1900, 3, 1),
        1e12,
    ]


def test_reads_active_sheet_when_it_is_not_first():
    content = build_xlsx_package(
        {"Notes": "<row><c><v>1</v></c></row>", "Rates": "<row><c><v>2</v></c></row>"},
        active=1,
    )
    assert read_cells(content, active_only=True) == {("Rates", 1, 1): 2.0}


@pytest.mark.parametrize(
    "content",
    [b"", b"<html>sign in</html>", to_xlsx({})[:-30]],
    ids=["empty", "page", "cut"],
)
def test_failed_downloads_raise_bad_zip_file(content):
    with pytest.raises(BadZipFile):
        read_cells(content)


def test_rejects_out_of_bounds_cell_address():
    with pytest.raises(ValueError, match="outside the sheet"):
        read_cells(
            build_xlsx_package({"S": '<row r="9999999999"><c><v>1</v></c></row>'})
        )


def test_deduplicates_cells_and_rejects_duplicate_rows():
    assert read_row_values('<c r="A1"><v>1</v></c><c r="A1"><v>2</v></c>') == [2.0]
    with pytest.raises(ValueError, match="given twice"):
        read_cells(build_xlsx_package({"S": '<row r="3"><c><v>1</v></c></row>' * 2}))


def test_parses_only_requested_sheets():
    content = build_xlsx_package(
        {"Broken": "<row><c>", "Wanted": "<row><c><v>2</v></c></row>"}
    )
    assert read_cells(content, sheets=["Wanted", "Absent"]) == {("Wanted", 1, 1): 2.0}


def test_large_sheet_with_many_strings_is_fully_read_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(xlsx, "HELD_BYTES", 2_000_000)
    cells = {("S", row, 1): f"{row} " * 200 for row in range(1, 12_001)} | {
        ("S", 7, 2): 1.5,
        ("T", 1, 1): "7 " * 200,
    }
    file = io.BytesIO(to_xlsx(cells))
    tracemalloc.start()
    matches = [cells[address] == value for address, value in xlsx.read_cells(file)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches == [True] * len(cells) and peak_bytes < 8_000_000


@pytest.mark.parametrize("damage", ["<c><v>no number</v></c>", '<c t="s"><v>1</v></c>'])
def test_corruption_at_end_of_large_sheet_raises_before_yielding_cells(
    monkeypatch, damage
):
    monkeypatch.setattr(xlsx, "HELD_BYTES", 1000)
    content = build_xlsx_package(
        {"S": "<row><c><v>1</v></c></row>" * 5000 + f"<row>{damage}</row>"},
        strings=["<t>only</t>"],
    )
    with pytest.raises((ValueError, IndexError)):
        xlsx.read_cells(io.BytesIO(content))


def test_rejects_cell_exceeding_decompressed_size_limit(monkeypatch):
    monkeypatch.setattr(xlsx, "LONGEST_ELEMENT_BYTES", 200_000)
    with pytest.raises(ValueError, match="too long"):
        read_row_values(f'<c t="inlineStr"><is><t>{"x" * 1_000_000}</t></is></c>')
