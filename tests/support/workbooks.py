"""Helpers for building synthetic workbooks as cell dictionaries and XLSX files."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import groupby
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import make_arrow_table
from yieldgap.schemas import SHEET_CELLS

Cells = dict[tuple[str, int, int], object]

MAIN = "ESTIMATES&PEs"
QUARTERLY = "QUARTERLY DATA"
SECTOR = "SECTOR EPS"
MEASURE_COLUMNS = (3, 4, 6, 7, 9, 10)
FUNDAMENTAL_COLUMNS = (4, 5, 6, 7, 9)

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def format_quarter(day: date) -> str:
    return f"{day.year:04d}-Q{(day.month + 2) // 3}"


def quarter_end(day: date, offset: int = 0) -> date:
    """Return the last day of the quarter ``offset`` quarters after the one containing ``day``."""
    year, quarter = divmod(day.year * 4 + (day.month - 1) // 3 + offset + 1, 4)
    return date(year, quarter * 3 + 1, 1) - timedelta(days=1)


def earnings_file_name(day: date, kind: str = "est") -> str:
    return f"index-eps-{kind} {day:%Y %m %d}.xlsx"


def earnings_book(
    as_of: date,
    eps: float = 10.0,
    history: int = 4,
    forecasts: int = 5,
    top: int = 2,
    sectors: Sequence[str] = ("Banks",),
) -> Cells:
    """Build a valid workbook with all earnings set to ``eps`` and history ending two quarters before ``as_of``."""
    cells = {
        (MAIN, top, 1): "Date",
        (MAIN, top, 4): as_of,
        (MAIN, top + 1, 4): 1000.0,
        (MAIN, top + 3, 1): "ESTIMATES",
    }

    def set_row(
        sheet: str, row: int, day: date, columns: Iterable[int], value: float
    ) -> None:
        cells.update(
            {(sheet, row, 1): day} | {(sheet, row, column): value for column in columns}
        )

    for n in range(forecasts):
        set_row(
            MAIN,
            top + 4 + n,
            quarter_end(as_of, forecasts - n - 2),
            MEASURE_COLUMNS,
            eps,
        )
    actuals_row = top + 5 + forecasts
    cells |= {
        (MAIN, actuals_row - 2, 2): 990.0,
        (MAIN, actuals_row, 1): "ACTUALS",
        (QUARTERLY, 3, 1): "END",
    }
    for n in range(history):
        set_row(
            MAIN, actuals_row + 1 + n, quarter_end(as_of, -2 - n), MEASURE_COLUMNS, eps
        )
        set_row(QUARTERLY, 4 + n, quarter_end(as_of, -2 - n), FUNDAMENTAL_COLUMNS, 2.0)
        cells[MAIN, actuals_row + 1 + n, 2] = 900.0

    margins_row = actuals_row + history + 2
    years = range(as_of.year, quarter_end(as_of, -1 - history).year - 1, -1)
    cells |= {(MAIN, margins_row, 1): "QTR"} | {
        (MAIN, margins_row + q, 1): f"Q{q} margin" for q in range(1, 5)
    }
    cells |= {(SECTOR, 8, 3): 1.0} | {
        (SECTOR, 9 + n, 1): f"Alpha 80 {name}" for n, name in enumerate(sectors)
    }
    for n, year in enumerate(years):
        cells |= {(MAIN, margins_row, 2 + n): float(year)} | {
            (MAIN, margins_row + q, 2 + n): 0.1 for q in range(1, 5)
        }
        for column, measure, value in (
            (5 + 2 * n, "EPS", eps),
            (6 + 2 * n, "P/E", 20.0),
        ):
            cells[SECTOR, 6, column] = f"{year} {measure}"
            start_rows = (8, 63) if year < as_of.year else (8,)
            cells |= {
                (SECTOR, start + k, column): value
                for start in start_rows
                for k in range(len(sectors) + 1)
            }
    return cells


def rate_book(rates: Iterable[tuple[object, object]]) -> Cells:
    cells = {
        ("Rates", 12 + n, 1 + k): value
        for n, pair in enumerate(rates)
        for k, value in enumerate(pair)
    }
    return {("Rates", 11, 1): "Date"} | {
        address: value for address, value in cells.items() if value is not None
    }


def make_cell_records(index_id: str, file_name: str, cells: Cells) -> list[dict]:
    """Convert cells to ``sheet_cells`` records. ``None`` produces an empty cell."""
    field_by_type = {
        str: "text_val",
        float: "num_val",
        date: "date_val",
        type(None): "num_val",
    }
    return [
        dict(
            index_id=index_id,
            file_name=file_name,
            sheet=sheet,
            row_no=row,
            col_no=column,
        )
        | {field_by_type[type(value)]: value}
        for (sheet, row, column), value in cells.items()
    ]


def make_cells_df(spark: SparkSession, cells_by_file: dict[str, Cells]) -> DataFrame:
    """Build a ``sheet_cells`` DataFrame for index ``a`` from workbook cells keyed by file name."""
    records = [
        record
        for name, cells in cells_by_file.items()
        for record in make_cell_records("a", name, cells)
    ]
    return spark.createDataFrame(make_arrow_table(SHEET_CELLS, records))


def to_xlsx(
    cells: Cells, from_1904: bool = False, shared_strings: bool = True
) -> bytes:
    """Serialize cells to an XLSX file with the first sheet active."""
    strings: dict[str, int] = {}

    def render_text(text: str) -> str:
        return f'<t xml:space="preserve">{escape(text.replace("_x", "_x005F_x"), {chr(13): "&#13;"})}</t>'

    def render_cell(row: int, column: int, value: object) -> str:
        column_letters = ""
        while column:
            column, digit = divmod(column - 1, 26)
            column_letters = chr(65 + digit) + column_letters
        tag_start = f'<c r="{column_letters}{row}"'
        if value is None:
            return f'{tag_start} s="1"/>'
        if isinstance(value, date):
            return f'{tag_start} s="1"><v>{(value - (date(1904, 1, 1) if from_1904 else date(1899, 12, 30))).days}</v></c>'
        if isinstance(value, float):
            return f"{tag_start}><v>{value!r}</v></c>"
        if shared_strings:
            return f'{tag_start} t="s"><v>{strings.setdefault(value, len(strings))}</v></c>'
        return f'{tag_start} t="inlineStr"><is>{render_text(value)}</is></c>'

    sheets = {}
    for name in dict.fromkeys(sheet for sheet, _, _ in cells):
        rows = groupby(
            sorted(address[1:] for address in cells if address[0] == name),
            key=lambda address: address[0],
        )
        sheets[name] = "".join(
            f'<row r="{row}">{"".join(render_cell(*address, cells[(name, *address)]) for address in addresses)}</row>'
            for row, addresses in rows
        )
    return build_xlsx_package(
        sheets or {"Empty": ""},
        [render_text(text) for text in strings],
        from_1904=from_1904,
    )


def build_xlsx_package(
    sheets: dict[str, str],
    strings: Sequence[str] = (),
    formats: Sequence[int | str] = (0, 14),
    from_1904: bool = False,
    active: int = 0,
) -> bytes:
    """Build an XLSX file from row and shared string XML. Style ``n`` uses the number format ``formats[n]``."""

    def render_relationships(*relationships: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
            for n, (kind, target) in enumerate(relationships)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    format_ids = [
        code if isinstance(code, int) else 200 + n for n, code in enumerate(formats)
    ]
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(c)}/>'
        for n, c in zip(format_ids, formats)
        if n != c
    )
    styles_xml = "".join(f'<xf numFmtId="{n}"/>' for n in format_ids)
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            *(("worksheet", f"worksheets/s{n}.xml") for n in range(len(sheets))),
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(from_1904)}"/>'
            f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/styles.xml": (
            f"<styleSheet {SPREADSHEET_XMLNS}><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
        "xl/strings.xml": f"<sst {SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in strings)}</sst>",
    }
    for n, rows_xml in enumerate(sheets.values()):
        parts[f"xl/worksheets/s{n}.xml"] = (
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()
