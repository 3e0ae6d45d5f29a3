"""Read raw cell values from a single XLSX file (ECMA-376). All interpretation happens in Spark.

Memory use is bounded regardless of file size: parts are streamed, and cell and shared string buffers are capped.
"""

import math
import posixpath
import re
import zipfile
from collections import deque
from collections.abc import Collection, Iterable, Iterator
from datetime import date, timedelta
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# The standard's built-in number formats that display a day, month or year.
BUILT_IN_DATE_FORMATS = {
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    36,
    50,
    51,
    52,
    53,
    54,
    57,
    58,
}
FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[(?![hs]+\])[^\]]*\]')
ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
MOST_ROWS, MOST_COLUMNS = 2**20, 2**14

# Approximate limit for each of the cell and shared string buffers, and the per-object overhead excluding text.
HELD_BYTES, OBJECT_BYTES = 32 * 2**20, 200
# No spreadsheet program writes this much XML for one row or string.
LONGEST_ELEMENT_BYTES = 32 * 2**20
BLOCK_BYTES = 2**16

CellValue = str | float | date
Cell = tuple[tuple[str, int, int], CellValue]


class SharedStringChunk(NamedTuple):
    """A contiguous chunk of a workbook's shared strings, starting at index ``first``."""

    first: int
    texts: list[str]
    is_last: bool

    def get(self, number: int) -> str:
        """Return the shared string at index ``number``, or an empty string if it is in another chunk."""
        offset = number - self.first
        return (
            self.texts[offset]
            if offset >= 0 and (offset < len(self.texts) or self.is_last)
            else ""
        )


def read_cells(
    file: BinaryIO, sheets: Collection[str] | None = None, active_only: bool = False
) -> Iterable[Cell]:
    """Read every value with its sheet, row and column from all sheets, the named sheets, or the active sheet.

    Raises before returning any cell if a selected sheet is incomplete; other sheets are not read. To guarantee this, a
    workbook too large to buffer gets a validation pass first. The file must stay open until the cells are consumed.
    """
    package = zipfile.ZipFile(file)
    cells = _iter_cells(package, sheets, active_only)
    buffer = []
    remaining_bytes = HELD_BYTES
    for cell in cells:
        buffer.append(cell)
        remaining_bytes -= (
            OBJECT_BYTES + len(cell[1]) if isinstance(cell[1], str) else OBJECT_BYTES
        )
        if remaining_bytes < 0:
            buffer.clear()
            deque(cells, maxlen=0)
            return _iter_cells(package, sheets, active_only)
    return buffer


def _iter_cells(
    package: zipfile.ZipFile, wanted: Collection[str] | None, active_only: bool
) -> Iterator[Cell]:
    """Yield non-empty cells, scanning the sheets once per shared string chunk. Nearly all workbooks have one chunk."""
    workbook_path = dict(_read_relationships(package, "").values())["officeDocument"]
    workbook = _parse_part(package, workbook_path)
    relationships = _read_relationships(package, workbook_path)
    parts = dict(relationships.values())
    date_styles = _read_date_styles(package, parts.get("styles"))
    from_1904 = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )

    sheets = workbook.findall("{*}sheets/{*}sheet")
    if not sheets:
        raise ValueError("the file holds no sheets")
    if active_only:
        view = workbook.find("{*}bookViews/{*}workbookView")
        sheets = [sheets[0 if view is None else int(view.get("activeTab", 0))]]
    elif wanted is not None:
        sheets = [sheet for sheet in sheets if sheet.attrib["name"] in wanted]
    rel_ids = {
        sheet.attrib["name"]: [
            val for key, val in sheet.items() if key.endswith("}id")
        ][0]
        for sheet in sheets
    }

    for strings in _iter_shared_string_chunks(package, parts.get("sharedStrings")):
        for sheet_name, rel_id in rel_ids.items():
            for row_no, col_no, cell in _iter_sheet_cells(
                package, relationships[rel_id][1]
            ):
                should_parse = strings.first == 0 or cell.get("t") == "s"
                if (
                    should_parse
                    and (
                        value := _parse_cell_value(
                            cell, strings, date_styles, from_1904
                        )
                    )
                    != ""
                ):
                    yield (sheet_name, row_no, col_no), value


def _parse_part(package: zipfile.ZipFile, path: str) -> Element:
    """Parse a part in memory. Intended for the small parts that only reference other parts."""
    if package.getinfo(path).file_size > LONGEST_ELEMENT_BYTES:
        raise ValueError(f"{path} is too long")
    return ElementTree.fromstring(package.read(path))


def _iter_elements(
    package: zipfile.ZipFile, path: str | None, depth: int
) -> Iterator[tuple[Element, Element]]:
    """Stream ``(parent, element)`` pairs ``depth`` levels below a part's root. Yield nothing if ``path`` is None."""
    if path is None:
        return
    builder = ElementTree.TreeBuilder()
    root = builder.start("part", {})
    parser = ElementTree.XMLParser(target=builder)
    pending_bytes = 0
    with package.open(path) as stream:
        while block := stream.read(BLOCK_BYTES):
            parser.feed(block)
            completed = list(_detach_completed_elements(root, depth, is_open=True))
            pending_bytes = 0 if completed else pending_bytes + len(block)
            if pending_bytes > LONGEST_ELEMENT_BYTES:
                raise ValueError(f"a row or string of {path} is too long")
            yield from completed
    parser.close()
    yield from _detach_completed_elements(root, depth, is_open=False)


def _detach_completed_elements(
    parent: Element, depth: int, is_open: bool
) -> Iterator[tuple[Element, Element]]:
    """Yield and detach a partial tree's completed elements. Only an open element's last child can be incomplete."""
    n_completed = len(parent) - is_open
    for i, child in enumerate(parent):
        if depth > 0:
            yield from _detach_completed_elements(child, depth - 1, i == n_completed)
        elif i < n_completed:
            yield parent, child
    del parent[:n_completed]


def _iter_shared_string_chunks(
    package: zipfile.ZipFile, path: str | None
) -> Iterator[SharedStringChunk]:
    start, texts, remaining_bytes = 0, [], HELD_BYTES
    for _, item in _iter_elements(package, path, 1):
        if item.tag.endswith("}si"):
            if remaining_bytes < 0:
                yield SharedStringChunk(start, texts, is_last=False)
                start = start + len(texts)
                texts = []
                remaining_bytes = HELD_BYTES
            texts.append(_extract_text(item))
            remaining_bytes -= OBJECT_BYTES // 4 + len(texts[-1])
    yield SharedStringChunk(start, texts, is_last=True)


def _read_relationships(
    package: zipfile.ZipFile, path: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each of a part's relationships, keyed by relationship ID."""
    folder, name = posixpath.split(path)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _parse_part(package, posixpath.join(folder, "_rels", f"{name}.rels"))
    }


def _read_date_styles(package: zipfile.ZipFile, path: str | None) -> set[str]:
    """Return the IDs of the cell styles that format a number as a date."""
    custom_formats, format_ids = {}, []
    for parent, item in _iter_elements(package, path, 2):
        if parent.tag.endswith("}numFmts"):
            custom_formats[int(item.get("numFmtId"))] = item.get("formatCode")
        elif parent.tag.endswith("}cellXfs"):
            format_ids.append(int(item.get("numFmtId", 0)))

    def is_date_format(format_id: int) -> bool:
        if format_id not in custom_formats:
            return format_id in BUILT_IN_DATE_FORMATS
        letters = set(FORMAT_LITERAL_PATTERN.sub("", custom_formats[format_id].lower()))
        # In a format with hours or seconds, "m" means minutes.
        return bool(letters & {"d", "y"}) or (
            "m" in letters and not letters & {"h", "s"}
        )

    return {
        str(style_id)
        for style_id, format_id in enumerate(format_ids)
        if is_date_format(format_id)
    }


def _iter_sheet_cells(
    package: zipfile.ZipFile, path: str
) -> Iterator[tuple[int, int, Element]]:
    """Stream a sheet's cells, one per address. Rows and cells without an address follow the previous one."""
    row_no, seen_rows = 0, bytearray(MOST_ROWS + 1)
    for _, row in _iter_elements(package, path, 2):
        if not row.tag.endswith("}row"):
            continue
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        cells = {}
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            col_no = 0 if letters else col_no + 1
            for letter in letters:
                col_no = col_no * 26 + ord(letter) - ord("A") + 1
            if not (0 < row_no <= MOST_ROWS and 0 < col_no <= MOST_COLUMNS):
                raise ValueError("a cell lies outside the sheet")
            cells[col_no] = row_no, col_no, cell
        if cells:
            if seen_rows[row_no]:
                raise ValueError(f"row {row_no} is given twice")
            seen_rows[row_no] = True
            yield from cells.values()


def _parse_cell_value(
    cell: Element, strings: SharedStringChunk, date_styles: set[str], from_1904: bool
) -> CellValue:
    """Return a cell's value or cached formula result, or an empty string if it has neither."""
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    raw_value = cell.findtext(cell.tag[:-1] + "v")
    if not raw_value:
        return ""
    if cell_type == "n":
        number = float(raw_value)
        if not math.isfinite(number):
            return raw_value
        return (
            _serial_to_date(number, from_1904)
            if cell.get("s", "0") in date_styles
            else number
        )
    if cell_type == "s":
        return strings.get(int(raw_value))
    if cell_type == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE"
    return (
        date.fromisoformat(raw_value.partition("T")[0])
        if cell_type == "d" and "-" in raw_value
        else raw_value
    )


def _extract_text(item: Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic hints."""
    text = "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _serial_to_date(serial: float, from_1904: bool) -> date | float:
    """Convert an Excel date serial to a date. The 1900 system counts the nonexistent 29 February 1900 as day 60."""
    epoch = (
        date(1904, 1, 1) if from_1904 else date(1899, 12, 31 if 0 < serial < 60 else 30)
    )
    try:
        return epoch + timedelta(days=math.floor(serial))
    except OverflowError:
        return serial
