"""Naive reference implementation of the refresh, processing each index cell by cell with plain dictionaries."""

import io
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from itertools import count, takewhile

import pyarrow.parquet as pq

from tests.support.workbooks import (
    FUNDAMENTAL_COLUMNS,
    MAIN,
    MEASURE_COLUMNS,
    QUARTERLY,
    SECTOR,
    Cells,
    format_quarter,
)
from yieldgap.sources import xlsx


def records(data_dir: str, table: str) -> dict[str, list[dict]]:
    """Read a table and group its rows by index ID."""
    grouped = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        grouped[row["index_id"]].append(row)
    return grouped


def is_earnings(name: str) -> bool:
    return name.startswith("index-eps") and name.endswith(".xlsx")


def parse_date(pattern: str, text: str) -> date | None:
    try:
        return date(
            **{
                part: int(digits)
                for part, digits in re.match(pattern, text, re.ASCII)
                .groupdict()
                .items()
            }
        )
    except (AttributeError, ValueError):
        return None


def parse_file_name_date(name: str) -> date | None:
    return parse_date(r"[^ ]* (?P<year>\d{4}) (?P<month>\d\d?) (?P<day>\d\d?)\.", name)


def newness(name: str) -> tuple:
    return parse_file_name_date(name), name


def try_read_cells(content: bytes, active_sheet_only: bool = False) -> Cells | None:
    try:
        return dict(xlsx.read_cells(io.BytesIO(content), active_only=active_sheet_only))
    except Exception:
        return None


def parse_manifest(rows: list[dict]) -> dict | None:
    try:
        return (
            json.loads(rows[0]["body"])
            if rows
            else {"prev_files": [], "prev_used_files": []}
        )
    except ValueError:
        return None


class ReferenceWorkbook:
    def __init__(self, cells: Cells):
        self.cells = cells
        self.as_of_row = self.label(MAIN, "Date", "Data as of the close of:")
        self.actuals_row = self.label(MAIN, "ACTUALS", "Actuals")
        self.margins_row = self.label(MAIN, "QTR")
        self.as_of = self.day(MAIN, self.as_of_row, 4)
        self.forecast_rows = self.block(
            MAIN, self.label(MAIN, "ESTIMATES"), "ACTUALS", "Actuals"
        )
        self.history_rows = self.block(MAIN, self.actuals_row)
        self.fundamentals_rows = self.block(QUARTERLY, self.label(QUARTERLY, "END"))
        self.annual_columns = self.run(SECTOR, 8, 4 + len(self.run(SECTOR, 8, 3)))

    def label(self, sheet: str, *labels: str) -> int | None:
        return min(
            (
                row
                for _, row, _ in self.cells
                if self.cells.get((sheet, row, 1)) in labels
            ),
            default=None,
        )

    def block(self, sheet: str, label_row: int | None, *stop_labels: str) -> list[int]:
        rows = count(label_row + 1) if label_row else []
        return list(
            takewhile(
                lambda row: self.cells.get((sheet, row, 1)) not in (None, *stop_labels),
                rows,
            )
        )

    def run(self, sheet: str, row: int, start_column: int) -> list[int]:
        return list(
            takewhile(
                lambda column: (sheet, row, column) in self.cells, count(start_column)
            )
        )

    def text(self, *address) -> str:
        return value if isinstance(value := self.cells.get(address), str) else ""

    def numbers(self, sheet: str, row: int, columns) -> list[float | None]:
        return [
            v if isinstance(v := self.cells.get((sheet, row, column)), float) else None
            for column in columns
        ]

    def day(self, *address) -> date | None:
        parsed_date = parse_date(
            r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})( |\Z)",
            self.text(*address),
        )
        return (
            value if isinstance(value := self.cells.get(address), date) else parsed_date
        )

    def is_sound(self) -> bool:
        required = [
            self.as_of,
            self.margins_row,
            self.forecast_rows,
            self.history_rows,
            self.fundamentals_rows,
        ]
        return (
            all([*required, self.annual_columns])
            and all(
                self.day(MAIN, row, 1)
                for row in [
                    self.actuals_row - 2,
                    *self.forecast_rows,
                    *self.history_rows,
                ]
            )
            and all(self.day(QUARTERLY, row, 1) for row in self.fundamentals_rows)
        )

    def by_quarter(self, sheet: str, rows: list[int], columns) -> dict[str, list]:
        dated_rows = ((self.day(sheet, row, 1), row) for row in reversed(rows))
        return {
            format_quarter(day): [day, *self.numbers(sheet, row, columns)]
            for day, row in dated_rows
        }

    def margin(self, quarter: str) -> float | None:
        year, quarter_label = quarter.split("-")
        for row in range(self.margins_row + 1, self.margins_row + 5):
            for column in self.run(MAIN, self.margins_row, 2):
                header = MAIN, self.margins_row, column
                matches_year = (
                    self.cells[header] == int(year)
                    or self.text(*header).split("*")[0] == year
                )
                if (
                    matches_year
                    and self.text(MAIN, row, 1).split(" ")[0] == quarter_label
                ):
                    return self.numbers(MAIN, row, [column])[0]
        return None

    def quarters(self, rates: dict[str, float | None]) -> dict[str, list]:
        recent_row = self.actuals_row - 2
        columns = [2, *MEASURE_COLUMNS]
        candidates = [
            (True, row, self.day(MAIN, row, 1), self.numbers(MAIN, row, columns))
            for row in self.history_rows
        ]
        candidates.append(
            (
                False,
                self.as_of_row,
                self.as_of,
                self.numbers(MAIN, self.as_of_row + 1, [4]) + [None] * 6,
            )
        )
        candidates.append(
            (
                False,
                recent_row,
                self.day(MAIN, recent_row, 1),
                self.numbers(MAIN, recent_row, [2]) + [None] * 6,
            )
        )
        candidates.sort(
            key=lambda candidate: (
                candidate[0],
                candidate[3][0] is not None,
                candidate[2],
                -candidate[1],
            )
        )
        fundamentals = self.by_quarter(
            QUARTERLY, self.fundamentals_rows, FUNDAMENTAL_COLUMNS
        )
        return {
            (q := format_quarter(day)): [
                day,
                *values,
                rates.get(q),
                self.margin(q),
                *fundamentals.get(q, [None] * 6)[1:],
            ]
            for _, _, day, values in candidates
        }

    def sector_years(self) -> dict[int, list[list]]:
        positions = {"Index": 0}
        columns_by_year = defaultdict(dict)
        for position in range(1, 12):
            words = (
                self.text(SECTOR, 8 + position, 1).split(" (")[0].rstrip(" ").split(" ")
            )
            positions.setdefault("_".join(words[2:]), position)
        for column in self.annual_columns:
            if header := re.fullmatch(
                r"(\d{4}).*(EPS|P/E)",
                self.text(SECTOR, 6, column),
                re.ASCII | re.DOTALL,
            ):
                columns_by_year[int(header[1])].setdefault(header[2], column)

        def read_measures(
            position: int, year_columns: dict[str, int]
        ) -> list[float | None]:
            columns = [year_columns.get("EPS"), year_columns.get("P/E")]
            return self.numbers(SECTOR, 8 + position, columns) + self.numbers(
                SECTOR, 63 + position, columns
            )

        return {
            year: [
                [name, n, n == 0, *read_measures(n, year_columns)]
                for name, n in positions.items()
                if name
            ]
            for year, year_columns in columns_by_year.items()
        }


def parse_quarterly_rates(cells: Cells | None) -> dict[str, float | None] | None:
    """Return the latest rate for each quarter, or None if the workbook is invalid."""
    values = {
        address[1:]: value
        for address, value in (cells or {}).items()
        if address[1] >= 12 and address[2] <= 2
    }
    rows = [
        (values.get((row, 1)), row, values.get((row, 2)))
        for row in {row for row, _ in values}
    ]
    if not rows or not all(isinstance(day, date) for day, _, _ in rows):
        return None
    return {
        format_quarter(day): rate if isinstance(rate, float) else None
        for day, _, rate in sorted(rows)
    }


@dataclass
class RefreshResult:
    outcomes: list[tuple] = field(default_factory=list)
    actuals: list[tuple] = field(default_factory=list)
    sectors: list[tuple] = field(default_factory=list)
    estimates: list[tuple] = field(default_factory=list)
    seen: list[tuple] = field(default_factory=list)
    used: list[tuple] = field(default_factory=list)
    manifests: list[tuple] = field(default_factory=list)


def reference_refresh(data_dir: str, with_inboxes: bool = True) -> RefreshResult:
    tables = [
        records(data_dir, name)
        for name in ("workbooks", "manifests", "actuals", "sectors", "estimates")
    ]
    result = RefreshResult()
    for index_id in set().union(*tables):
        inbox, *stored_tables = (table[index_id] for table in tables)
        for name, rows in vars(
            _refresh_index(inbox if with_inboxes else [], *stored_tables)
        ).items():
            getattr(result, name).extend((index_id, *row) for row in rows)
    return result


def _refresh_index(
    inbox: list[dict], manifests: list[dict], actuals, sectors, estimates
) -> RefreshResult:
    contents = {row["file_name"]: row["content"] for row in inbox}
    manifest = parse_manifest(manifests)
    rates = parse_quarterly_rates(
        try_read_cells(contents.get("real-rate.xlsx", b""), active_sheet_only=True)
    )
    seen_files = set(manifest["prev_files"] if manifest else [])
    used_files = {
        entry["file"] for entry in (manifest["prev_used_files"] if manifest else [])
    }
    quarters = {row["yr_qtr"]: list(row.values())[2:] for row in actuals}
    finalized_quarters = {
        row["yr_qtr"]: quarters[row["yr_qtr"]]
        for row in actuals
        if row["op_eps"] is not None
    }
    sectors_by_year = defaultdict(list)
    estimates_by_vintage = defaultdict(list)
    for row in sectors:
        sectors_by_year[row["yr"]].append(list(row.values())[2:])
    for row in estimates:
        estimates_by_vintage[row["vintage"]].append([*list(row.values())[2:], None])

    status, valid_workbooks = {}, {}
    for name, content in contents.items():
        if not is_earnings(name):
            status[name] = "rates" if name == "real-rate.xlsx" else "ignored"
        elif manifest is None or rates is None:
            status[name] = "halted"
        elif name in seen_files:
            status[name] = "seen"
        else:
            workbook, status[name] = (
                ReferenceWorkbook(try_read_cells(content) or {}),
                "rejected",
            )
            if parse_file_name_date(name) and workbook.is_sound():
                if len(workbook.history_rows) >= len(finalized_quarters) or any(
                    newness(other) > newness(name) for other in used_files
                ):
                    valid_workbooks[name], status[name] = workbook, "stale"

    new_files = {name for name in status if status[name] in ("rejected", "stale")}
    latest_per_quarter = list(
        {
            format_quarter(parse_file_name_date(name)): name
            for name in sorted([*used_files, *valid_workbooks], key=newness)
        }.values()
    )
    for name in filter(valid_workbooks.get, latest_per_quarter):
        status[name] = "read"
        forecasts = valid_workbooks[name].by_quarter(
            MAIN, valid_workbooks[name].forecast_rows, MEASURE_COLUMNS
        )
        estimates_by_vintage[format_quarter(valid_workbooks[name].as_of)] = [
            [quarter, *values, name] for quarter, values in forecasts.items()
        ]
    history_file = (
        latest_per_quarter[-1]
        if latest_per_quarter and latest_per_quarter[-1] in valid_workbooks
        else None
    )
    if history_file:
        quarters = valid_workbooks[history_file].quarters(rates) | finalized_quarters
        for year, rows in valid_workbooks[history_file].sector_years().items():
            if not any(
                row["yr"] == year and row["is_index"] and row["rep_eps"] is not None
                for row in sectors
            ):
                sectors_by_year[year] = [
                    [*row, quarters.get(f"{year}-Q4", [None] * 9)[8]] for row in rows
                ]

    return RefreshResult(
        [
            (
                name,
                parse_file_name_date(name) if is_earnings(name) else None,
                status[name],
                name == history_file,
            )
            for name in status
        ],
        [(quarter, *values) for quarter, values in quarters.items()],
        [(year, *row) for year, rows in sectors_by_year.items() for row in rows],
        [
            (vintage, *row)
            for vintage, rows in estimates_by_vintage.items()
            for row in rows
        ],
        [(name,) for name in seen_files | new_files],
        [(name,) for name in (latest_per_quarter if new_files else used_files)],
        [()] if manifests or new_files else [],
    )
