"""Generate a random edge-case dataset that satisfies only its key constraints. All corruption is synthetic.

Values are drawn from small pools, so ties, zeros, nulls and duplicates are common.
"""

import json
from collections import defaultdict
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import workbooks as books
from tests.support.frames import make_arrow_table
from tests.support.workbooks import MAIN, SECTOR, quarter_end, format_quarter
from yieldgap.queries.exports import SERIES
from yieldgap.schemas import (
    DATE,
    FLOAT,
    INT,
    MEASURES,
    QUARTER_METRICS,
    SECTOR_MEASURES,
    STRING,
    make_struct,
)
from yieldgap.sources.dataset import SCHEMAS

INDICES = [
    "_hidden",
    ".dot",
    "a/b",
    "x:y",
    "50%25",
    "Ünï cödé+😀",
    "[*]",
    *(f"index-{n}" for n in range(13)),
]
START = date(2022, 1, 1)
NUMBERS = [0.0, -2.5, 1.0, 2.0, 4.0, 4.0, 7.25, 12.5, 100.0]
SECTORS = [
    "Index",
    "Banks",
    "Fuels",
    "Media",
    "Raw_Ore",
    "Real_Estate",
    "Real_Estate_Trusts",
    "real_estate",
    "Öl_😀",
]
EDGE_CASE_FILE_NAMES = [
    "index-eps.xlsx",
    "index-eps 2023 02 30.xlsx",
    "index-eps 2023 5 7.xlsx",
    "index-eps  2023 05 07.xlsx",
    "index-eps 2023 05 07 (2).xlsx",
    "index-eps 2023 05 07\n.xlsx",
    "index-eps.v2 2023 05 07.è: 100%.xlsx",
    "index-eps ２０２３ 05 07.xlsx",
    "INDEX-EPS 2023 05 07.XLSX",
    "~$index-eps 2023 05 07.xlsx",
    "._index-eps 2023 05 07.xlsx",
    "index-eps 2023 05 07.xlsx ",
]
EDGE_CASE_VALUES = [
    *(
        None,
        " ",
        "#N/A",
        "12.5",
        0.0,
        2022.0,
        2022.5,
        date(2023, 3, 31),
        date(2022, 12, 1),
    ),
    *(
        "3/31/2023 (prelim.)",
        "12/31/2022",
        "2/30/2023",
        "3/31/23",
        " 3/31/2023",
        "3/31/2023\n",
    ),
    *(
        "Date",
        "Data as of the close of:",
        "ESTIMATES",
        "ACTUALS",
        "Actuals",
        "actuals",
        "QTR",
        "END",
        "END ",
    ),
    *(
        "Q1",
        "Q4 again",
        "Q5",
        "Q1x",
        "2022*",
        "2022* note",
        "2022 ",
        "22",
        "2022 EPS",
        "2023P/E",
        "2022 eps",
    ),
    *(
        "Alpha 80 Banks",
        "Alpha 80 Index",
        "Alpha 80",
        "Alpha  80 Fuels  (new)",
        "Alpha 80 (Banks)",
    ),
]
PACKED_ENTRY = make_struct(
    target_date=DATE, **dict.fromkeys(MEASURES, FLOAT), yr_qtr=STRING
)
PACKED_COLUMNS = ["v2022_q4", "v2023_q1", "v2023_q3"]
PANEL_COLUMNS = [
    f"{name.lower()}_{measure}" for measure in SECTOR_MEASURES for name in SERIES
] + ["real_int_rate"]
ALL_SCHEMAS = SCHEMAS | {
    "packed_estimates": make_struct(
        index_id=STRING, slot_no=INT, **dict.fromkeys(PACKED_COLUMNS, PACKED_ENTRY)
    ),
    "sector_panels": make_struct(
        index_id=STRING, yr=STRING, **dict.fromkeys(PANEL_COLUMNS, FLOAT)
    ),
}


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int) -> str:
    generator = EdgeCaseRowGenerator(seed)
    for position, index_id in enumerate(INDICES):
        generator.add_index(
            index_id, activity=40 if position == 7 else generator.randint(0, 8)
        )
    for name in (
        "sheet_cells",
        "file_arrivals",
        "rates",
        "forecast_releases",
        "history_releases",
    ):
        generator.tables[name] += generator.some(generator.tables[name], 0.15)
    for rows in generator.tables.values():
        generator.shuffle(rows)
    return write_dataset(
        output_dir, generator.tables | {"rate_versions": generator.rate_versions()}
    )


class EdgeCaseRowGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tables: dict[str, list[dict]] = defaultdict(list)
        self.ids = iter(self.sample(range(-5_000, 50_000), 20_000))

    def add_index(self, index_id: str, activity: int) -> None:
        def maybe_add_rows(table: str, rows: list[dict]) -> None:
            self.tables[table] += (
                [row | {"index_id": index_id} for row in rows]
                if self.chance(0.88)
                else []
            )

        cells_by_file = {
            self.file_name(day): self.earnings_book(day) for day in self.days(activity)
        }
        if cells_by_file and self.chance(0.6):
            cells_by_file[self.file_name(self.day())] = self.choice(
                list(cells_by_file.values())
            ) | {("Notes", 1, 1): None}
        if self.chance(0.93):
            cells_by_file["real-rate.xlsx"] = self.rate_book()
        previous_files = [self.file_name(day) for day in self.days(self.randint(0, 3))]

        maybe_add_rows(
            "sheet_cells",
            [
                row
                for name, cells in cells_by_file.items()
                for row in books.make_cell_records("", name, cells)
            ],
        )
        maybe_add_rows(
            "workbooks",
            [self.download(name, cells) for name, cells in cells_by_file.items()],
        )
        arrived_files = [
            *cells_by_file,
            *previous_files,
            *self.some(list(cells_by_file), 0.3),
        ]
        maybe_add_rows(
            "file_arrivals",
            [
                dict(arrival_id=next(self.ids), file_name=n, arrived_at=self.instant())
                for n in arrived_files
            ],
        )
        maybe_add_rows(
            "manifests",
            [
                dict(
                    saved_at=self.instant(),
                    body=self.manifest(
                        [*previous_files, *self.some(list(cells_by_file), 0.2)]
                    ),
                )
            ],
        )
        maybe_add_rows("rates", [self.quote() for _ in range(activity * 5)])
        maybe_add_rows(
            "forecast_releases", [self.forecast_release() for _ in range(activity * 2)]
        )
        maybe_add_rows(
            "history_releases", [self.history_release() for _ in range(activity)]
        )
        maybe_add_rows("actuals", self.actuals())
        maybe_add_rows("estimates", self.estimates())
        maybe_add_rows("sectors", self.sectors())
        maybe_add_rows(
            "packed_estimates",
            [
                dict(slot_no=n) | {c: self.packed_entry() for c in PACKED_COLUMNS}
                for n in (1, 2)
            ],
        )
        maybe_add_rows(
            "sector_panels",
            [
                dict(yr=str(year)) | self.figures(PANEL_COLUMNS, 0.3)
                for year in (2022, 2023)
            ],
        )

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def some(self, items: list, fraction: float) -> list:
        return [item for item in items if self.chance(fraction)]

    def unless(self, null_rate: float, value: object) -> object:
        return None if self.chance(null_rate) else value

    def day(self) -> date:
        return quarter_end(START, self.randint(0, 8)) + timedelta(
            days=self.choice([-45, -8, -1, 0, 0, 1])
        )

    def days(self, count: int) -> list[date]:
        return [self.day() for _ in range(count)]

    def instant(self) -> datetime:
        return datetime.combine(
            self.day(), self.choice([time.min, time(12), time.max]), UTC
        )

    def figures(self, names: list[str], null_rate: float) -> dict[str, float | None]:
        return {name: self.unless(null_rate, self.choice(NUMBERS)) for name in names}

    def file_name(self, day: date) -> str:
        if self.chance(0.2):
            return self.choice(EDGE_CASE_FILE_NAMES)
        return books.earnings_file_name(day, self.choice(["est", "rev", "é"]))

    def earnings_book(self, day: date) -> books.Cells:
        as_of = day - timedelta(days=self.choice([0, 2, 60]))
        layout = dict(
            history=self.randint(0, 14),
            forecasts=self.randint(1, 7),
            top=self.randint(1, 4),
        )
        cells = books.earnings_book(
            as_of, sectors=self.choices(SECTORS, k=self.choice([0, 3, 12])), **layout
        )
        for (sheet, row, column), value in list(cells.items()):
            if isinstance(value, float) and value < 1500:
                cells[sheet, row, column] = self.choice(
                    EDGE_CASE_VALUES if self.chance(0.03) else NUMBERS
                )
            elif isinstance(value, date) and self.chance(0.15):
                date_text = f"{value.month}/{value.day}/{value.year} x"
                cells[sheet, row, column] = self.choice([self.day(), as_of, date_text])
            elif sheet == SECTOR and column == 1:
                cells[sheet, row + 55, 1] = (
                    self.choice(EDGE_CASE_VALUES) if self.chance(0.1) else value
                )
        label_addresses = [
            address
            for address, value in cells.items()
            if address[2] == 1 or isinstance(value, str) or value == 2022
        ]
        for sheet, row, column in self.choices(
            label_addresses, k=self.choice([0, 0, 1, 2, 8])
        ):
            cells[sheet, max(row + self.choice([-1, 0, 0, 1]), 1), column] = (
                self.choice(EDGE_CASE_VALUES)
            )
        if self.chance(0.05):
            cells[MAIN, self.randint(1, 2), 1] = "Actuals"
        dropped_sheets = (
            self.some([MAIN, books.QUARTERLY, SECTOR], 0.7) if self.chance(0.08) else []
        )
        return {
            address: value
            for address, value in cells.items()
            if address[0] not in dropped_sheets
        } or {("Notes", 1, 1): None}

    def rate_book(self) -> books.Cells:
        rows = [
            (day, self.choice([*NUMBERS, None, "#N/A"]))
            for day in self.days(self.choice([0, *[25] * 15]))
        ]
        return books.rate_book(
            [*rows, (None, None), *self.some([(None, 1.0), ("3/31/2023", 1.0)], 0.06)]
        )

    def download(self, name: str, cells: books.Cells) -> dict:
        arrived_at = self.instant()
        content = books.to_xlsx(
            cells, from_1904=self.chance(0.5), shared_strings=self.chance(0.5)
        )
        if self.chance(0.08):
            content = self.choice([b"", b"<html>sign in</html>", content[:-40]])
        return dict(file_name=name, arrived_at=arrived_at, content=content)

    def rate_versions(self) -> list[dict]:
        rate_workbooks = [
            row
            for row in self.tables["workbooks"]
            if row["file_name"] == "real-rate.xlsx"
        ]
        overrides = [
            dict(index_id=index_id)
            for index_id in self.choices(INDICES, k=40) + [INDICES[7]] * 40
        ]
        overrides += [
            dict(index_id=row["index_id"], arrived_at=row["arrived_at"])
            for row in self.some(rate_workbooks * 2, 0.3)
        ]
        versions = [
            self.download("", self.rate_book())
            | override
            | dict(version_id=next(self.ids))
            for override in overrides
        ]
        return versions + self.some(versions, 0.15)

    def manifest(self, file_names: list[str]) -> str:
        seen_files = [
            name
            for name in file_names
            if name.startswith("index-eps") and name.endswith(".xlsx")
        ]
        file_dates = {
            name: date(*map(int, name[-15:-5].split()))
            for name in seen_files
            if name not in EDGE_CASE_FILE_NAMES
        }
        sampled_files = self.some(list(file_dates.items()), 0.5)
        used_files = [
            dict(yr_qtr=format_quarter(day), file=name, date=str(day))
            for name, day in sampled_files
        ]
        latest_file = (
            max(used_files, key=lambda entry: (entry["date"], entry["file"]))["file"]
            if used_files
            else ""
        )
        sources = {"earnings": "é", "rates": ""}
        fields = dict(
            prev_files=seen_files,
            sources=sources,
            prev_used_files=used_files,
            latest_used_file=latest_file,
        )
        body = json.dumps(
            fields, indent=self.choice([None, 4]), ensure_ascii=self.chance(0.5)
        )
        return (
            self.choice(["", body[:-1], body[:30], body + body[-9:]])
            if self.chance(0.15)
            else body
        )

    def quote(self) -> dict:
        fields = dict(
            quote_id=next(self.ids),
            rate_date=self.unless(0.1, self.day()),
            arrived_at=self.instant(),
        )
        return fields | self.figures(["real_int_rate"], 0.2)

    def release(self) -> dict:
        return dict(
            release_id=next(self.ids), file_date=self.day(), arrived_at=self.instant()
        )

    def entries(self, make_entry, max_entries: int) -> list[dict | None] | None:
        return self.unless(
            0.05,
            [
                self.unless(0.01, make_entry())
                for _ in range(self.randint(0, max_entries))
            ],
        )

    def forecast_release(self) -> dict:
        as_of = self.day()

        def make_forecast() -> dict:
            target_date = self.unless(
                0.01,
                quarter_end(as_of, self.randint(-1, 6))
                - timedelta(days=self.randint(0, 1)),
            )
            return dict(target_date=target_date) | self.figures(MEASURES, 0.02)

        fields = dict(
            as_of=self.unless(0.05, as_of), forecasts=self.entries(make_forecast, 14)
        )
        return self.release() | fields | self.figures(["price"], 0.1)

    def history_release(self) -> dict:
        def make_quarter_row() -> dict:
            return dict(price_date=self.unless(0.02, self.day())) | self.figures(
                QUARTER_METRICS, 0.5
            )

        def make_sector_row() -> dict:
            name = self.choice(SECTORS[:3])
            year = self.randint(2020, 2024)
            key = dict(
                yr=year,
                sector=name,
                sector_pos=self.randint(0, 3),
                is_index=name == "Index",
            )
            return {
                field: self.unless(0.1, value) for field, value in key.items()
            } | self.figures(SECTOR_MEASURES, 0.3)

        return self.release() | dict(
            quarter_rows=self.entries(make_quarter_row, 6),
            sector_rows=self.entries(make_sector_row, 8),
        )

    def actuals(self) -> list[dict]:
        null_rate = self.choice([0.02, 0.15, 0.5])
        metrics = [*QUARTER_METRICS, "real_int_rate"]
        constant_metrics = dict.fromkeys(
            self.some(metrics, self.choice([0, 0, 0.8])), 0.1
        )
        return [
            dict(yr_qtr=format_quarter(day), price_date=self.unless(null_rate, day))
            | self.figures(metrics, null_rate)
            | constant_metrics
            for day in self.some([quarter_end(START, n) for n in range(-1, 10)], 0.85)
        ]

    def estimates(self) -> list[dict]:
        return [
            dict(
                vintage=format_quarter(vintage_date),
                yr_qtr=format_quarter(day),
                target_date=self.unless(0.03, day),
            )
            | self.figures(MEASURES, 0.03)
            for vintage_date in self.some(
                [quarter_end(START, n) for n in range(9)], 0.75
            )
            for day in self.some(
                [quarter_end(vintage_date, n) for n in range(-1, 7)],
                self.choice([0.2, 0.9, 0.9]),
            )
        ]

    def sectors(self) -> list[dict]:
        names = ["Index", *self.some(SECTORS[1:], self.choice([0, 0.6, 1, 1]))]
        null_rate = self.choice([0, 0.05, 0.3])
        constant_pe_sector = self.choice(SECTORS)
        return [
            dict(
                yr=year,
                sector=name,
                sector_pos=self.randint(1, 4),
                is_index=name == "Index",
            )
            | self.figures([*SECTOR_MEASURES, "real_int_rate"], null_rate)
            | ({"op_pe": 0.1} if name == constant_pe_sector else {})
            for year in self.some(list(range(2016, 2024)), 0.85)
            for name in self.some(names, 1 - null_rate)
        ]

    def packed_entry(self) -> dict | None:
        day = self.day()
        null_rate = self.choice([0, 0.2, 1])
        fields = dict(
            target_date=self.unless(null_rate, day),
            yr_qtr=self.unless(null_rate, format_quarter(day)),
        )
        return self.unless(0.2, fields | self.figures(MEASURES, null_rate))
