"""Per-index stores: a folder with one index's history, forecasts and sector panel in Parquet, and its manifest.

These files have no ``index_id``. Forecasts have one struct column per vintage and the panel has four columns per
series, so schemas vary between folders. Each small file is therefore converted to or from long format inside a task.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from yieldgap.operators.wide_forms import LEGACY_COLUMN_NAMES, extract_series_names
from yieldgap.parallel import expand_rows
from yieldgap.schemas import ACTUALS, ESTIMATES, MEASURES, SECTOR_MEASURES
from yieldgap.sources.files import exists, child_location, read_bytes, write_if_absent


class FileNames(NamedTuple):
    history: str = "history.parquet"
    forecasts: str = "forecasts.parquet"
    sectors: str = "sectors.parquet"
    manifest: str = "manifest.json"


def read_per_index(
    folders_df: DataFrame,
    name: str,
    parse: Callable[[bytes], Iterator],
    schema: StructType,
) -> DataFrame:
    """Read file ``name`` from each ``(index_id, path)`` folder that has it, prepending ``index_id`` to each row."""

    def read_file(index_id: str, folder: str) -> Iterator[tuple]:
        if exists(location := f"{folder}/{name}"):
            yield from ((index_id, *row) for row in parse(read_bytes(location)))

    return expand_rows(folders_df, read_file, schema)


def write_per_index(
    df: DataFrame, root: str, name: str, transform: Callable[[pa.Table], pa.Table]
) -> None:
    """Write one Parquet file per index in ``df``. Groups stay small, as the number of periods bounds their size."""

    def write_group(table: pa.Table) -> pa.Table:
        content = pa.BufferOutputStream()
        pq.write_table(transform(table.drop_columns("index_id")), content)
        write_if_absent(
            f"{child_location(root, table['index_id'][0].as_py())}/{name}",
            content.getvalue(),
        )
        return table.select(["index_id"]).slice(0, 1)

    downcast_df = df.selectExpr(
        *(f"float({c}) AS {c}" if dtype == "double" else c for c, dtype in df.dtypes)
    )
    downcast_df.groupBy("index_id").applyInArrow(
        write_group, "index_id string"
    ).write.format("noop").mode("append").save()


def history_rows(content: bytes) -> Iterator[list]:
    for row in _read_parquet_bytes(content).to_pylist():
        yield _values_by_legacy_names(row, ACTUALS.names[1:])


def forecast_rows(content: bytes) -> Iterator[list]:
    """Unpivot a forecasts file into ``estimates`` rows with their ``slot_no``. Padding rows have a null target."""
    for slot_no, row in enumerate(_read_parquet_bytes(content).to_pylist()):
        for vintage, estimate in row.items():
            if isinstance(estimate, dict):
                yield [
                    vintage,
                    *_values_by_legacy_names(estimate, ESTIMATES.names[2:]),
                    slot_no,
                ]


def sector_rows(content: bytes, index_series: str) -> Iterator[list]:
    panel = _read_parquet_bytes(content)
    series_names = extract_series_names(panel.column_names)
    for row in panel.to_pylist():
        for sector_pos, name in enumerate(series_names):
            values = (row.get(f"{name}_{measure}") for measure in SECTOR_MEASURES)
            yield [
                int(row["year"]),
                name,
                sector_pos,
                name == index_series,
                *values,
                row.get("real_int_rate"),
            ]


def history_file(quarters: pa.Table) -> pa.Table:
    """Convert quarterly actuals to the legacy format. ``date_right`` is unused, but legacy readers expect it."""
    sorted_table = quarters.sort_by("yr_qtr")
    return sorted_table.rename_columns(LEGACY_COLUMN_NAMES).append_column(
        "date_right", sorted_table["price_date"]
    )


def forecasts_file(estimates: pa.Table) -> pa.Table:
    sorted_table = estimates.sort_by(
        [("vintage", "descending"), ("yr_qtr", "descending")]
    )
    fields = ["target_date", "yr_qtr", *MEASURES]
    structs = (
        sorted_table.select(fields)
        .rename_columns(list(map(_legacy_name, fields)))
        .to_struct_array()
    )
    vintage_groups = groupby(
        enumerate(sorted_table["vintage"].to_pylist()), itemgetter(1)
    )
    row_ids = {
        vintage: [row_id for row_id, _ in rows] for vintage, rows in vintage_groups
    }
    max_rows = max(map(len, row_ids.values()))
    return pa.table(
        {
            vintage: structs.take(ids + [None] * (max_rows - len(ids)))
            for vintage, ids in row_ids.items()
        }
    )


def panel_file(sectors: pa.Table) -> pa.Table:
    rows = sorted(sectors.to_pylist(), key=itemgetter("sector_pos", "sector"))
    years = sorted({row["yr"] for row in rows}, reverse=True)
    columns = {
        "real_int_rate": {
            row["yr"]: row["real_int_rate"] for row in rows if row["is_index"]
        }
    }
    for row in rows:
        for measure in SECTOR_MEASURES:
            columns.setdefault(f"{row['sector']}_{measure}", {})[row["yr"]] = row[
                measure
            ]
    arrays = {
        name: pa.array(map(by_year.get, years), pa.float32())
        for name, by_year in columns.items()
    }
    return pa.table({"year": list(map(str, years))} | arrays)


def _read_parquet_bytes(content: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)


def _legacy_name(name: str) -> str:
    return "date" if name == "target_date" else LEGACY_COLUMN_NAMES.get(name, name)


def _values_by_legacy_names(row: dict, names: list[str]) -> list:
    return [row.get(_legacy_name(name)) for name in names]
