"""Convert between long tables and the compact and wide formats that legacy consumers expect.

Callers always specify the series or vintages to pivot, which avoids an extra pass over the data to discover them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    isnotnull,
    lit,
    substring_index,
)

from yieldgap.functions.parsing import format_sector_name, year_label
from yieldgap.layout import INDEX_SERIES
from yieldgap.operators.forecasts import is_usable
from yieldgap.operators.sector_pages import EXCLUDED_SERIES
from yieldgap.schemas import MEASURES, SECTOR_MEASURES, SECTORS, YEAR_KEY

# Maps current column names to those that legacy consumers expect.
LEGACY_COLUMN_NAMES = {
    "price_date": "date",
    "op_pe": "op_p/e",
    "rep_pe": "rep_p/e",
    "op_eps_12m": "12m_op_eps",
    "rep_eps_12m": "12m_rep_eps",
}
SERIES_COLUMN_PATTERN = re.compile(rf"(.*)_({'|'.join(SECTOR_MEASURES)})", re.DOTALL)
VINTAGE_COLUMN_PATTERN = re.compile(r"v(\d{4})_q([1-4])")


def compact_history(actuals: DataFrame) -> DataFrame:
    """Convert the history to legacy column names and 32-bit floats, sorted by quarter within each index."""
    downcast_exprs = (
        f"float({name}) AS {name}" if dtype == "double" else name
        for name, dtype in actuals.dtypes
    )
    ordered = (
        actuals.selectExpr(*downcast_exprs)
        .repartition("index_id")
        .sortWithinPartitions("index_id", "yr_qtr")
    )
    return ordered.withColumnsRenamed(LEGACY_COLUMN_NAMES)


def rename_legacy_columns(legacy_df: DataFrame) -> DataFrame:
    """Reverse the column renaming applied by :func:`compact_history`."""
    return legacy_df.withColumnsRenamed(
        {legacy_name: name for name, legacy_name in LEGACY_COLUMN_NAMES.items()}
    )


def extract_series_names(columns: Sequence[str]) -> list[str]:
    """Extract the distinct series names from a panel's columns, preserving their order and spelling."""
    return list(
        dict.fromkeys(
            match[1] for match in map(SERIES_COLUMN_PATTERN.fullmatch, columns) if match
        )
    )


def pivot_sectors(sectors: DataFrame, series: Sequence[str]) -> DataFrame:
    """Pivot to one row per index and year, with a column such as ``Banks_op_pe`` for each series and measure."""
    with_position = sectors.withColumn(
        "place", array_position(lit(list(series)), col("sector"))
    )
    agg_exprs = [
        f"max(if(place = {position}, {measure}, NULL)) AS {_panel_column(name, measure)}"
        for measure in SECTOR_MEASURES
        for position, name in enumerate(series, start=1)
    ]
    agg_exprs.append("max(if(is_index, real_int_rate, NULL)) AS real_int_rate")
    return (
        with_position.groupBy(*YEAR_KEY)
        .agg(expr(f"struct({', '.join(agg_exprs)}) AS panel"))
        .select(*YEAR_KEY, "panel.*")
    )


def unpivot_sector_panels(panels: DataFrame, series: Sequence[str]) -> DataFrame:
    """Unpivot wide sector panels to the ``sectors`` schema, with a row per series even if all its values are null."""
    series_cols = (
        [_panel_column(name, measure) for measure in SECTOR_MEASURES] for name in series
    )
    stack_args = (
        ", ".join([str(position), *col_names])
        for position, col_names in enumerate(series_cols)
    )
    stack_expr = f"stack({len(series)}, {', '.join(stack_args)}) AS (sector_pos, {', '.join(SECTOR_MEASURES)})"
    return (
        panels.selectExpr("index_id", "int(yr) AS yr", "real_int_rate", stack_expr)
        .withColumn("sector", lit(list(series))[col("sector_pos")])
        .withColumn("is_index", col("sector") == INDEX_SERIES)
        .to(SECTORS)
    )


def stack_sector_pe(panels: DataFrame) -> DataFrame:
    """Select the sector operating P/E columns of wide panels by name and unpivot them for plotting."""
    index_prefix = INDEX_SERIES.lower()
    suffix = "_op_pe"
    pe_cols = [
        name
        for name in panels.columns
        if name.endswith(suffix)
        and name != index_prefix + suffix
        and EXCLUDED_SERIES.lower() not in name
    ]
    return (
        panels.withColumn(
            "year_label", year_label("yr", isnotnull(f"{index_prefix}_rep_eps"))
        )
        .unpivot(["index_id", "year_label"], pe_cols, "sector_label", "op_pe")
        .withColumn(
            "sector_label",
            format_sector_name(substring_index("sector_label", "_op_", 1)),
        )
    )


def pack_vintages(estimates: DataFrame, vintages: Sequence[str]) -> DataFrame:
    """Pivot estimates to one struct column per vintage, such as ``v2018_q1``, with the latest target quarter first.

    Vintages shorter than the longest one for their index are padded with null structs.
    """
    entry_expr = f"struct(target_date, {', '.join(f'float({name}) AS {name}' for name in MEASURES)}, yr_qtr)"
    entries_by_slot = (
        estimates.filter(col("vintage").isin(list(vintages)))
        .repartition("index_id")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY index_id, vintage ORDER BY yr_qtr DESC) AS slot_no",
        )
        .groupBy("index_id", "slot_no")
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(vintage, {entry_expr}))) AS entries"
            )
        )
    )
    vintage_exprs = (
        f"entries['{vintage}'] AS v{vintage.lower().replace('-', '_')}"
        for vintage in vintages
    )
    return entries_by_slot.selectExpr("index_id", "slot_no", *vintage_exprs)


def unpack_vintages(packed: DataFrame) -> DataFrame:
    """Unpivot the vintage columns of ``packed`` to one row per forecast, with a ``usable`` flag."""
    matches = [
        match
        for match in map(VINTAGE_COLUMN_PATTERN.fullmatch, packed.columns)
        if match
    ]
    if not matches:
        raise ValueError("the table has no vintage columns such as v2018_q1")
    stack_args = ", ".join(f"'{match[1]}-Q{match[2]}', {match[0]}" for match in matches)
    keys = ["index_id", "vintage", "slot_no"]
    return (
        packed.selectExpr(
            "index_id",
            "slot_no",
            f"stack({len(matches)}, {stack_args}) AS (vintage, entry)",
        )
        .selectExpr(
            *keys,
            "entry.yr_qtr",
            "entry.target_date",
            *(f"double(entry.{m}) AS {m}" for m in MEASURES),
        )
        .dropna(how="all", subset=["yr_qtr", "target_date", *MEASURES])
        .withColumn("usable", is_usable())
    )


def _panel_column(series: str, measure: str) -> str:
    return f"`{series.replace('`', '``')}_{measure}`"
