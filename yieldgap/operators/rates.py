"""Derive the ten-year real rate from manually maintained rate workbooks and from a quote feed.

A quarter uses the rate on its latest date, even if that rate is null. Earlier rates are never forward-filled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, last, lit

from yieldgap.functions.periods import date_to_quarter_label
from yieldgap.layout import FIRST_RATE_ROW, DEFAULT_NAMING, NamingConvention
from yieldgap.operators.sheets import HAS_VALUE, SHEET

IN_RATE_BLOCK = f"row_no >= {FIRST_RATE_ROW} AND col_no <= 2"
RATE_ROW_AGGS = (
    "max(if(col_no = 1, date_val, NULL)) AS rate_date",
    "max(if(col_no = 2, num_val, NULL)) AS real_int_rate",
)
QUARTER_END_RATE_AGG = (
    "max_by(real_int_rate, struct(rate_date, row_no)) AS real_int_rate"
)


def rate_rows(cells: DataFrame, naming: NamingConvention = DEFAULT_NAMING) -> DataFrame:
    """Return the rate workbook rows that have a date or a rate. Only date-typed cells populate ``rate_date``."""
    return (
        cells.filter(naming.is_rates())
        .filter(f"{IN_RATE_BLOCK} AND {HAS_VALUE}")
        .groupBy(*SHEET, "row_no")
        .agg(*map(expr, RATE_ROW_AGGS))
    )


def get_quarter_end_rows(rows: DataFrame) -> DataFrame:
    """Aggregate :func:`rate_rows` to one row per index and quarter, counting undated rows under a null ``yr_qtr``.

    Rows are appended manually, so if two share a date, the later row in the sheet is treated as a correction.
    """
    return rows.groupBy(
        "index_id", date_to_quarter_label("rate_date").alias("yr_qtr")
    ).agg(
        expr("count(*) AS observations"),
        expr("max(rate_date) AS rate_date"),
        expr(QUARTER_END_RATE_AGG),
    )


def get_valid_rates(rows: DataFrame) -> DataFrame:
    """Return the quarterly rates of indices whose :func:`rate_rows` all have a date."""
    all_dated = expr("bool_and(yr_qtr IS NOT NULL) OVER (PARTITION BY index_id)")
    # Each index has one rate workbook, so a single shuffle by index serves both the aggregation and the window.
    quarters = get_quarter_end_rows(rows.repartition("index_id"))
    return (
        quarters.withColumn("all_dated", all_dated)
        .filter("all_dated")
        .drop("all_dated")
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Return one rate per index and date, treating the highest ``quote_id`` as the latest correction."""
    return (
        quotes.filter("rate_date IS NOT NULL")
        .groupBy("index_id", "rate_date")
        .agg(expr("max_by(real_int_rate, quote_id) AS real_int_rate"))
    )


def get_quarter_end_quotes(quotes: DataFrame) -> DataFrame:
    """Return each quarter's latest quote, by date and then ``quote_id``, with the number of ``quoted_days``."""
    return (
        quotes.filter("rate_date IS NOT NULL")
        .groupBy("index_id", date_to_quarter_label("rate_date").alias("yr_qtr"))
        .agg(
            expr("max(struct(rate_date, quote_id, real_int_rate)) AS quote"),
            # A quarter has at most 92 dates, so collect_set stays small and avoids the shuffle of a distinct count.
            expr("bigint(size(collect_set(rate_date))) AS quoted_days"),
        )
        .select("index_id", "yr_qtr", "quote.*", "quoted_days")
    )


def as_of_join(
    df: DataFrame, date_col: str, events: DataFrame, event_date_col: str
) -> DataFrame:
    """Join each row of ``df`` to its index's latest event on or before ``date_col``, with no lookback limit.

    Both inputs must already be reduced to about one row per index and date. Partition size is then bounded
    by the number of dates, and a single sorted window pass replaces a range join.
    """
    event_cols = [name for name in events.columns if name != "index_id"]
    left = df.withColumns({"on_day": col(date_col), "asks": lit(True)})
    right = events.selectExpr(
        "index_id",
        f"{event_date_col} AS on_day",
        "false AS asks",
        f"struct({', '.join(event_cols)}) AS event",
    )
    as_of_window = (
        Window.partitionBy("index_id")
        .orderBy("on_day", "asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left.unionByName(right.filter("on_day IS NOT NULL"), allowMissingColumns=True)
        .withColumn("event", last("event", ignorenulls=True).over(as_of_window))
        .filter("asks")
        .select(*df.columns, "event.*")
    )
