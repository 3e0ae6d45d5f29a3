"""Rules for merging new data into the stored tables. They look similar but have different semantics.

Columns that exist only in the batch, such as lineage columns, are null on retained rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, struct

from yieldgap.functions.periods import is_year_end, quarter_label_to_year
from yieldgap.schemas import QUARTER_KEY, VINTAGE_KEY, YEAR_KEY

# A period is final once its earnings are published. Until then it is open.
IS_FINAL_QUARTER = "op_eps IS NOT NULL"
IS_OPEN_QUARTER = "op_eps IS NULL"
IS_FINAL_YEAR = "is_index AND rep_eps IS NOT NULL"


def merge_quarters(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """For each index in the batch, keep its stored final quarters and replace all others with the batch rows."""
    combined = _union_stored_and_batch(stored, batch).selectExpr(
        "*",
        "bool_or(from_batch) OVER (PARTITION BY index_id) AS index_in_batch",
        f"bool_or(NOT from_batch AND {IS_FINAL_QUARTER}) OVER (PARTITION BY index_id, yr_qtr) AS frozen",
    )
    merged = combined.filter("from_batch = (index_in_batch AND NOT frozen)")
    return merged.drop("from_batch", "index_in_batch", "frozen")


def merge_years(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert whole sector years. Stored years that are final or absent from the batch are left unchanged."""
    replaced_expr = (
        "bool_or(from_batch) OVER (PARTITION BY index_id, yr)"
        f" AND NOT bool_or(NOT from_batch AND {IS_FINAL_YEAR}) OVER (PARTITION BY index_id, yr)"
    )
    combined = _union_stored_and_batch(stored, batch).withColumn(
        "replaced", expr(replaced_expr)
    )
    return combined.filter("from_batch = replaced").drop("from_batch", "replaced")


def filter_newer_vintages(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate releases that are newer than their vintage's current release or workbook, if any."""
    recency_key = struct("file_date", "release_id")
    joined = candidates.join(
        current.select(*VINTAGE_KEY, recency_key.alias("holder")), VINTAGE_KEY, "left"
    )
    return joined.filter(isnull("holder") | (recency_key > col("holder"))).drop(
        "holder"
    )


def with_year_end_rate(sector_years: DataFrame, actuals: DataFrame) -> DataFrame:
    """Add the fourth quarter's ``real_int_rate`` to each sector year, or null if that quarter is missing."""
    year_ends = actuals.filter(is_year_end("yr_qtr"))
    rates = year_ends.select(
        "index_id", quarter_label_to_year("yr_qtr").alias("yr"), "real_int_rate"
    )
    return sector_years.join(rates, YEAR_KEY, "left")


def count_final_quarters(actuals: DataFrame) -> DataFrame:
    """Count the ``final_quarters`` per index, omitting indices that have none."""
    return (
        actuals.filter(IS_FINAL_QUARTER)
        .groupBy("index_id")
        .agg(count("*").alias("final_quarters"))
    )


def diff_quarters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the quarters that were added, dropped, finalised or repriced between two versions of the history."""
    before = old.selectExpr(
        *QUARTER_KEY, "true AS in_old", "price AS old_price", "op_eps AS old_op_eps"
    )
    after = new.selectExpr(
        *QUARTER_KEY, "true AS in_new", "price AS new_price", "op_eps AS new_op_eps"
    )
    kind = """CASE WHEN in_old IS NULL THEN 'added'
                   WHEN in_new IS NULL THEN 'dropped'
                   WHEN old_op_eps IS NULL AND new_op_eps IS NOT NULL THEN 'finalised'
                   WHEN old_price IS DISTINCT FROM new_price THEN 'repriced' END AS change_kind"""
    changes = before.join(after, QUARTER_KEY, "full").selectExpr(
        *QUARTER_KEY, kind, "old_price", "new_price", "new_op_eps"
    )
    return changes.filter("change_kind IS NOT NULL")


def _union_stored_and_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union both inputs with a ``from_batch`` flag. An index has few periods, so window partitions stay small."""
    flagged_batch = batch.withColumn("from_batch", lit(True))
    return stored.withColumn("from_batch", lit(False)).unionByName(
        flagged_batch, allowMissingColumns=True
    )
