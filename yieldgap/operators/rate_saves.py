"""Audit snapshots of manually maintained rate workbooks: whether each blocked its index, and which rates it changed.

A refresh reads only the snapshot currently in the inbox and never revises a final quarter. These tables help diagnose
why an index was not updated, and which corrections or deleted rows were not applied to the store.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, last, lead

from yieldgap.functions.periods import date_to_quarter_label
from yieldgap.operators.merge import IS_FINAL_QUARTER
from yieldgap.operators.rates import IN_RATE_BLOCK, QUARTER_END_RATE_AGG, RATE_ROW_AGGS
from yieldgap.operators.skew import ChunkedWindow
from yieldgap.schemas import QUARTER_KEY, SAVE_KEY
from yieldgap.sources.scratch import workspace


def parse_rate_snapshots(cells: DataFrame) -> DataFrame:
    """Return one row per snapshot, ignoring redeliveries, with its ``problem`` or, if valid, its quarterly ``rates``."""
    rate_cells = cells.filter(f"row_no IS NULL OR {IN_RATE_BLOCK}").repartition(
        *SAVE_KEY
    )
    rows = rate_cells.groupBy(*SAVE_KEY, "opens", "row_no").agg(
        *map(expr, RATE_ROW_AGGS)
    )
    quarters = rows.groupBy(
        *SAVE_KEY, "opens", date_to_quarter_label("rate_date").alias("yr_qtr")
    ).agg(expr("count(row_no) AS rate_rows"), expr(QUARTER_END_RATE_AGG))
    problem = """CASE WHEN NOT opens THEN 'it does not open'
                      WHEN sum(rate_rows) = 0 THEN 'it has no rates'
                      WHEN bool_or(yr_qtr IS NULL AND rate_rows > 0) THEN 'it has a row without a date' END"""
    rates = "map_from_entries(collect_list(struct(yr_qtr, real_int_rate)) FILTER (WHERE yr_qtr IS NOT NULL))"
    snapshots = quarters.groupBy(*SAVE_KEY, "opens").agg(
        expr(f"{problem} AS problem"), expr(f"{rates} AS rates")
    )
    return snapshots.selectExpr(
        *SAVE_KEY, "problem", "if(problem IS NULL, rates, NULL) AS rates"
    )


def build_snapshot_history(cells: DataFrame) -> DataFrame:
    """Extend :func:`parse_rate_snapshots` with ``replaced_at`` and the previous valid snapshot's rates (``earlier``).

    Chunking allows any number of snapshots per index. The state carried between chunks is bounded by the number of quarters.
    """
    chunks = ChunkedWindow(["index_id"], ["arrived_at", "version_id"])
    with workspace(cells.sparkSession) as materialize:
        snapshots = chunks.split(materialize(parse_rate_snapshots(cells)))
    last_valid_rates = expr(
        "max_by(rates, if(problem IS NULL, struct(arrived_at, version_id), NULL))"
    )
    snapshots = chunks.carry(
        snapshots,
        inherited=last(last_valid_rates, ignorenulls=True).over(chunks.earlier),
        next_chunk_at=F.min(F.min("arrived_at")).over(chunks.later),
    )
    preceding_window = chunks.within.rowsBetween(Window.unboundedPreceding, -1)
    replaced_at = coalesce(
        lead("arrived_at").over(chunks.within), "next_chunk_at"
    ).alias("replaced_at")
    previous_rates = coalesce(
        last("rates", ignorenulls=True).over(preceding_window), "inherited"
    ).alias("earlier")
    return snapshots.select(*SAVE_KEY, replaced_at, "problem", "rates", previous_rates)


def find_rate_revisions(snapshots: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return the quarters ``revised`` or ``dropped`` by each valid snapshot from :func:`build_snapshot_history`.

    New quarters are excluded. ``is_ignored`` is true if the stored quarter is final and its rate differs from the new one.
    """
    quarters = snapshots.filter("problem IS NULL").selectExpr(
        *SAVE_KEY, "rates", "explode(earlier) AS (yr_qtr, old_rate)"
    )
    change_expr = "if(map_contains_key(rates, yr_qtr), 'revised', 'dropped') AS change"
    compared = quarters.selectExpr(
        *SAVE_KEY,
        "yr_qtr",
        change_expr,
        "old_rate",
        "try_element_at(rates, yr_qtr) AS new_rate",
    )
    changed = compared.filter(
        "change = 'dropped' OR old_rate IS DISTINCT FROM new_rate"
    )
    final_rates = actuals.filter(IS_FINAL_QUARTER).selectExpr(
        *QUARTER_KEY, "struct(real_int_rate) AS frozen"
    )
    is_ignored = expr(
        "frozen IS NOT NULL AND frozen.real_int_rate IS DISTINCT FROM new_rate AS is_ignored"
    )
    return changed.join(final_rates, QUARTER_KEY, "left").select(
        *changed.columns, is_ignored
    )
