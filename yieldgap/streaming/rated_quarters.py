"""Real-rate lookup for the quarters written by streaming jobs.

Quotes and earnings arrive on separate feeds in any order, so quotes are logged and a quarter's rate is looked up
whenever either changes. The lookup is point-in-time: it uses the quarter's latest quote known when its earnings
arrived. If there is no quote, it falls back to the rate last set by a batch job.

The log is partitioned like the history table, so a batch reads and rewrites only the affected partitions. Duplicate
quotes, and quotes already superseded on arrival, are dropped from the log.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    expr,
    lit,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)

from yieldgap.operators.merge import IS_OPEN_QUARTER
from yieldgap.schemas import QUARTER_KEY, RATES, STRING
from yieldgap.sources.slices import Scope, PartitionSpec, Touched
from yieldgap.sources.store import ACTUALS_WITH_LINEAGE, Draft, Table

QUOTE_LOG = Table("quote_log", RATES, PartitionSpec(quarters="yr_qtr", years=10)).plus(
    yr_qtr=STRING
)
# A quarter finalized by a batch job keeps its rate permanently.
ACCEPTS_QUOTES_CONDITION = f"({IS_OPEN_QUARTER} OR arrived_at IS NOT NULL)"
QUOTE_ORDER_COLUMNS = ("rate_date", "quote_id", "real_int_rate")
QUARTER_GROUPS, ENTRIES_PER_PART = 4096, 1_000_000


def build_seed_rates(quarters: DataFrame, draft: Draft) -> DataFrame:
    """Convert the rates set by batch jobs to quote log entries.

    The entries are undated, so any real quote takes precedence, and use the version number as their quote ID.
    """
    batch_job_rows = quarters.filter("arrived_at IS NULL AND quote_id IS NULL")
    return batch_job_rows.selectExpr(
        *QUARTER_KEY, "real_int_rate", f"bigint({draft.number}) AS quote_id"
    )


def append_to_quote_log(draft: Draft, entries: DataFrame, scope: Scope) -> None:
    """Merge entries into the quote log partitions that cover ``scope``."""
    if scope:
        combined = draft.read(QUOTE_LOG, scope).unionByName(
            entries.to(QUOTE_LOG.schema)
        )
        draft.write(QUOTE_LOG, drop_superseded_quotes(combined), scope)


def drop_superseded_quotes(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and drop those superseded by a newer entry for the same quarter that arrived no later.

    The entries are shuffled only once, and the latest entry as of any point in time is always retained. Skewed quarters
    are salted and each salt is processed independently, so a quarter can be any size but may keep a few stale entries.
    """
    # Count entries in a fixed number of hash buckets rather than per quarter to bound the broadcast size.
    bucketed = entries.withColumn("group", pmod(xxhash64(*QUARTER_KEY), QUARTER_GROUPS))
    salt_counts = bucketed.groupBy("group").agg(
        ceil(count("*") / ENTRIES_PER_PART).alias("n_parts")
    )
    with_salt_counts = bucketed.join(
        broadcast(salt_counts.filter("n_parts > 1")), "group", "left"
    )
    salted = with_salt_counts.select(
        *entries.columns, pmod(xxhash64("quote_id"), "n_parts").alias("part")
    )
    latest_first = Window.partitionBy(*QUARTER_KEY, "part").orderBy(
        *map(desc, QUOTE_ORDER_COLUMNS), "arrived_at"
    )
    arrival_time = coalesce(unix_micros("arrived_at"), lit(-(2**63)))
    is_superseded = arrival_time >= F.min(arrival_time).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        salted.withColumn("outdated", is_superseded)
        .filter("outdated IS NOT TRUE")
        .select(entries.columns)
    )


def write_quarters_with_rates(
    draft: Draft, quarters: DataFrame, to_update: DataFrame, scope: Scope
) -> None:
    """Overwrite the history partitions in ``scope`` with ``quarters``, looking up rates for those in ``to_update``.

    Other quarters, and those with no log entries, are left unchanged regardless of what else is in their partition.
    ``to_update`` is read more than once, first to find the relevant log partitions.
    """
    log_scope = Touched.by(to_update, "yr_qtr")
    logged_quotes = log_scope.within(draft.read(QUOTE_LOG, log_scope))
    cutoffs = to_update.selectExpr(
        *QUARTER_KEY, f"if({IS_OPEN_QUARTER}, NULL, arrived_at) AS closed_at"
    )
    eligible_quotes = logged_quotes.join(cutoffs, QUARTER_KEY).filter(
        "(arrived_at > closed_at) IS NOT TRUE"
    )
    latest = eligible_quotes.groupBy(*QUARTER_KEY).agg(
        F.max(struct(*QUOTE_ORDER_COLUMNS)).alias("quote")
    )
    rate_columns = {
        "real_int_rate": expr("nvl2(quote, quote.real_int_rate, real_int_rate)"),
        "quote_id": expr(
            "nvl2(quote, nvl2(quote.rate_date, quote.quote_id, NULL), quote_id)"
        ),
        "rate_date": expr("nvl2(quote, quote.rate_date, rate_date)"),
    }
    draft.write(
        ACTUALS_WITH_LINEAGE,
        quarters.join(latest, QUARTER_KEY, "left").withColumns(rate_columns),
        scope,
    )
