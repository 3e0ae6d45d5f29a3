"""Streaming job that processes the file arrival log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldgap.layout import DEFAULT_NAMING, NamingConvention
from yieldgap.operators import ledger
from yieldgap.plans.updates import replace_rows
from yieldgap.schemas import DATE, FILE_KEY, LONG, STRING, TIMESTAMP, make_struct
from yieldgap.sources.slices import PartitionSpec, Touched
from yieldgap.sources.store import Store, Table
from yieldgap.streaming.commit import BatchContext, commit_batches

# Deduplicating file names across batches requires storing every name seen.
FIRST_ARRIVALS = Table(
    "first_arrivals",
    make_struct(
        index_id=STRING,
        file_name=STRING,
        file_date=DATE,
        yr_qtr=STRING,
        first_arrived_at=TIMESTAMP,
    ),
    PartitionSpec(quarters="yr_qtr"),
)
DELIVERY_LEDGER = Table(
    "delivery_ledger",
    make_struct(
        index_id=STRING,
        yr_qtr=STRING,
        files=LONG,
        newest_file=STRING,
        file_date=DATE,
        late_files=LONG,
    ),
    PartitionSpec(quarters="yr_qtr"),
)


def follow_arrivals(
    store: Store,
    arrivals: DataFrame,
    naming: NamingConvention = DEFAULT_NAMING,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each quarter's file count, latest file and late file count in :data:`DELIVERY_LEDGER`."""
    dated_arrivals = ledger.filter_earnings_arrivals(arrivals, naming).filter(
        "file_date IS NOT NULL"
    )
    return commit_batches(
        dated_arrivals, store, "arrivals", [_update_ledger], every=every
    )


def _update_ledger(batch: BatchContext) -> None:
    draft = batch.draft
    scope = Touched.by(batch.rows, "yr_qtr")
    incoming = batch.rows.withColumnRenamed("arrived_at", "first_arrived_at")
    existing = scope.within(draft.read(FIRST_ARRIVALS, scope))
    by_file = existing.unionByName(incoming).groupBy(*FILE_KEY, "file_date", "yr_qtr")
    replace_rows(
        draft,
        FIRST_ARRIVALS,
        by_file.agg(F.min("first_arrived_at").alias("first_arrived_at")),
        scope,
    )
    deliveries = ledger.summarize_quarterly_deliveries(
        scope.within(draft.read(FIRST_ARRIVALS, scope))
    )
    replace_rows(draft, DELIVERY_LEDGER, deliveries, scope)
