"""Commit each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from yieldgap.parallel import run_concurrently
from yieldgap.sources.files import UNLIMITED_FILE_AGE
from yieldgap.sources.scratch import Materialize, workspace
from yieldgap.sources.store import Draft, Store, Table, Version

BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class BatchContext:
    """A micro-batch's ``rows``, the target ``draft``, and a ``keep`` function to materialize intermediate results."""

    rows: DataFrame
    draft: Draft
    keep: Materialize


BatchStep = Callable[[BatchContext], None]


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(folder)
    )


def read_tick_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one batch per query start and trigger, for jobs that poll for work."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def commit_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    steps: Sequence[BatchStep],
    after_batch: Callable[[Version], None] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``steps`` concurrently on each batch and publishes a version if they write anything.

    Each version records its batch ID. If Spark replays that batch after a restart, only ``after_batch`` runs
    again, so it must be idempotent. If ``every`` sets a trigger interval, such as ``"1 hour"``, the query keeps
    running; otherwise it stops once it has processed all available data.
    """

    def commit(rows: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs, but it also assigns a new query ID.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_key = f"{query_id}/{batch_id}"
        version = store.current()
        if version.batches.get(name) != batch_key:
            draft = version.draft()
            with workspace(store.spark) as materialize, _cached(rows):
                run_concurrently(
                    store.spark,
                    *(
                        partial(step, BatchContext(rows, draft, materialize))
                        for step in steps
                    ),
                )
            if draft.folders != version.folders:
                draft.batches[name] = batch_key
                version = draft.publish()
        if after_batch:
            after_batch(version)

    writer = stream.writeStream.foreachBatch(commit).option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def quarantine(
    table: Table, select_invalid: Callable[[DataFrame], DataFrame]
) -> BatchStep:
    """Return a step that appends each batch's invalid rows to a quarantine table."""
    return lambda batch: batch.draft.append(table, select_invalid(batch.rows))


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Cache a batch so all steps share one read. Partitions lost with an executor are re-read from the feed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
