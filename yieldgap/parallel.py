"""Helpers for running Python functions on executors and independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH, BYTES_PER_BATCH = 20_000, 2**20
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Each session's original Arrow batch size, with one entry per running job that has overridden it.
_original_batch_sizes: dict[SparkSession, list[str]] = {}
_original_batch_sizes_lock = Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for processing files.

    A cluster may start with few executors and scale up with the backlog, so its current core count is not a cap.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def expand_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: StructType,
    long_text_col: str | None = None,
) -> DataFrame:
    """Flat-map each row with ``func(*values)``, transferring data in Arrow batches.

    Use this for whole-file or matrix operations that have no built-in Spark function. If ``long_text_col`` is
    given, output batches are also limited by the cumulative length of that column's values.
    """
    arrow_schema = to_arrow_schema(schema)

    def take_until_size_limit(output_rows: Iterator[tuple]) -> Iterator[tuple]:
        col_index = schema.names.index(long_text_col)
        remaining_size = BYTES_PER_BATCH
        while remaining_size > 0 and (row := next(output_rows, None)):
            remaining_size -= len(row[col_index] or "")
            yield row

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            values for batch in batches for values in zip(*batch.to_pydict().values())
        )
        output_rows = (row for values in input_rows for row in func(*values))
        while chunk := list(
            islice(
                take_until_size_limit(output_rows) if long_text_col else output_rows,
                ROWS_PER_BATCH,
            )
        ):
            yield pa.RecordBatch.from_arrays(list(zip(*chunk)), schema=arrow_schema)

    return rows.toDF(*(f"value_{n}" for n in range(len(rows.columns)))).mapInArrow(
        process_batches, schema
    )


def for_each_row(rows: DataFrame, action: Callable[..., object]) -> None:
    """Call ``action(*values)`` for each row on the executors. A retried task calls it again."""

    def apply_action(*values: object) -> Iterable[tuple]:
        action(*values)
        return ()

    expand_rows(rows, apply_action, rows.schema).write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def few_files_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size. Default-sized batches would hold thousands of whole files.

    Concurrent jobs share the session's setting, so only the last one to finish restores the original value.
    """
    with _original_batch_sizes_lock:
        saved_sizes = _original_batch_sizes.setdefault(spark, [])
        saved_sizes.append(
            saved_sizes[0] if saved_sizes else spark.conf.get(ARROW_BYTES_SETTING)
        )
        spark.conf.set(ARROW_BYTES_SETTING, BYTES_PER_BATCH)
    try:
        yield
    finally:
        with _original_batch_sizes_lock:
            original_size = saved_sizes.pop()
            if not saved_sizes:
                del _original_batch_sizes[spark]
                spark.conf.set(ARROW_BYTES_SETTING, original_size)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Returns their results in input order. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
