"""Intermediate tables, written to the shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from yieldgap.parallel import is_local
from yieldgap.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Materialize = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session falls back to a temporary one if it is unset."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="yieldgap-"))
        folder = spark.sparkContext.getCheckpointDir()
    return files.qualify_path(spark, folder)


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique location in the checkpoint directory."""
    return files.unique_location(get_checkpoint_dir(spark), prefix)


def materialize(
    rows: DataFrame,
    parent: str | None = None,
    compression: str | None = None,
    **options: int | bool,
) -> DataFrame:
    """Write ``rows`` to Parquet with the given writer ``options``, and return a DataFrame that reads it back.

    Besides truncating the lineage, this lets later steps prune columns and plan joins using the actual size.
    """
    spark = rows.sparkSession
    location = files.unique_location(parent or get_checkpoint_dir(spark), "table")
    rows.write.options(**options).parquet(location, compression=compression)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def workspace(
    spark: SparkSession, compression: str | None = None, **options: int | bool
) -> Iterator[Materialize]:
    """Yield a :func:`materialize` function whose tables are deleted when the context exits."""
    folder, cleanup = files.make_temp_folder(get_checkpoint_dir(spark), "work")
    try:
        yield lambda rows: materialize(rows, folder, compression, **options)
    finally:
        cleanup()


@contextmanager
def succession(
    spark: SparkSession, compression: str | None = None, **options: int | bool
) -> Iterator[Materialize]:
    """Yield a :func:`materialize` function for loops that deletes each table once the next one is written."""

    def materialize_next(rows: DataFrame) -> DataFrame:
        with ExitStack() as next_stack:
            materialized_df = next_stack.enter_context(
                workspace(spark, compression, **options)
            )(rows)
            current_stack.close()
            current_stack.enter_context(next_stack.pop_all())
        return materialized_df

    with ExitStack() as current_stack:
        yield materialize_next
