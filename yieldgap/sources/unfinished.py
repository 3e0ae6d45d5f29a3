"""Checkpointing that lets a run reuse the tables written by an interrupted run instead of recomputing them.

After writing its tables, a run records them in a checkpoint keyed by a fingerprint of all their inputs::

    store/unfinished/v7-<fingerprint>-<unique>/tables.json

The run deletes its checkpoint on success. If it is interrupted, a later run with the same fingerprint reuses those
tables, provided all their files still exist. Other runs ignore the checkpoint, and readers never access it.
"""

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from yieldgap import __version__
from yieldgap.sources import files
from yieldgap.sources.store import Draft, Version


@contextmanager
def resumable(
    draft: Draft,
    write_tables: Callable[[], DataFrame],
    inputs: Sequence[DataFrame],
    settings: object,
) -> Iterator[DataFrame]:
    """Add the tables from ``write_tables`` to a draft and yield its result, resuming from a checkpoint if possible.

    The materialized ``inputs`` and the ``repr`` of ``settings`` must cover every dependency other than the draft.
    """
    parent = f"{draft.store.root}/unfinished"
    prefix = f"v{draft.number}-{_fingerprint(draft, inputs, settings)}"
    for entry in files.entries(parent):
        if (
            entry.name.startswith(prefix)
            and (result := _restore_checkpoint(draft, entry.location)) is not None
        ):
            yield result
            return

    previous_folders = dict(draft.folders)
    result = write_tables()
    written = {
        table: folders
        for table, folders in draft.folders.items()
        if folders != previous_folders.get(table)
    }
    folder, cleanup = files.make_temp_folder(parent, prefix)
    result.write.parquet(f"{folder}/result")
    metadata = {
        "folders": written,
        "sizes": _checkpoint_sizes(draft, written, folder),
        "schema": result.schema.jsonValue(),
    }
    files.write_if_absent(f"{folder}/tables.json", json.dumps(metadata).encode())
    yield result
    cleanup()


def _restore_checkpoint(draft: Draft, folder: str) -> DataFrame | None:
    """Point a draft at a checkpoint's tables and return the saved result, or None if the checkpoint is incomplete."""
    if not files.exists(f"{folder}/tables.json"):
        return None
    metadata = json.loads(files.read_bytes(f"{folder}/tables.json"))
    if metadata["sizes"] != _checkpoint_sizes(draft, metadata["folders"], folder):
        return None
    draft.folders.update(metadata["folders"])
    return draft.store.spark.read.schema(
        StructType.fromJson(metadata["schema"])
    ).parquet(f"{folder}/result")


def _checkpoint_sizes(
    draft: Draft, written: dict[str, list[str]], folder: str
) -> list[int]:
    """Return the size in bytes of a checkpoint's result and of each table folder written for the draft's version."""
    version = Version(draft.store, folders=written)
    new_paths = [
        path
        for table in written
        for path in version.locations(table)
        if f"/{table}/v{draft.number}-" in path
    ]
    return [
        sum(entry.size or 0 for entry in files.entries(path))
        for path in (f"{folder}/result", *new_paths)
    ]


def _fingerprint(draft: Draft, inputs: Sequence[DataFrame], settings: object) -> str:
    hashes = (
        df.select(xxhash64(lit(i), to_json(struct("*"))).alias("row"))
        for i, df in enumerate(inputs)
    )
    digest = (
        reduce(DataFrame.union, hashes)
        .agg(count("*"), F.sum(col("row").cast("decimal(38, 0)")))
        .first()
    )
    return hashlib.sha256(
        repr((__version__, sorted(draft.folders.items()), settings, *digest)).encode()
    ).hexdigest()
