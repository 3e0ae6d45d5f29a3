"""A versioned store of copy-on-write Parquet tables with atomic multi-table commits.

A job writes the partitions it changes (:mod:`yieldgap.sources.slices`) to new folders, then publishes a small numbered
version file that lists every table's folders. Readers use the highest version, so they see all of a run or none of it,
and earlier versions are retained as backups. When two writers run concurrently, only the first can publish::

    store/versions/00000007.json
    store/estimates/v7-<unique>/slice=3of4-2025to2025/part-*.parquet
    store/manifests/v7-<unique>/slice=91of256/<index_id>.json
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from yieldgap import schemas
from yieldgap.parallel import run_concurrently
from yieldgap.schemas import DATE, LONG, STRING, TIMESTAMP
from yieldgap.sources import files
from yieldgap.sources.exclusive import create_exclusively
from yieldgap.sources.slices import (
    FULL_SCOPE,
    Scope,
    PartitionSpec,
    any_overlap,
    buckets_needed,
)

VERSION_FILE_PATTERN = re.compile(r".*/(\d+)\.json")
MAX_APPENDED_FOLDERS = 256
# Partitions averaging more than this are split, which bounds the cost of updating one index.
SLICE_BYTES_SETTING = "spark.yieldgap.store.sliceBytes"
SLICE_BYTES = 128 * 2**20


class StoreError(RuntimeError):
    """A required table or version is missing, or a write conflicts with the store's state."""


@dataclass(frozen=True)
class Table:
    """The name, schema and partition spec of a stored table. Without a ``slicing`` it is unpartitioned."""

    name: str
    schema: StructType
    slicing: PartitionSpec | None = None

    def plus(self, **fields: DataType) -> "Table":
        """Return this table with additional columns. Readers that use the original schema are unaffected."""
        return replace(
            self, schema=StructType([*self.schema, *schemas.make_struct(**fields)])
        )


ACTUALS = Table(
    "actuals", schemas.ACTUALS, PartitionSpec(buckets=4, quarters="yr_qtr", years=10)
)
ESTIMATES = Table(
    "estimates", schemas.ESTIMATES, PartitionSpec(buckets=4, quarters="vintage")
)
SECTORS = Table("sectors", schemas.SECTORS, PartitionSpec(buckets=4))
# The same tables with lineage columns. Every job writes these, so that none drops the columns another needs to
# distinguish new data from stale data. ``arrived_at`` is only set on rows ingested by a stream.
ACTUALS_WITH_LINEAGE = ACTUALS.plus(
    release_id=LONG, file_date=DATE, arrived_at=TIMESTAMP, quote_id=LONG, rate_date=DATE
)
ESTIMATES_WITH_LINEAGE = ESTIMATES.plus(
    release_id=LONG, file_date=DATE, source_file=STRING
)
SECTORS_WITH_LINEAGE = SECTORS.plus(release_id=LONG)


@dataclass
class Version:
    """A snapshot of a store: the folders of each table, and the last batch applied by each stream."""

    store: "Store"
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, str] = field(default_factory=dict)

    def locations(self, name: str, scope: Scope = FULL_SCOPE) -> list[str]:
        """Return the locations of a table's folders that may contain rows in ``scope``."""
        folders = scope.among(self.folders.get(name, []))
        return [
            f if files.URI_PATTERN.fullmatch(f) else f"{self.store.root}/{f}"
            for f in folders
        ]

    def require(self, *names: str) -> None:
        """Raise :class:`StoreError` if any of these tables has not been written."""
        if missing := [name for name in names if name not in self.folders]:
            raise StoreError(
                f"the store at {self.store.root} has no {', '.join(missing)}; refresh it first"
            )

    def read(self, table: Table, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read all rows of the partitions that overlap ``scope``. A table that was never written reads as empty."""
        return self._scan(table, self.locations(table.name, scope))

    def last_appended(self, table: Table) -> DataFrame:
        """Read the latest folder of an append-only table, which contains at least the last appended rows."""
        return self._scan(table, self.locations(table.name)[-1:])

    def draft(self) -> "Draft":
        """Start a draft of the next version, initialized with this version's tables."""
        return Draft(
            self.store, self.number + 1, dict(self.folders), dict(self.batches)
        )

    def _scan(self, table: Table, locations: list[str]) -> DataFrame:
        spark = self.store.spark
        return (
            spark.read.schema(table.schema).parquet(*locations)
            if locations
            else empty_dataframe(spark, table.schema)
        )


class Draft(Version):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until it is published."""

    def write(self, table: Table, rows: DataFrame, scope: Scope = FULL_SCOPE) -> None:
        """Overwrite the partitions that :meth:`read` reads for ``scope`` with ``rows``, splitting them if too large."""
        rows = rows.to(table.schema)
        if table.slicing is None:
            location = self.new_location(table.name)
            rows.write.parquet(location)
            self.point(table.name, location)
            return
        buckets = table.slicing.buckets_in(self.folders.get(table.name, []))
        location, cleanup = self._write_slices(table, rows, buckets)
        sizes = files.folder_sizes(location)
        target_bytes = int(
            self.store.spark.conf.get(SLICE_BYTES_SETTING, str(SLICE_BYTES))
        )
        if (
            required_buckets := buckets_needed(
                buckets, list(sizes.values()), target_bytes
            )
        ) > buckets:
            location, _ = self._write_slices(
                table, self._scan(table, list(sizes)), required_buckets
            )
            cleanup()
        self.swap_slices(table.name, scope, location)

    def swap_slices(self, name: str, scope: Scope, location: str) -> None:
        """Replace a table's partitions that overlap ``scope`` with the partitions under ``location``."""
        new_partitions = sorted(
            entry.location for entry in files.entries(location) if not entry.is_file
        )
        unchanged_partitions = sorted(
            set(self.locations(name)) - set(self.locations(name, scope))
        )
        if any_overlap(unchanged_partitions, new_partitions):
            raise StoreError(f"new rows of {name} belong in slices that were not read")
        self.point(name, *unchanged_partitions, *new_partitions)

    def write_all(
        self, tables: dict[Table, DataFrame], scope: Scope = FULL_SCOPE
    ) -> None:
        """Write several independent tables concurrently."""
        run_concurrently(
            self.store.spark,
            *(
                partial(self.write, table, rows, scope)
                for table, rows in tables.items()
            ),
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Add rows to an append-only table, compacting its folders into one when they reach the limit."""
        existing_locations = self.locations(table.name)
        if len(existing_locations) >= MAX_APPENDED_FOLDERS:
            existing_locations = []
            rows = self.read(table).unionByName(rows.to(table.schema))
        self.write(table, rows)
        self.point(table.name, *existing_locations, *self.locations(table.name))

    def new_location(self, name: str) -> str:
        """Return a unique location for a table's files in this version."""
        return files.unique_location(f"{self.store.root}/{name}", f"v{self.number}")

    def point(self, name: str, *locations: str) -> None:
        """Point a table at existing locations. These may be outside the store, since their files are immutable."""
        self.folders[name] = [
            location.removeprefix(f"{self.store.root}/") for location in locations
        ]

    def publish(self) -> Version:
        """Atomically commit this draft. Raise :class:`StoreError` if another writer has published since it began."""
        version_json = json.dumps(
            {"folders": self.folders, "batches": self.batches}, indent=2
        )
        if not create_exclusively(
            self.store.version_file(self.number), version_json.encode()
        ):
            raise StoreError(
                f"another run has published version {self.number} of {self.store.root}"
            )
        return self.store.version(self.number)

    def _write_slices(
        self, table: Table, rows: DataFrame, buckets: int
    ) -> tuple[str, Callable[[], None]]:
        location, cleanup = files.make_temp_folder(
            f"{self.store.root}/{table.name}", f"v{self.number}"
        )
        output_df = rows.withColumn("slice", table.slicing.folder_name(buckets)).hint(
            "rebalance", "slice"
        )
        output_df.sortWithinPartitions("slice", "index_id").write.mode(
            "append"
        ).partitionBy("slice").parquet(location)
        return location, cleanup


class Store:
    """A versioned table store under one root folder. A missing folder is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}.json"

    def version(self, number: int) -> Version:
        """Load a published version. Version 0 is the empty store."""
        if number == 0:
            return Version(self)
        if not files.exists(self.version_file(number)):
            raise StoreError(f"the store at {self.root} has no version {number}")
        return Version(
            self, number, **json.loads(files.read_bytes(self.version_file(number)))
        )

    def current(self) -> Version:
        """Return the latest published version."""
        matches = (
            VERSION_FILE_PATTERN.fullmatch(entry.location)
            for entry in files.entries(f"{self.root}/versions")
        )
        return self.version(
            max((int(match[1]) for match in matches if match), default=0)
        )

    def backup(self) -> Version:
        """Return the version before the current one."""
        number = self.current().number - 1
        if number < 1:
            raise StoreError(f"the store at {self.root} has no backup yet")
        return self.version(number)

    def restore(self, number: int | None = None) -> Version:
        """Roll back by republishing version ``number``, or the backup by default. No data is copied or lost."""
        target_version = self.backup() if number is None else self.version(number)
        return Draft(
            self,
            self.current().number + 1,
            target_version.folders,
            target_version.batches,
        ).publish()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)
