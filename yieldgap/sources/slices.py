"""Partitioning and partition pruning for stored tables, so that a job reads and rewrites only what it affects.

A partition (*slice*) holds one hash bucket of indices and, for some tables, one year range. Its folder name encodes
both: ``slice=5of16-2020to2029`` holds 2020 to 2029 for the indices whose hash modulo 16 is 5. The bucket count is a
power of two that only grows. A finer partition is therefore fully contained in a coarser one, and partitions can be
split one at a time without rewriting the others.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, octet_length, zeroifnull

MAX_BUCKETS = 4096
BROADCAST_BYTES = 32 * 2**20
KEY_OVERHEAD_BYTES = 48
PARTITION_FOLDER_PATTERN = re.compile(r".*/slice=(\d+)of(\d+)(?:-(\d+)to(\d+))?")


class Slice(NamedTuple):
    bucket: int = 0
    buckets: int = 1
    first_year: int = 0
    last_year: int = 9999

    @classmethod
    def in_folder(cls, folder: str) -> "Slice":
        """Parse a partition folder name. Any other folder, such as an external table, covers all buckets and years."""
        match = PARTITION_FOLDER_PATTERN.fullmatch(folder)
        return cls(*map(int, filter(None, match.groups()))) if match else cls()


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning: its initial bucket count, an optional quarter column, and the years per partition."""

    buckets: int = 1
    quarters: str | None = None
    years: int = 1

    def buckets_in(self, folders: Iterable[str]) -> int:
        """Return the bucket count for new partitions, given a table's existing folders."""
        return max(
            [self.buckets, *(Slice.in_folder(folder).buckets for folder in folders)]
        )

    def folder_name(self, buckets: int) -> Column:
        """Return the expression for the ``slice`` partition column."""
        bucket_label = f"{_bucket_expr(buckets)} || 'of{buckets}'"
        if self.quarters is None:
            return expr(bucket_label)
        first_year = f"{_year_expr(self.quarters)} DIV {self.years} * {self.years}"
        return expr(
            f"{bucket_label} || '-' || ({first_year}) || 'to' || ({first_year} + {self.years - 1})"
        )


@dataclass(frozen=True)
class Scope:
    """A partition filter for any table: ``(bucket, year)`` pairs at ``MAX_BUCKETS`` granularity. None is a wildcard."""

    cells: frozenset[tuple[int | None, int | None]]

    @classmethod
    def of_years(cls, *years: int) -> "Scope":
        return cls(frozenset((None, year) for year in years))

    def __bool__(self) -> bool:
        return bool(self.cells)

    def among(self, folders: Iterable[str]) -> list[str]:
        """Prune ``folders`` to those that may contain rows in this scope."""

        @cache
        def coarsen_cells(
            buckets: int, years: int
        ) -> set[tuple[int | None, int | None]]:
            return {
                (bucket and bucket % buckets, year and year // years * years)
                for bucket, year in self.cells
            }

        def overlaps(partition: Slice) -> bool:
            cells = coarsen_cells(
                partition.buckets, partition.last_year - partition.first_year + 1
            )
            return not cells.isdisjoint(
                product((partition.bucket, None), (partition.first_year, None))
            )

        return [folder for folder in folders if overlaps(Slice.in_folder(folder))]


FULL_SCOPE = Scope(frozenset({(None, None)}))


@dataclass(frozen=True)
class Touched(Scope):
    """The scope of a job's changes and their join ``keys``, which get a broadcast hint if they are small enough."""

    keys: DataFrame

    @classmethod
    def by(cls, rows: DataFrame, quarters: str | None = None) -> "Touched":
        """Build the scope of ``rows``, keyed by ``index_id`` and optionally the ``quarters`` column.

        At most one row per bucket and year is collected to the driver.
        """
        keys = (
            rows.select("index_id", quarters) if quarters else rows.select("index_id")
        )
        group_cols = expr(_bucket_expr(MAX_BUCKETS)), expr(
            _year_expr(quarters) if quarters else "int(NULL)"
        )
        key_stats = (
            keys.groupBy(*group_cols)
            .agg(F.sum(zeroifnull(octet_length("index_id")) + KEY_OVERHEAD_BYTES))
            .collect()
        )
        can_broadcast = sum(size for _, _, size in key_stats) <= BROADCAST_BYTES
        return cls(
            frozenset(row[:2] for row in key_stats),
            broadcast(keys) if can_broadcast else keys.distinct(),
        )

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return rows.join(self.keys, self.keys.columns, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys."""
        return rows.join(self.keys, self.keys.columns, "left_anti")


def buckets_needed(buckets: int, sizes: list[int], target_bytes: int) -> int:
    """Return the bucket count, up to ``MAX_BUCKETS``, that keeps the average partition within ``target_bytes``."""
    split_factor = -(-sum(sizes) // (target_bytes * len(sizes))) if sizes else 1
    return min(buckets << max(split_factor - 1, 0).bit_length(), MAX_BUCKETS)


def any_overlap(coarse_folders: Iterable[str], fine_folders: Iterable[str]) -> bool:
    """Return whether any partition in ``fine_folders`` overlaps one in ``coarse_folders``."""
    coarse_parts = set(map(Slice.in_folder, coarse_folders))
    pairs = product(
        map(Slice.in_folder, fine_folders), {part.buckets for part in coarse_parts}
    )
    return any(
        part._replace(bucket=part.bucket % buckets, buckets=buckets) in coarse_parts
        for part, buckets in pairs
    )


def _bucket_expr(buckets: int) -> str:
    return f"pmod(xxhash64(index_id), {buckets})"


def _year_expr(quarters: str) -> str:
    """Return a SQL expression for the year of a quarter label. Labels without a valid year map to 0."""
    return f"greatest(try_cast(left({quarters}, 4) AS INT), 0)"
