"""Detect which inbox folders have changed since a job last processed them, without opening any file.

The job stores one digest per index, covering the path, size and modification time of its manifest and of every file in
its folder. The digest changes when a file is added, deleted or overwritten, and when a manifest is rewritten by another
job or repaired by hand. Digests are published atomically with the job's other tables.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from yieldgap.layout import NamingConvention
from yieldgap.schemas import LONG, STRING, make_struct
from yieldgap.sources.manifests import list_manifests
from yieldgap.sources.scratch import Materialize
from yieldgap.sources.slices import Touched
from yieldgap.sources.store import Draft, Table

DIGEST_SCHEMA = make_struct(index_id=STRING, files=LONG, digest=LONG)


@dataclass(frozen=True)
class FolderChangeTracker:
    """Track folder digests for one ``job`` in a draft. Changing ``naming`` marks every folder as changed."""

    job: str
    draft: Draft
    naming: NamingConvention

    @property
    def table(self) -> Table:
        return Table(f"{self.job}_digests", DIGEST_SCHEMA)

    @property
    def is_first_look(self) -> bool:
        return self.table.name not in self.draft.folders

    def changes(self, listing: DataFrame, materialize: Materialize) -> Touched:
        """Return the indices whose folder or manifest was added, modified or deleted."""
        all_digests = self._digests(listing).union(self.draft.read(self.table))
        unmatched = (
            all_digests.groupBy(*DIGEST_SCHEMA.names).count().filter("count = 1")
        )
        return Touched.by(materialize(unmatched.select("index_id")))

    def remember(self, listing: DataFrame) -> None:
        """Store the digests of the materialized listing that the job processed. Call this after saving manifests."""
        self.draft.write(self.table, self._digests(listing))

    def _digests(self, listing: DataFrame) -> DataFrame:
        manifests = list_manifests(self.draft)
        file_hash = xxhash64(
            "path", "size_bytes", "modified", *map(lit, astuple(self.naming))
        )
        files = listing.select(manifests.columns).union(manifests)
        return files.groupBy("index_id").agg(
            count("*").alias("files"), bit_xor(file_hash).alias("digest")
        )
