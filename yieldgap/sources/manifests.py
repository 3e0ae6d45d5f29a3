"""Manifests: one JSON document per index that lists the files seen and the file used for each quarter.

Manifests are hash-partitioned by index into a fixed number of folders. They are listed and read on the executors,
and a job rewrites only the partitions that change.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, from_json, inline_outer, lit
from pyspark.sql.types import StructType

from yieldgap.parallel import expand_rows, few_files_at_a_time, for_each_row, task_count
from yieldgap.schemas import BOOLEAN, LONG, MANIFEST_BODY, STRING, make_struct
from yieldgap.sources.files import (
    DirectoryEntry,
    entries,
    child_location,
    read_bytes,
    write_if_absent,
)
from yieldgap.sources.slices import FULL_SCOPE, Scope, PartitionSpec, Touched
from yieldgap.sources.store import Draft, Table, Version, empty_dataframe

MANIFESTS = "manifests"
SUFFIX = ".json"
DOCUMENTS = Table(
    MANIFESTS, make_struct(index_id=STRING, body=STRING), PartitionSpec(buckets=256)
)
FILE_METADATA_SCHEMA = make_struct(
    index_id=STRING, path=STRING, size_bytes=LONG, modified=LONG
)


def parse_manifests(manifests_df: DataFrame) -> DataFrame:
    """Parse each JSON ``body`` into columns and add a ``parses`` flag. The columns are null if parsing fails."""
    # Spark's parser accepts a document that is truncated after a field or has trailing data from an older one.
    # It only reaches a sentinel field after the body if the body is exactly one JSON value.
    wrapped = concat(lit('{"fields":'), "body", lit(',"whole":true}'))
    parsed = from_json(
        wrapped,
        make_struct(fields=MANIFEST_BODY, whole=BOOLEAN),
        {"allowSingleQuotes": "false"},
    )
    return (
        manifests_df.select("index_id", "body", inline_outer(array(parsed)))
        .selectExpr("index_id", "body", "if(whole, fields, NULL) AS fields")
        .selectExpr("index_id", "body", "fields IS NOT NULL AS parses", "fields.*")
    )


def list_manifests(version: Version) -> DataFrame:
    """Return the path, size and modification time of every manifest without opening it."""
    return _map_manifests(
        version,
        FULL_SCOPE,
        lambda entry: (entry.location, entry.size, entry.modified),
        FILE_METADATA_SCHEMA,
    )


def read_manifests(version: Version, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Read the manifests in the partitions that overlap ``scope``, and parse them with :func:`parse_manifests`."""
    return parse_manifests(
        _map_manifests(version, scope, _body, DOCUMENTS.schema, "body")
    )


def write_manifests(
    draft: Draft, manifests_df: DataFrame, scope: Scope = FULL_SCOPE
) -> None:
    """Write each index's ``body``, overwriting the partitions that :func:`read_manifests` reads for ``scope``."""
    folder = draft.new_location(MANIFESTS)
    partition_spec = DOCUMENTS.slicing

    def write_manifest(partition: str, index_id: str, body: str) -> None:
        write_if_absent(
            child_location(f"{folder}/slice={partition}", index_id + SUFFIX),
            body.encode(),
        )

    with few_files_at_a_time(manifests_df.sparkSession):
        for_each_row(
            manifests_df.select(
                partition_spec.folder_name(partition_spec.buckets), "index_id", "body"
            ),
            write_manifest,
        )
    draft.swap_slices(MANIFESTS, scope, folder)


def replace_manifests(draft: Draft, updates_df: DataFrame) -> None:
    """Upsert manifests by ``index_id``. ``updates_df`` must be materialized."""
    if scope := Touched.by(updates_df):
        unchanged_df = scope.outside(
            read_manifests(draft, scope).select("index_id", "body")
        )
        write_manifests(
            draft, unchanged_df.union(updates_df.select("index_id", "body")), scope
        )


def _body(entry: DirectoryEntry) -> tuple[str]:
    return (read_bytes(entry.location).decode(errors="replace"),)


def _map_manifests(
    version: Version,
    scope: Scope,
    map_entry: Callable[[DirectoryEntry], tuple],
    schema: StructType,
    large_text_col: str | None = None,
) -> DataFrame:
    spark = version.store.spark
    folders = version.locations(MANIFESTS, scope)
    if not folders:
        return empty_dataframe(spark, schema)

    def scan_folder(folder_id: int) -> Iterator[tuple]:
        for entry in entries(folders[folder_id]):
            if entry.name.endswith(SUFFIX):
                yield entry.name.removesuffix(SUFFIX), *map_entry(entry)

    folder_ids_df = spark.range(
        len(folders), numPartitions=min(len(folders), task_count(spark))
    )
    return expand_rows(folder_ids_df, scan_folder, schema, large_text_col)
