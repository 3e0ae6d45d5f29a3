"""Write pages to WARC files with a capture index, and read records back by URL.

An archive is a folder containing ``records/*.warc.gz`` and ``index/``. It is complete once ``index/shards`` exists.
Each task attempt writes uniquely named files, and the index references only files from successful attempts.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yieldgap.llm import capture_index, urls
from yieldgap.llm.frames import broadcast_if_small, utf8_bytes
from yieldgap.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_page,
)
from yieldgap.parallel import task_count
from yieldgap.sources.files import (
    qualify_path,
    read_ranges,
    unique_location,
    write_if_absent,
)
from yieldgap.sources.scratch import workspace

FILE_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    block_lines: int = 1000,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: every row of the page with the lowest id
    is written as a response record, and the other pages as revisit records that refer to it. A page with a null id
    is never a revisit target. Null html becomes an empty payload. A null URL is written as ``about:blank`` and can
    be looked up with a null or empty URL.
    """
    spark = pages.sparkSession
    captured_at_utc = captured_at.astimezone(UTC)
    folder, date = qualify_path(spark, folder), f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    schema = StructType.fromDDL(f"key string, {capture_index.CAPTURE_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        while captures := _write_file(rows, f"{folder}/records", date, file_bytes):
            yield pa.RecordBatch.from_arrays(list(zip(*captures)), schema=arrow_schema)

    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        utf8_bytes("html"),
    )
    payloads = payloads.withColumn("content", unhex(sha2("html", 256)))
    hash_groups = payloads.where(length("html") >= min_revisit_bytes).groupBy("content")
    first_page = F.min(
        when(col("page_id").isNotNull(), struct("page_id", "url"))
    ).alias("original")
    with workspace(spark) as materialize:
        originals = materialize(
            hash_groups.agg(first_page, count("*").alias("copies")).where("copies > 1")
        )
        originals_lookup = broadcast_if_small(
            originals, 100 + coalesce(octet_length("original.url"), lit(0))
        )
        original = when(
            ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
        ).alias("original")
        key = urls.reversed_host_key(col("url")).alias("key")
        records = payloads.join(originals_lookup, "content", "left").select(
            key, "page_id", "url", "html", original
        )
        captures = materialize(records.mapInArrow(write_files, schema))
        capture_index.write_index(
            captures, f"{folder}/index", f"{captured_at_utc:%Y%m%d%H%M%S}", block_lines
        )


def fetch_records(wanted: DataFrame, folder: str, as_prefix: bool = False) -> DataFrame:
    """Fetch the records for each ``url`` in ``wanted`` using byte-range reads. ``as_prefix`` enables prefix matching.

    URLs are matched on their reversed-host key, and unmatched URLs return no rows. ``payload_bytes`` and
    ``payload_digest`` describe the full payload; a revisit's ``payload`` is stored with the page it ``refers_to``.
    """
    folder, schema = qualify_path(wanted.sparkSession, folder), StructType.fromDDL(
        RECORDS_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values())
        )
        for file_name, ranges in groupby(locations, itemgetter(0)):
            records = map(
                parse_page,
                read_ranges(
                    f"{folder}/records/{file_name}", map(itemgetter(1, 2), ranges)
                ),
            )
            while rows := _take_batch(records):
                yield pa.RecordBatch.from_arrays(list(zip(*rows)), schema=arrow_schema)

    keys = wanted.select(urls.reversed_host_key(col("url")).alias("key"))
    locations = capture_index.find_captures(keys, f"{folder}/index", as_prefix).select(
        "filename", "offset", "length"
    )
    # These rows are tiny compared with the reads they trigger, so their partitions must not be coalesced by size.
    partitioned = locations.repartition(
        task_count(wanted.sparkSession), "filename", shiftright("offset", 20)
    )
    return partitioned.sortWithinPartitions("filename", "offset").mapInArrow(
        read_records, schema
    )


def _write_file(
    rows: Iterator[list], folder: str, date: str, file_bytes: int
) -> list[tuple]:
    """Write rows to one WARC file until it reaches ``file_bytes``, and return an index entry for each record."""
    file_name = unique_location(folder, "pages").rpartition("/")[2] + ".warc.gz"
    content = bytearray(build_warcinfo_record(file_name, date))
    captures = []
    for key, page_id, url, html, original in rows:
        record = build_page_record(page_id, url, html, original, date)
        captures.append(
            (
                key,
                page_id,
                "revisit" if original else "response",
                file_name,
                len(content),
                len(record),
            )
        )
        content += record
        if len(content) >= file_bytes:
            break
    if captures:
        write_if_absent(f"{folder}/{file_name}", content)
    return captures


def _take_batch(records: Iterator[tuple]) -> list[tuple]:
    batch, total_bytes = [], 0
    while total_bytes < BATCH_BYTES and (record := next(records, None)):
        batch.append(record)
        total_bytes += len(record[1]) + len(record[-1] or b"")
    return batch
