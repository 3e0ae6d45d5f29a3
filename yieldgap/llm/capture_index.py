"""A two-level index from URL keys to the byte ranges of WARC records.

Lines are sorted by key across all shards and stored in gzip blocks. Each shard has a sparse directory with the first
and last key of each block. A lookup is a binary search in the directory, one range read, and a binary search in the
block. The ``shards`` table acts as a manifest, so orphaned files from failed tasks are never read.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import batched
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, split, struct, to_json
from pyspark.sql.types import StructType

from yieldgap.llm.warc_records import compress, decompress
from yieldgap.parallel import expand_rows
from yieldgap.sources.files import (
    read_bytes,
    read_ranges,
    unique_location,
    write_if_absent,
)

CAPTURE_SCHEMA = (
    "page_id long, record_type string, filename string, offset long, length long"
)
SHARD_SCHEMA = "first_key string, last_key string, name string"
BLOCK_SCHEMA = "name string, offset long, length long, low string, high string"
BLOCKS_PER_SHARD = 4096
MAX_UNICODE_CHAR = chr(0x10FFFF)


def write_index(
    captures: DataFrame, folder: str, timestamp: str, lines_per_block: int = 1000
) -> None:
    """Write an index from rows with a ``key`` and the capture fields. A key's captures may span blocks and shards."""

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        for shard in batched(
            map(_compress_block, batched(lines, lines_per_block)), BLOCKS_PER_SHARD
        ):
            location = unique_location(folder, "shard")
            directory = []
            offset = 0
            for first_key, last_key, block in shard:
                directory.append((first_key, last_key, offset, len(block)))
                offset += len(block)
            write_if_absent(f"{location}.cdx.gz", b"".join(map(itemgetter(2), shard)))
            write_if_absent(f"{location}.idx", json.dumps(directory).encode())
            row = {
                "first_key": shard[0][0],
                "last_key": shard[-1][1],
                "name": location.rpartition("/")[2],
            }
            yield pa.RecordBatch.from_pylist([row])

    sort_columns = ["key", "filename", "offset"]
    capture_json = to_json(struct(*StructType.fromDDL(CAPTURE_SCHEMA).names))
    line = concat("key", lit(f" {timestamp} "), capture_json, lit("\n")).alias("line")
    sorted_captures = captures.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_captures.select(line).mapInArrow(write_shards, SHARD_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def find_captures(
    keys: DataFrame, folder: str, match_prefix: bool = False
) -> DataFrame:
    """Look up the captures for each distinct ``key``, treating it as a prefix if ``match_prefix`` is set.

    Only the shard manifest is broadcast, which has one row per sort task or per few million captures. The blocks
    to read are rebalanced, so a hot key is read by many tasks.
    """
    spark = keys.sparkSession
    manifest = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
    shards = spark.sparkContext.broadcast(sorted(map(tuple, manifest)))
    directory_cache = _LastReadCache()
    block_cache = _LastReadCache()

    def find_blocks(low: str, high: str) -> Iterator[tuple]:
        for _, _, name in _find_overlapping(shards.value, low, high):
            for _, _, offset, length in _find_overlapping(
                directory_cache.get(_read_directory, folder, name), low, high
            ):
                yield name, offset, length, low, high

    def find_lines(
        name: str, offset: int, length: int, low: str, high: str
    ) -> Iterator[tuple]:
        lines = block_cache.get(_read_block, folder, name, offset, length)
        return zip(
            lines[
                bisect_left(lines, low, key=_parse_key) : bisect_right(
                    lines, high, key=_parse_key
                )
            ]
        )

    ranges = keys.select(
        col("key").alias("low"), concat("key", lit(MAX_UNICODE_CHAR * match_prefix))
    ).distinct()
    ranges = ranges.dropna().repartitionByRange("low").sortWithinPartitions("low")
    blocks = expand_rows(ranges, find_blocks, StructType.fromDDL(BLOCK_SCHEMA))
    blocks = blocks.hint("rebalance", "name", "offset").sortWithinPartitions(
        "name", "offset"
    )
    lines = expand_rows(blocks, find_lines, StructType.fromDDL("line string"))
    parts = split("line", " ", 3)
    captures = lines.select(
        parts[0].alias("key"), from_json(parts[2], CAPTURE_SCHEMA).alias("capture")
    )
    return captures.select("key", "capture.*")


class _LastReadCache:
    """Caches the most recent read. One entry is enough when a task's lookups are sorted."""

    def __init__(self):
        self.arguments, self.value = None, None

    def get(self, loader: Callable[..., list], *arguments: object) -> list:
        if arguments != self.arguments:
            self.arguments, self.value = arguments, loader(*arguments)
        return self.value


def _parse_key(line: str) -> str:
    return line[: line.index(" ")]


def _compress_block(lines: tuple[str, ...]) -> tuple[str, str, bytes]:
    return (
        _parse_key(lines[0]),
        _parse_key(lines[-1]),
        compress("".join(lines).encode()),
    )


def _find_overlapping(entries: list, low: str, high: str) -> list:
    """Return the ``(first_key, last_key, ...)`` entries that overlap ``[low, high]``. The input must be sorted."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]


def _read_directory(folder: str, name: str) -> list:
    return json.loads(read_bytes(f"{folder}/{name}.idx"))


def _read_block(folder: str, name: str, offset: int, length: int) -> list[str]:
    (block,) = read_ranges(f"{folder}/{name}.cdx.gz", [(offset, length)])
    return decompress(block).decode().split("\n")[:-1]
