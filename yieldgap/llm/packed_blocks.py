"""Shuffle billions of small integer records as compressed arrays.

One Spark row per record would cost several times the size of the record. Instead, tables store one row per *block*
of about a million records, and shuffles move one row per block and key range. Spark handles partitioning, grouping
and retries; NumPy sorts within a block or a range, both of which are bounded in size.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, first, sort_array, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yieldgap.llm.arrays import lengths_to_offsets, run_start_mask, expand_ranges
from yieldgap.sources.scratch import Materialize

HEADER, HEADER_BYTES = "<IB", 5
RECORDS_PER_RANGE = 1_000_000
MIN_RANGES = 6
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class LookupRequests(NamedTuple):
    """A block's deduplicated records as ``columns``, with each record's key range and first position.

    ``record_at`` maps each position to its record index. ``carried`` values are passed through to the output unchanged.
    """

    columns: list[np.ndarray]
    ranges: np.ndarray
    firsts: np.ndarray
    record_at: np.ndarray
    carried: Sequence[bytes] = ()


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns of equal length."""
    return next(pack_parts(columns, [0, len(columns[0])]))


def pack_parts(
    columns: Sequence[np.ndarray], offsets: Sequence[int]
) -> Iterator[bytes]:
    """Compress the rows between consecutive offsets. Bytes are grouped by significance to improve compression."""
    uint64_columns = [
        np.ascontiguousarray(column, "<i8").view("<u8") for column in columns
    ]
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in uint64_columns
    )
    planes = np.empty((sum(widths), len(uint64_columns[0])), np.uint8)
    codec = pa.Codec("zstd", 1)
    for column, width, plane_offset in zip(
        uint64_columns, widths, lengths_to_offsets(list(widths))
    ):
        planes[plane_offset : plane_offset + width] = (
            column.view(np.uint8).reshape(-1, 8)[:, :width].T
        )
    for start, stop in pairwise(offsets):
        body = codec.compress(
            np.ascontiguousarray(planes[:, start:stop]).ravel(), asbytes=True
        )
        yield struct.pack(HEADER, stop - start, len(widths)) + widths + body


def unpack(*parts: bytes) -> list[np.ndarray]:
    """Decompress one or more packed parts and return their columns, concatenated in order."""
    offsets = lengths_to_offsets(list(map(packed_rows, parts)))
    body_start = HEADER_BYTES + parts[0][HEADER_BYTES - 1]
    layouts = {part[HEADER_BYTES:body_start] for part in parts}
    plane_offsets = lengths_to_offsets([max(widths) for widths in zip(*layouts)])
    indices_by_layout = {
        widths: expand_ranges(plane_offsets[:-1], np.array(list(widths)))
        for widths in layouts
    }
    planes = np.zeros((plane_offsets[-1], offsets[-1]), np.uint8)
    codec = pa.Codec("zstd")
    for part, (start, stop) in zip(parts, pairwise(offsets.tolist())):
        plane_indices = indices_by_layout[part[HEADER_BYTES:body_start]]
        body = codec.decompress(part[body_start:], len(plane_indices) * (stop - start))
        planes[plane_indices, start:stop] = np.frombuffer(body, np.uint8).reshape(
            len(plane_indices), stop - start
        )
    return [
        _from_byte_planes(planes[plane_start:plane_stop])
        for plane_start, plane_stop in pairwise(plane_offsets)
    ]


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Reassemble integers from byte planes, one per row of ``planes``, least significant first."""
    values = np.zeros(planes.shape[1], np.min_scalar_type(256 ** len(planes) - 1))
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index :: values.itemsize] = plane
    return values.astype(np.int64)


def packed_rows(part: bytes) -> int:
    return struct.unpack_from(HEADER, part)[0]


def compute_num_ranges(n_records: int) -> int:
    """Derive the range count from data size, not cluster size, because each range costs one message per block."""
    return max(n_records // RECORDS_PER_RANGE + 1, MIN_RANGES)


def map_blocks(
    blocks_df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map each block with ``func(*values)``, holding only one block's output in memory at a time."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in (values for batch in batches for values in zip(*batch.columns)):
            if rows := list(func(*(value.as_py() for value in values))):
                yield pa.RecordBatch.from_arrays(list(zip(*rows)), schema=arrow_schema)

    return blocks_df.mapInArrow(map_batches, schema)


def lookup_by_range(
    blocks_df: DataFrame,
    build_requests: Callable[..., LookupRequests],
    lookup: Callable[[list[np.ndarray]], np.ndarray],
    materialize: Materialize,
    as_ranks: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Shuffle records by key range, look them up, and return ``(block, answers)`` with one result per position.

    ``build_requests`` receives a block's binary columns and deduplicates its records, so a hot key cannot skew its
    range. ``lookup`` returns an integer for each record in a range; ``as_ranks`` adds the record count of all preceding
    ranges. Positions are never sent to the ranges: each block emits a metadata row (``note``) under its own negative
    range ID, which maps results back to positions and holds the pass-through columns named in ``carried``.
    """

    def emit_requests(block_id: int, *values: bytes) -> Iterator[tuple]:
        columns, range_ids, first_positions, record_indices, passthrough = (
            build_requests(*values)
        )
        order = np.argsort(range_ids, kind="stable")
        range_starts = np.flatnonzero(run_start_mask(range_ids[order]))
        parts = pack_parts(
            [column.take(order) for column in columns],
            [*range_starts.tolist(), len(order)],
        )
        yield from zip(
            repeat(block_id),
            range_ids[order[range_starts]].tolist(),
            parts,
            repeat(None),
        )
        # The distance to the first occurrence is constant within a repeated span, so it compresses well.
        distances = np.arange(len(record_indices)) - first_positions.take(
            record_indices
        )
        yield block_id, ~block_id, None, [
            pack(first_positions.take(order)),
            pack(distances),
            *passthrough,
        ]

    def resolve_requests(messages: pa.Table) -> pa.Table:
        if messages["range"][0].as_py() < 0:
            return messages.append_column("size", pa.array([0]))
        parts = messages["data"].to_pylist()
        sizes = list(map(packed_rows, parts))
        results = pa.array(
            pack_parts([lookup(unpack(*parts))], lengths_to_offsets(sizes).tolist())
        )
        return messages.set_column(2, "data", results).append_column(
            "size", pa.array(sizes)
        )

    request_ddl = "block long, range long, data binary, note array<binary>"
    requests_df = map_blocks(blocks_df, emit_requests, request_ddl)
    responses_df = materialize(
        requests_df.groupBy("range").applyInArrow(
            resolve_requests, f"{request_ddl}, size long"
        )
    )
    is_response = col("range") >= 0
    range_sizes = (
        dict(responses_df.where(is_response).groupBy("range").sum("size").collect())
        if as_ranks
        else {}
    )
    range_offsets = lengths_to_offsets(
        [range_sizes.get(i, 0) for i in range(max(range_sizes, default=0))]
    )

    def merge_responses(
        block_id: int, range_ids: list[int], parts: list[bytes], metadata: list[bytes]
    ) -> Iterator[tuple]:
        (first_positions,), (distances,), (responses,) = (
            unpack(metadata[0]),
            unpack(metadata[1]),
            unpack(*parts),
        )
        if as_ranks:
            responses += np.repeat(
                range_offsets[range_ids], list(map(packed_rows, parts))
            )
        results = np.empty(len(distances), np.int64)
        results[first_positions] = responses
        yield block_id, pack(
            results.take(np.arange(len(distances)) - distances)
        ), *metadata[2:]

    by_range = sort_array(collect_list(when(is_response, F.struct("range", "data"))))
    grouped_df = responses_df.groupBy("block").agg(
        by_range.alias("received"), first("note", ignorenulls=True).alias("note")
    )
    block_responses_df = grouped_df.select(
        "block", "received.range", "received.data", "note"
    )
    output_fields = [
        "block long",
        "answers binary",
        *(f"{name} binary" for name in carried),
    ]
    return map_blocks(block_responses_df, merge_responses, ", ".join(output_fields))


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files when it ends. Results are materialized, so the files aren't needed."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
