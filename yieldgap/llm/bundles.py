"""Pack small fixed-width records into *bundles* for shuffling: one row for everything a task sends to a range.

Bundles use a byte-stream-split layout: bytes of equal significance are stored together, so the shuffle codec
compresses them well. There is no per-bundle processing, so as the number of ranges grows, the cost at worst
approaches that of one row per record.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from yieldgap.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    take_values,
    run_start_mask,
    expand_ranges,
    stable_argsort,
)

BUNDLE_SCHEMA = "range long, records binary"


def bundle(records: np.ndarray, ranges: np.ndarray) -> pa.RecordBatch:
    """Pack records into one :data:`BUNDLE_SCHEMA` row per non-empty range, preserving order within each range."""
    order = stable_argsort(ranges)
    width = records.itemsize
    offsets = np.append(np.flatnonzero(run_start_mask(ranges[order])), len(order))
    planes = records.take(order).view(np.uint8).reshape(-1, width).T
    data = np.empty(planes.size, np.uint8)
    for plane, positions in zip(planes, _iter_byte_positions(offsets, width)):
        data[positions] = plane
    return pa.record_batch(
        {
            "range": ranges[order[offsets[:-1]]],
            "records": to_binary_array(data, offsets * width),
        }
    )


def unbundle(bundles: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack bundles, in order, into a single array of records."""
    if not len(bundles):
        return np.empty(0, dtype)
    (data, offsets), width = (
        to_bytes_and_offsets(bundles["records"].combine_chunks()),
        dtype.itemsize,
    )
    records = np.empty(len(data) // width, dtype)
    for plane, positions in zip(
        records.view(np.uint8).reshape(-1, width).T,
        _iter_byte_positions(offsets // width, width),
    ):
        plane[:] = take_values(data, positions)
    return records


def _iter_byte_positions(offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the buffer positions of each byte plane. ``offsets`` are the bundle boundaries, in records."""
    lengths = np.diff(offsets)
    positions = expand_ranges(offsets[:-1] * width, lengths)
    strides = np.repeat(lengths, lengths)
    for _ in range(width):
        yield positions
        positions = positions + strides
