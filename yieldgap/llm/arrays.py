"""NumPy and Arrow helpers for the work that operators do inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROW_BYTES = 32


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into batches with at most so many bytes in a column. A larger row stands alone."""
    held, room = [], most_bytes
    for batch in batches:
        filled = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            fitting = int(np.searchsorted(filled, filled[start] + room, "right")) - 1
            stop = max(fitting, start if held else start + 1)
            held.append(batch.slice(start, stop - start))
            room -= filled[stop] - filled[start]
            start = stop
            if stop < len(batch):
                yield pa.concat_batches(held)
                held, room = [], most_bytes
    if held:
        yield pa.concat_batches(held)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array without nulls, and the offsets that part its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each stretch of ``items`` between two consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def take_values(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]``, for reading only. Arrow is faster for narrow places, but only if NumPy checks them."""
    if places.dtype.kind == "u" and places.max(initial=0) < len(values):
        return pc.array_take(values, places, boundscheck=False).to_numpy()
    return values.take(places)


def downcast_unsigned(numbers: np.ndarray) -> np.ndarray:
    """Numbers from zero up, in the smallest unsigned type that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def stable_argsort(numbers: np.ndarray) -> np.ndarray:
    """The stable ascending order of numbers from zero up. For small ones it takes linear time."""
    return np.argsort(downcast_unsigned(numbers), kind="stable")


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]
