"""Distributed suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

1. Sort the triples at the *sampled* positions (1 and 2 modulo 3) and use each one's rank as its lexicographic name.
2. Recurse on the string of names, which is two thirds as long, to rank the sampled suffixes.
3. Merge in the remaining suffixes. Comparing two suffixes takes at most two symbols and the rank of a sampled suffix.

Every sort is a distributed sample sort. Each level triples the number of bytes a symbol represents, so the recursion
stops once a triple covers the requested prefix length. The order of suffixes equal up to that length is unspecified.

Each block is an independent string whose length is a multiple of :func:`period`, padded with ``MARGIN`` periods of
zeros at both ends. A suffix that runs past a block, or past one half of a string of names, therefore runs into zeros.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yieldgap.llm.arrays import run_start_mask
from yieldgap.llm.packed_blocks import (
    LookupRequests,
    lookup_by_range,
    map_blocks,
    pack,
    compute_num_ranges,
    unpack,
)
from yieldgap.llm.window_hashes import compute_rolling_hashes
from yieldgap.sources.scratch import Materialize, workspace

MARGIN = 3
SAMPLES_PER_RANGE = 96
INT64_MAX = 2**63 - 1
# Column indices of a suffix record: position modulo 3, the first two symbols, and ranks at the first three positions.
RESIDUE, FIRST, SECOND, RANK, NEXT_RANK, THIRD_RANK = range(6)

Columns = list[np.ndarray]
# Takes a record count and returns the random indices of the records to sample.
Sampler = Callable[[int], np.ndarray]


def period(prefix_bytes: int) -> int:
    """Return the smallest power of three that is at least ``prefix_bytes``, with a minimum of 3."""
    return 3 if prefix_bytes <= 3 else 3 * period(math.ceil(prefix_bytes / 3))


def find_shared_prefixes(
    blocks: DataFrame, prefix_bytes: int, materialize_result: Materialize
) -> DataFrame:
    """Flag suffixes that share their first ``prefix_bytes`` bytes with a neighbour in the suffix array of all blocks.

    ``blocks`` has the columns ``block``, ``size``, ``symbols`` (packed bytes) and ``wanted`` (a packed mask of the
    positions to include). Returns ``block`` and the packed ``answers``, 0 or 1 for each requested position.
    Prefixes of adjacent suffixes are compared by 64-bit hash to avoid shuffling the bytes of every suffix.
    """

    def build_hashed_records(
        positions: np.ndarray, string: np.ndarray, ranks: np.ndarray
    ) -> Columns:
        return [
            *_build_suffix_records(positions, string, ranks),
            compute_rolling_hashes(string, prefix_bytes).take(positions, mode="clip"),
        ]

    def build_requests(*block: bytes) -> LookupRequests:
        suffix_inputs, unique_indices, inverse = _get_requested_suffixes(*block)
        columns = build_hashed_records(*suffix_inputs)
        range_ids = _search_suffix_splitters(splitters, columns)
        # Suffixes that share a splitter's prefix can sort on either side of it, but must go to the same range.
        matching_splitter = pc.index_in(columns[-1], pa.array(splitters[-1]))
        range_ids = pc.coalesce(matching_splitter, range_ids).to_numpy()
        return LookupRequests(
            [*columns, np.bincount(inverse) > 1], range_ids, unique_indices, inverse
        )

    def compare_neighbours(columns: Columns) -> np.ndarray:
        *_, prefix_hashes, is_shared = columns
        suffix_array = _argsort_suffixes(columns)
        matches = np.flatnonzero(np.diff(prefix_hashes[suffix_array]) == 0)
        is_shared[suffix_array[matches]] = is_shared[suffix_array[matches + 1]] = 1
        return is_shared

    size = blocks.agg(F.sum("size")).first()[0]
    if not size:
        return blocks.select("block", col("wanted").alias("answers"))
    with workspace(blocks.sparkSession) as materialize:
        ranked = _rank_samples(
            blocks.select("block", "symbols", "wanted"),
            size,
            1,
            period(prefix_bytes),
            materialize,
        )
        splitters = _sample_suffix_splitters(ranked, size, build_hashed_records)
        return materialize_result(
            lookup_by_range(ranked, build_requests, compare_neighbours, materialize)
        )


def _rank_samples(
    strings: DataFrame,
    size: int,
    symbol_bytes: int,
    prefix_bytes: int,
    materialize_result: Materialize,
) -> DataFrame:
    """Add the ``ranks`` of each block's required sampled suffixes, ordered by their first ``prefix_bytes`` bytes."""
    n_names = size * 2 // 3
    name_bytes = 3 * symbol_bytes
    with workspace(strings.sparkSession) as materialize:
        if 3 * name_bytes >= prefix_bytes:
            ranks = _rank_by_triples(
                _name_triples(strings, size, symbol_bytes, materialize),
                n_names,
                materialize,
            )
        else:
            with workspace(strings.sparkSession) as materialize_names:
                names = _name_triples(strings, size, symbol_bytes, materialize_names)
                ranked = _rank_samples(
                    names, n_names, name_bytes, prefix_bytes, materialize
                )
            ranks = _merge_suffixes(ranked, n_names, materialize)
        return materialize_result(
            strings.join(ranks.toDF("block", "ranks").hint("merge"), "block")
        )


def _name_triples(
    strings: DataFrame, size: int, symbol_bytes: int, materialize_result: Materialize
) -> DataFrame:
    """Build the next level's strings from the names of the triples at positions 1, 4, 7, ... and then 2, 5, 8, ..."""

    def extract_triples(symbols: bytes, _: bytes) -> Columns:
        (string,) = unpack(symbols)
        extended = np.append(string, string[:2])
        return [
            _take_sampled(extended[offset : offset + len(string)])
            for offset in range(3)
        ]

    def build_next_mask(mask: bytes) -> bytes:
        return pack(_get_required_samples(unpack(mask)[0] > 0))

    def encode_byte_triples(block: int, symbols: bytes, mask: bytes) -> Iterator[tuple]:
        first, second, third = extract_triples(symbols, mask)
        yield block, pack(first << 16 | second << 8 | third), build_next_mask(mask)

    def build_requests(symbols: bytes, mask: bytes) -> LookupRequests:
        return _build_triple_requests(
            extract_triples(symbols, mask), splitters, build_next_mask(mask)
        )

    # Encoding three bytes as an integer already preserves their order, so no sort is needed.
    if symbol_bytes == 1:
        return materialize_result(
            map_blocks(
                strings,
                encode_byte_triples,
                "block long, symbols binary, wanted binary",
            )
        )
    splitters = _sample_triple_splitters(strings, size * 2 // 3, extract_triples)
    with workspace(strings.sparkSession) as materialize:
        names = lookup_by_range(
            strings,
            build_requests,
            _dense_rank_rows,
            materialize,
            as_ranks=True,
            carried=["wanted"],
        )
        return materialize_result(names.withColumnRenamed("answers", "symbols"))


def _rank_by_triples(
    strings: DataFrame, size: int, materialize: Materialize
) -> DataFrame:
    """Rank the requested suffixes by their first three symbols. This is the base case of the recursion."""

    def extract_triples(symbols: bytes, mask: bytes) -> Columns:
        (string,), positions = unpack(symbols), np.flatnonzero(unpack(mask)[0] > 0)
        return [string.take(positions + offset, mode="wrap") for offset in range(3)]

    def build_requests(*block: bytes) -> LookupRequests:
        return _build_triple_requests(extract_triples(*block), splitters)

    splitters = _sample_triple_splitters(strings, size, extract_triples)
    return lookup_by_range(
        strings, build_requests, _dense_rank_rows, materialize, as_ranks=True
    )


def _merge_suffixes(
    ranked: DataFrame, size: int, materialize: Materialize
) -> DataFrame:
    """Rank all requested suffixes of each block using the ranks of the sampled suffixes."""

    def build_requests(*block: bytes) -> LookupRequests:
        suffix_inputs, unique_indices, inverse = _get_requested_suffixes(*block)
        columns = _build_suffix_records(*suffix_inputs)
        return LookupRequests(
            columns,
            _search_suffix_splitters(splitters, columns),
            unique_indices,
            inverse,
        )

    splitters = _sample_suffix_splitters(ranked, size, _build_suffix_records)
    return lookup_by_range(
        ranked, build_requests, _compute_suffix_ranks, materialize, as_ranks=True
    )


def _build_triple_requests(
    triples: Columns, splitters: Columns, *passthrough: bytes
) -> LookupRequests:
    unique_indices, inverse = _unique_rows(triples)
    columns = _take(triples, unique_indices)
    return LookupRequests(
        columns,
        _searchsorted_rows(splitters, columns),
        unique_indices,
        inverse,
        passthrough,
    )


def _sample_triple_splitters(
    strings: DataFrame, size: int, extract_triples: Callable[..., Columns]
) -> Columns:
    def sample_records(sampler: Sampler, *block: bytes) -> Columns:
        columns = extract_triples(*block)
        return _take(columns, sampler(len(columns[0])))

    return _sample_splitters(strings, size, sample_records, _encode_sort_keys)


def _sample_suffix_splitters(
    ranked: DataFrame, size: int, suffixes: Callable[..., Columns]
) -> Columns:
    """Sample splitters only at positions 1 modulo 3, so a suffix's range can be found with a single search."""

    def sample_records(sampler: Sampler, *block: bytes) -> Columns:
        positions, string, ranks = _unpack_ranked_block(*block)
        return suffixes(positions[sampler(len(positions))] // 3 * 3 + 1, string, ranks)

    return _sample_splitters(ranked, size, sample_records, lambda sample: sample[RANK])


def _sample_splitters(
    blocks: DataFrame,
    size: int,
    sample_records: Callable[..., Columns],
    sort_key: Callable,
) -> Columns:
    """Choose boundary records for range partitions of roughly equal size, using a small sample per range."""
    n_ranges = compute_num_ranges(size)
    fraction = n_ranges * SAMPLES_PER_RANGE / size

    def sample_block(block: int, *values: bytes) -> Iterator[tuple]:
        rng = np.random.default_rng(block)
        yield (
            pack(
                *sample_records(
                    lambda count: rng.integers(count, size=math.ceil(count * fraction)),
                    *values
                )
            ),
        )

    sample = unpack(
        *(row.data for row in map_blocks(blocks, sample_block, "data binary").collect())
    )
    order = np.argsort(sort_key(sample))
    return _take(sample, order[np.arange(1, n_ranges) * len(order) // n_ranges])


def _take_sampled(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1::3], values[2::3]])


def _get_required_samples(is_requested: np.ndarray) -> np.ndarray:
    """Return the next level's ``wanted`` mask: the sampled positions needed to compare the requested suffixes."""
    any_in_triple = is_requested[::3] | is_requested[1::3] | is_requested[2::3]
    return np.concatenate(
        [any_in_triple | np.roll(is_requested[2::3], 1), any_in_triple]
    )


def _unpack_ranked_block(symbols: bytes, mask: bytes, sample_ranks: bytes) -> Columns:
    """Unpack a block at any level into its requested positions, its string, and the rank at each sampled position."""
    (string,), is_requested = unpack(symbols), unpack(mask)[0] > 0
    sampled = np.zeros(len(string) // 3 * 2, np.int64)
    ranks = np.zeros(len(string), np.int64)
    sampled[_get_required_samples(is_requested)] = unpack(sample_ranks)[0]
    ranks[1::3], ranks[2::3] = sampled.reshape(2, -1)
    return [np.flatnonzero(is_requested), string, ranks]


def _build_suffix_records(
    positions: np.ndarray, string: np.ndarray, ranks: np.ndarray
) -> Columns:
    return [
        positions - positions // 3 * 3,
        *_take([string, string[1:], ranks, ranks[1:], ranks[2:]], positions),
    ]


def _get_requested_suffixes(
    symbols: bytes, mask: bytes, sample_ranks: bytes
) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Unpack a ranked block and deduplicate its requested suffixes.

    Returns the block with one position per distinct suffix (sampled suffixes first), the indices of those positions
    among the requested positions, and the inverse indices mapping each requested position to its distinct suffix.
    """
    positions, string, ranks = _unpack_ranked_block(symbols, mask, sample_ranks)
    is_unsampled = positions // 3 * 3 == positions
    unique_indices, inverse = _unique_rows(
        [(string[positions] + 1) * is_unsampled, ranks[positions + is_unsampled]]
    )
    return [positions[unique_indices], string, ranks], unique_indices, inverse


def _get_comparison_columns(residue: int, other_residue: int) -> list[int]:
    """Return the key columns for comparing two suffixes, advancing until both are at sampled positions."""
    if residue and other_residue:
        return [RANK]
    return (
        [FIRST, SECOND, THIRD_RANK]
        if 2 in (residue, other_residue)
        else [FIRST, NEXT_RANK]
    )


def _argsort_suffixes(suffixes: Columns) -> np.ndarray:
    """Return the indices that sort the suffixes, by sorting the sampled and unsampled ones separately and merging.

    Each unsampled suffix goes after the smaller suffixes of all three residues. Sampled ones fill the remaining slots.
    """

    def sort_indices(indices: np.ndarray, residue: int) -> np.ndarray:
        return indices[
            _sort_with_indices(
                _encode_sort_keys(
                    [
                        suffixes[i][indices]
                        for i in _get_comparison_columns(residue, residue)
                    ]
                )
            )[0]
        ]

    is_sampled = suffixes[RESIDUE] > 0
    sampled = sort_indices(np.flatnonzero(is_sampled), 1)
    unsampled = sort_indices(np.flatnonzero(~is_sampled), 0)
    n_smaller = np.zeros_like(unsampled)
    residues = suffixes[RESIDUE][sampled]
    for residue in (1, 2):
        key = [suffixes[i] for i in _get_comparison_columns(0, residue)]
        n_smaller += _searchsorted_rows(
            _take(key, sampled.compress(residues == residue)), _take(key, unsampled)
        )
    order = np.full(len(is_sampled), -1)
    # Suffixes that tie on the sorted prefix may compare either way, so their counts are not necessarily monotonic.
    order[np.maximum.accumulate(n_smaller) + np.arange(len(unsampled))] = unsampled
    order[np.flatnonzero(order < 0)] = sampled
    return order


def _compute_suffix_ranks(suffixes: Columns) -> np.ndarray:
    order = _argsort_suffixes(suffixes)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks


def _search_suffix_splitters(splitters: Columns, suffixes: Columns) -> np.ndarray:
    """Count the splitters smaller than each suffix. Sampled suffixes must come first in ``suffixes``."""
    n_sampled = np.count_nonzero(suffixes[RESIDUE])
    parts = (slice(n_sampled), _get_comparison_columns(1, 1)), (
        slice(n_sampled, None),
        _get_comparison_columns(0, 1),
    )
    counts = [
        _searchsorted_rows(
            [splitters[i] for i in key], [suffixes[i][rows] for i in key]
        )
        for rows, key in parts
    ]
    return np.concatenate(counts)


def _searchsorted_rows(table: Columns, probes: Columns) -> np.ndarray:
    """Count the table rows that are lexicographically smaller than each probe. Fastest on sorted input."""
    keys = table[0], probes[0]
    for columns in zip(table[1:], probes[1:]):
        keys, radix = _shift_to_zero(*keys), _radix(*columns)
        if _radix(*keys) * radix >= 1 << 63:
            sorted_keys = np.append(np.sort(keys[0], kind="stable"), INT64_MAX)
            insertion_points = [np.searchsorted(sorted_keys, key) for key in keys]
            keys = [
                2 * indices + (sorted_keys[indices] == key)
                for indices, key in zip(insertion_points, keys)
            ]
        keys = [key * radix + column for key, column in zip(keys, columns)]
    return np.searchsorted(np.sort(keys[0], kind="stable"), keys[1])


def _encode_sort_keys(columns: Columns) -> np.ndarray:
    """Encode each row as an order-preserving integer, using dense ranks where the key would overflow 64 bits."""
    (keys,) = _shift_to_zero(columns[0])
    for column in columns[1:]:
        radix = _radix(column)
        keys = (
            keys if _radix(keys) * radix < 1 << 63 else _dense_rank_rows([keys])
        ) * radix + column
    return keys


def _dense_rank_rows(columns: Columns) -> np.ndarray:
    return _unique_rows(columns)[1]


def _unique_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in sorted row order, and the inverse indices mapping all rows to that list."""
    order, keys = _sort_with_indices(_encode_sort_keys(columns))
    is_run_start = run_start_mask(keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return order.compress(is_run_start), inverse


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the sorted keys.

    Sorting keys with their indices packed into the low bits is several times faster than argsort. If both do not fit
    in 64 bits, only the high bits of the keys are sorted that way, and a merge sort finishes the nearly sorted result.
    """
    index_bits = len(keys).bit_length()
    overflow_bits = max(_radix(keys).bit_length() + index_bits - 63, 0)
    packed = keys >> overflow_bits
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & (1 << index_bits) - 1
    if not overflow_bits:
        return order, packed >> index_bits
    nearly_sorted = keys[order]
    permutation = np.argsort(nearly_sorted, kind="stable")
    return order[permutation], nearly_sorted[permutation]


def _take(columns: Columns, indices: np.ndarray) -> Columns:
    return [column.take(indices) for column in columns]


def _shift_to_zero(*columns: np.ndarray) -> Columns:
    min_value = min(column.min(initial=INT64_MAX) for column in columns)
    return [column - min_value for column in columns]


def _radix(*columns: np.ndarray) -> int:
    return max(int(column.max(initial=0)) for column in columns) + 1
