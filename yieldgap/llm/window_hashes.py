"""Rolling hashes of byte strings, and minimizer selection by winnowing (Schleimer et al., 2003)."""

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15
SLICE_SIZE = 1 << 15
POSITION_BITS = 26


def compute_rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every ``width``-byte window, in slices that fit the CPU cache."""
    hashes = np.empty(max(len(data) - width + 1, 0), np.uint64)
    span = min(SLICE_SIZE + width - 1, len(data))
    powers, inverses = (
        np.cumprod(np.full(span, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
    byte_hashes = np.cumprod(np.full(256, HASH_BASE, np.uint64))
    byte_hashes ^= byte_hashes >> 29
    prefix_sums = np.zeros(span + 1, np.uint64)
    for start in range(0, len(hashes), SLICE_SIZE):
        values = byte_hashes.take(data[start : start + span])
        size, count = len(values), len(values) - width + 1
        np.cumsum(values * powers[:size], out=prefix_sums[1 : size + 1])
        hashes[start : start + count] = (
            prefix_sums[width : size + 1] - prefix_sums[:count]
        ) * inverses[:count]
    return hashes.view(np.int64)


def find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's minimum hash, comparing high bits only. Ties go to the leftmost."""
    positions = np.empty(max(len(hashes) - window_size + 1, 0), np.int64)
    for start in range(0, len(positions), SLICE_SIZE):
        keys = (
            hashes[start : start + SLICE_SIZE + window_size - 1]
            >> POSITION_BITS
            << POSITION_BITS
        )
        keys |= np.arange(len(keys))
        covered = 1
        while step := min(covered, window_size - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        positions[start : start + SLICE_SIZE] = start + (
            keys & (1 << POSITION_BITS) - 1
        )
    return positions
