"""A word-level FM-index for a single shard, with vectorized batch search."""

import numpy as np

from yieldgap.llm.arrays import run_start_mask

SAMPLE_STEP = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, with each level's zero branches before its one branches.

    Levels run from the least to the most significant bit, so the leaves are in symbol order. Descending from a
    position therefore gives the count of all smaller symbols plus the symbol's rank: the LF mapping used in search.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            zero_branch = symbols.compress(~is_set)
            self.levels.append((RankBitVector(is_set), len(zero_branch)))
            symbols = np.concatenate([zero_branch, symbols.compress(is_set)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf positions, following ``symbols`` if given and the stored symbols otherwise."""
        for bit, (level, n_zeros) in enumerate(self.levels):
            ranks = level.rank(positions)
            positions = np.where(
                level.get(positions) if symbols is None else symbols >> bit & 1,
                n_zeros + ranks,
                positions - ranks,
            )
        return positions


class FMIndex:
    """An FM-index over a symbol sequence, which must end with a unique 0 sentinel."""

    def __init__(self, symbols: np.ndarray):
        suffixes = sort_suffixes(symbols)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self.size = len(symbols)
        self.preceding = WaveletTree(symbols[suffixes - 1])
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each slice of ``symbols``. Return each one's first matching row and match count."""
        bounds = np.repeat([[0], [self.size]], len(starts), axis=1)
        for step in range(int(lengths.max(initial=0))):
            active = np.flatnonzero((lengths > step) & (bounds[0] < bounds[1]))
            bounds[:, active] = self.preceding.descend(
                bounds[:, active], symbols[starts[active] + lengths[active] - 1 - step]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.preceding.descend(rows[~is_sampled])
        return positions


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    radix = max(size, int(symbols.max()) + 1)
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] * radix + ranks.take(starts + prefix_length, mode="clip")
        order = np.argsort(keys)
        starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 2 * prefix_length
    return suffixes
