"""Top-k ranking of scored documents per seed. Scores are integers, and ties are broken by a seed-specific hash."""

import numpy as np
import pyarrow as pa

from yieldgap.llm.arrays import stable_argsort

# Fixed-point scale for weights, so that scores do not depend on summation order.
SCORE_SCALE = 1 << 16
TIE_BREAK_BITS = 24
HIT_SCHEMA = "seed long, key long, score double, place int"


def ranked(
    seeds: np.ndarray, keys: np.ndarray, scores: np.ndarray, n_best: int
) -> pa.Table:
    """Return the top ``n_best`` documents for each seed as :data:`HIT_SCHEMA` rows."""
    order = np.lexsort((keys, -_compute_ranking_keys(seeds, keys, scores), seeds))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(seeds[order], seeds[order])
    top = order[ranks <= n_best]
    ranks = ranks[ranks <= n_best].astype(np.int32)
    return pa.table(
        {
            "seed": seeds[top],
            "key": keys[top],
            "score": scores[top] / SCORE_SCALE,
            "place": ranks,
        }
    )


class TopKCandidates:
    """Tracks the documents that can still rank in each seed's top ``n_best``. Seeds are referenced by index."""

    def __init__(self, seeds: np.ndarray, n_best: int):
        self.seeds, self.n_best = seeds, n_best
        self.floors = np.full(len(seeds), 1 << TIE_BREAK_BITS)
        self.held = [np.empty((3, 0), np.int64)]
        self.n_new = 0

    def least_scores(self, seed_indices: slice) -> np.ndarray:
        """Return the minimum score a document needs to be a candidate for each of the given seeds."""
        return self.floors[seed_indices] >> TIE_BREAK_BITS

    def offer(
        self, seed_indices: np.ndarray, keys: np.ndarray, scores: np.ndarray
    ) -> None:
        ranking_keys = _compute_ranking_keys(self.seeds[seed_indices], keys, scores)
        accepted = np.flatnonzero(ranking_keys >= self.floors[seed_indices])
        self.held.append(
            np.stack([seed_indices[accepted], keys[accepted], ranking_keys[accepted]])
        )
        self.n_new += len(accepted)
        if self.n_new > len(self.seeds) * self.n_best:
            self._trim()

    def hits(self) -> pa.Table:
        seed_indices, keys, ranking_keys = self._trim()
        return ranked(
            self.seeds[seed_indices], keys, ranking_keys >> TIE_BREAK_BITS, self.n_best
        )

    def _trim(self) -> np.ndarray:
        seed_indices, _, ranking_keys = candidates = np.concatenate(self.held, axis=1)
        order = np.argsort(ranking_keys)
        order = order[stable_argsort(seed_indices[order])]
        counts = np.bincount(seed_indices, minlength=len(self.seeds))
        is_full = counts >= self.n_best
        self.floors[is_full] = ranking_keys[
            order[np.cumsum(counts)[is_full] - self.n_best]
        ]
        self.held, self.n_new = [
            candidates.compress(ranking_keys >= self.floors[seed_indices], axis=1)
        ], 0
        return self.held[0]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ hashes >> 31) * np.uint64(multiplier)
    return (hashes >> 32).astype(np.int64)


def _compute_ranking_keys(
    seeds: np.ndarray, keys: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    return scores.astype(np.int64) << TIE_BREAK_BITS | scrambled(
        scrambled(seeds) ^ keys
    ) >> (32 - TIE_BREAK_BITS)
