"""Permutation index that represents each vector by the order of its nearest pivots.

Similar vectors rank the pivots similarly (Chávez, Figueroa and Navarro, "Effective Proximity
Retrieval by Ordering Permutations", 2008). The pivots are random directions, not sampled rows. As a
result, the probability of finding a pair depends only on its angle and can be estimated in advance,
duplicates cannot skew pivot selection, and every task generates the same pivots from a seed.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# A vector is represented by its PREFIX nearest pivots and indexed under the first LEADING of them.
PREFIX, LEADING = 24, 12

# Minimum numbers of prefix pivots and leading pivots that a candidate pair must share.
MIN_SHARED, MIN_SHARED_LEADING = 4, 2

# Maximum number of cells in the pivot matrix (64 MB). Each `describe` batch has the same budget.
MAX_PIVOT_CELLS = 1 << 24

_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class PivotIndex:
    """Permutation index over `n_pivots` random unit vectors of the given `dimension`."""

    dimension: int
    n_pivots: int

    @classmethod
    def calibrated(
        cls, dimension: int, n_rows: int, threshold: float, recall: float
    ) -> "PivotIndex":
        """Build an index for `n_rows` vectors that achieves `recall` on pairs exactly at `threshold`.

        The pivot count grows with the square root of the row count, balancing indexing cost against
        comparison cost. It is halved until sampled pairs meet the target recall; with only LEADING
        pivots, every pair is found.
        """
        left, right = _sample_pairs_at_cosine(threshold, dimension)
        n_pivots = max(
            LEADING, min(16 * math.isqrt(n_rows), MAX_PIVOT_CELLS // dimension)
        )
        while True:
            index = cls(dimension, n_pivots)
            if n_pivots == LEADING or index._share_found(left, right) >= recall:
                return index
            n_pivots = max(LEADING, n_pivots // 2)

    def describe(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's permutation prefix: the ids of its nearest pivots, nearest first."""
        pivots = _generate_pivots(self.dimension, self.n_pivots)
        prefix_length = min(PREFIX, self.n_pivots)
        batch_size = 1 + MAX_PIVOT_CELLS // 8 // self.n_pivots
        prefixes = np.empty((len(vectors), prefix_length), np.int32)
        for start in range(0, len(vectors), batch_size):
            distances = (
                -vectors[start : start + batch_size].astype(np.float32) @ pivots.T
            )
            nearest = np.argpartition(distances, prefix_length - 1)[:, :prefix_length]
            order = np.argsort(np.take_along_axis(distances, nearest, 1))
            prefixes[start : start + batch_size] = np.take_along_axis(nearest, order, 1)
        return prefixes

    def _share_found(self, left: np.ndarray, right: np.ndarray) -> float:
        matches = self.describe(left)[:, :, None] == self.describe(right)[:, None, :]
        n_shared_leading = matches[:, :LEADING, :LEADING].sum(axis=(1, 2))
        return np.mean(
            (n_shared_leading >= MIN_SHARED_LEADING)
            & (matches.sum(axis=(1, 2)) >= MIN_SHARED)
        )


def compute_candidate_mask(
    left: np.ndarray, right: np.ndarray, posting_key: list[int]
) -> np.ndarray:
    """Return a mask of the prefix pairs that are candidates to verify in this posting list.

    A pair belongs to the list keyed by its lowest shared leading pivots, so it is verified only once.
    """
    leading = left[:, :LEADING]
    leading_up_to_key = np.where(leading <= max(posting_key), leading, -1)
    return (
        (
            _count_shared_pivots(leading_up_to_key, right[:, :LEADING])
            == len(posting_key)
        )
        & (_count_shared_pivots(leading, right[:, :LEADING]) >= MIN_SHARED_LEADING)
        & (_count_shared_pivots(left, right) >= MIN_SHARED)
    )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots that each left row shares with each right row."""
    right_pivots = np.flatnonzero(np.bincount(right.ravel()))
    pivot_to_row = np.zeros(max(left.max(), right.max()) + 2, np.intp)
    pivot_to_row[right_pivots] = np.arange(len(right_pivots)) + 1
    incidence = np.zeros((len(right_pivots) + 1, len(right)), np.uint8)
    incidence[pivot_to_row[right], np.arange(len(right))[:, None]] = 1
    return incidence[pivot_to_row[left]].sum(axis=1, dtype=np.uint8)


@lru_cache(maxsize=1)
def _generate_pivots(dimension: int, count: int) -> np.ndarray:
    return l2_normalise(
        np.random.default_rng(0).standard_normal((count, dimension), np.float32)
    )


def _sample_pairs_at_cosine(
    cosine: float, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(1).standard_normal(
        (2, _TRIAL_PAIRS, dimension)
    )
    if dimension == 1:
        return base, base
    base = l2_normalise(base)
    orthogonal = l2_normalise(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
