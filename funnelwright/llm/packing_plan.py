"""Plan which piece lengths share a sequence, using only the length histogram.

All combinations of up to three lengths that fill the window are enumerated, and non-negative least
squares finds how often to repeat each to match the histogram (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021). Pieces left after rounding are packed best-fit
decreasing. Runtime and plan size depend on the window size, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# The solver stops when no combination gains more than this fraction of a piece, since smaller gains
# are lost to rounding.
_TOLERANCE = 0.25


class Pack(NamedTuple):
    """A layout for `repeats` sequences: (length, count) `contents`, then `free` padding tokens."""

    free: int
    repeats: int
    contents: tuple[tuple[int, int], ...]


class PlacementRun(NamedTuple):
    """Placement of `pieces` equal-length pieces with consecutive ranks starting at `first_rank`.

    `per_sequence` pieces are placed contiguously from `position`, and again at the same offset in
    each following sequence. A position is `sequence_id * window + offset`.
    """

    length: int
    first_rank: int
    pieces: int
    position: int
    per_sequence: int


def plan_packing(histogram: np.ndarray, max_padding: float) -> list[PlacementRun]:
    """Plan the placement of every piece, given the piece count for each length from 0 to the window.

    Some histograms cannot be packed well, such as many pieces of just over half a window. If the
    padding ratio exceeds `max_padding`, pieces from the emptiest sequences are instead concatenated
    across sequence boundaries until the limit is met, not counting the last sequence.
    """
    window = len(histogram) - 1
    packs, remaining = _build_rounded_packs(histogram)
    packs = sorted(packs + _pack_best_fit_decreasing(remaining))
    excess_padding = sum(pack.free * pack.repeats for pack in packs)
    excess_padding -= max_padding * (histogram @ np.arange(window + 1)) + window
    unpacked_counts = Counter()
    while excess_padding > 0:
        pack = packs.pop()
        excess_padding -= pack.free * pack.repeats
        unpacked_counts.update(
            {length: count * pack.repeats for length, count in pack.contents}
        )

    runs, next_rank, position = [], Counter(), 0
    for _, repeats, contents in [*packs, Pack(0, 1, tuple(unpacked_counts.items()))]:
        offset = 0
        for length, count in contents:
            runs.append(
                PlacementRun(
                    length, next_rank[length], count * repeats, position + offset, count
                )
            )
            next_rank[length] += count * repeats
            offset += length * count
        position += repeats * window
    return runs


def enumerate_packing_combinations(window: int) -> np.ndarray:
    """Return one column per way to fill the window with up to three lengths; 0 marks an unused slot."""
    shortest, middle = np.triu_indices(window // 3 + 1, m=window // 2 + 1)
    longest = window - middle - shortest
    return np.array([longest, middle, shortest])[:, longest >= middle]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat counts that best fit the histogram by non-negative least squares.

    Uses the Lawson-Hanson active-set method. The solution has no more combinations than there are
    lengths, which keeps the rounding error small.
    """
    active_set = _ActiveSet(histogram)
    repeats = np.zeros(combinations.shape[1])
    active_indices: list[int] = []
    residual = histogram.astype(np.float64)
    tolerance = max(_TOLERANCE, 1e-5 * histogram[:-1].mean())
    previous_error = np.inf
    while residual @ residual < previous_error:
        previous_error = residual @ residual
        gains = sum(residual.take(lengths) for lengths in combinations)
        best_index = int(gains.argmax())
        if gains[best_index] <= tolerance or not active_set.add(
            combinations[:, best_index]
        ):
            break
        active_indices.append(best_index)
        while (solution := active_set.solution[: len(active_indices)]).min() <= 0:
            # Step towards the solution until a repeat count reaches 0, then drop that combination.
            current = repeats[active_indices]
            nonpositive = np.flatnonzero(solution <= 0)
            step_sizes = current[nonpositive] / (
                current[nonpositive] - solution[nonpositive] + 1e-300
            )
            repeats[active_indices] += step_sizes.min() * (solution - current)
            blocking_index = nonpositive[step_sizes.argmin()]
            repeats[active_indices[blocking_index]] = 0
            active_set.remove(blocking_index)
            active_indices[blocking_index] = active_indices[-1]
            active_indices.pop()
        repeats[active_indices] = solution
        residual = active_set.residual()
    return repeats


class _ActiveSet:
    """Unconstrained least-squares solution, updated as combinations are added and removed.

    Maintains the inverse of their Gram matrix with a rank-one update per change.
    """

    def __init__(self, histogram: np.ndarray):
        size = len(histogram)
        self._histogram, self._count = histogram, 0
        self._lengths = np.zeros((size, 3), np.intp)
        self._inverse = np.zeros((size, size))
        self.solution = np.zeros(size)

    def residual(self) -> np.ndarray:
        """Return the histogram minus the pieces used by the current solution."""
        lengths = self._lengths[: self._count]
        repeats = self.solution[: self._count]
        used_counts = np.bincount(
            lengths.ravel(), np.repeat(repeats, 3), len(self._histogram)
        )
        used_counts[0] = 0
        return self._histogram - used_counts

    def add(self, lengths: np.ndarray) -> bool:
        """Append a combination, or return False if it is linearly dependent on the active ones."""
        new_index = self._count
        column = np.bincount(lengths[lengths > 0], minlength=len(self._histogram))
        dot_products = column[self._lengths[:new_index]].sum(axis=1)
        nonzero = np.flatnonzero(dot_products)
        direction = np.append(
            dot_products[nonzero] @ self._inverse[nonzero, :new_index], -1
        )
        schur_complement = column @ column - dot_products @ direction[:new_index]
        if schur_complement < 1e-9:
            return False
        self.solution[: new_index + 1] -= (
            direction * (column @ self.residual()) / schur_complement
        )
        self._lengths[new_index], self._count = lengths, new_index + 1
        self._add_outer_product(direction, 1 / schur_complement)
        return True

    def remove(self, index: int) -> None:
        """Remove the combination at `index` and move the last one into its slot."""
        row = self._inverse[index, : self._count].copy()
        self.solution[: self._count] -= row * self.solution[index] / row[index]
        self._add_outer_product(row, -1 / row[index])
        self._count -= 1
        for array in (self._lengths, self.solution, self._inverse, self._inverse.T):
            array[index] = array[self._count]
            array[self._count] = 0

    def _add_outer_product(self, vector: np.ndarray, factor: float) -> None:
        rows = np.flatnonzero(np.abs(vector) > 1e-13)
        self._inverse[rows, : len(vector)] += np.outer(factor * vector[rows], vector)


def _build_rounded_packs(histogram: np.ndarray) -> tuple[list[Pack], list[int]]:
    """Round the solution to full packs, capped by available pieces; also return the leftover counts."""
    combinations = enumerate_packing_combinations(len(histogram) - 1)
    repeats = solve_repeats(combinations, histogram)
    packs, remaining = [], histogram.tolist()
    for index in sorted(
        np.flatnonzero(repeats >= 0.5), key=lambda index: -repeats[index]
    ):
        counts = Counter(filter(None, combinations[:, index].tolist()))
        n_sequences = min(
            round(repeats[index]),
            *(remaining[length] // n for length, n in counts.items()),
        )
        if n_sequences:
            packs.append(Pack(0, n_sequences, tuple(counts.items())))
            for length, count in counts.items():
                remaining[length] -= count * n_sequences
    return packs, remaining


def _pack_best_fit_decreasing(histogram: list[int]) -> list[Pack]:
    """Assign pieces in bulk, longest first, to the fullest sequences that can fit them."""
    window = len(histogram) - 1
    packs = [Pack(window, sum(histogram), ())]
    for length in range(window, 0, -1):
        remaining = histogram[length]
        while remaining:
            free, repeats, contents = packs.pop(bisect_left(packs, (length,)))
            count = min(free // length, remaining)
            n_sequences = min(repeats, remaining // count)
            insort(
                packs,
                Pack(free - count * length, n_sequences, (*contents, (length, count))),
            )
            if n_sequences < repeats:
                insort(packs, Pack(free, repeats - n_sequences, contents))
            remaining -= count * n_sequences
    return [pack for pack in packs if pack.contents]
