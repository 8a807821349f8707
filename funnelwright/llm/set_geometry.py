"""Task-local operations for the metric similarity join on sets, using Jaccard distance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from funnelwright.llm.batches import (
    sizes_to_bounds,
    flatten_binary,
    pack_binary,
    sum_segments,
)

PIVOTS = 16

# Accept a split only if its regions together contain at most this fraction of the remaining pairs.
MAX_SPLIT_COST_RATIO = 0.75

# Tolerance added to distance windows so that floating-point rounding never excludes a set.
_EPSILON = 1e-9


class SetCollection:
    """A collection of non-empty integer sets, accessed by index."""

    def __init__(self, lists: pa.ChunkedArray):
        lists = lists.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        self._sizes = lists.value_lengths().to_numpy()
        self._items, self._bounds = encoded.indices.to_numpy(), sizes_to_bounds(
            self._sizes
        )
        self._packed = pack_binary(self._items, self._bounds)
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._shareable = sum_segments(
            (np.bincount(self._items) > 1).take(self._items), self._bounds
        )

    def ceilings(self, members: np.ndarray) -> np.ndarray:
        """Return pairwise similarity upper bounds, given that items unique to a set cannot match."""
        max_overlap = np.minimum.outer(
            self._shareable[members], self._shareable[members]
        )
        return max_overlap / (
            np.add.outer(self._sizes[members], self._sizes[members]) - max_overlap
        )

    def similarities(self, set_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity between the set at `set_idx` and each candidate."""
        set_items = self._items[self._bounds[set_idx] : self._bounds[set_idx + 1]]
        candidate_items, bounds = flatten_binary(
            self._packed.take(candidates), self._items.dtype
        )
        self._marks[set_items] = True
        overlap = sum_segments(self._marks.take(candidate_items), bounds)
        self._marks[set_items] = False
        return overlap / (len(set_items) + self._sizes[candidates] - overlap)


def assign_voronoi_regions(
    pivot_similarities: np.ndarray,
    inter_pivot_similarities: np.ndarray,
    threshold: float,
) -> dict[int | None, np.ndarray]:
    """Return a membership mask for each region, given similarity matrices with one row per pivot.

    Any two sets within the radius 1 - `threshold` of each other share at least one region. Each set
    is assigned to its nearest pivot. By the triangle inequality, it can match a set assigned to
    another pivot only if that pivot is at most two radii farther away, so within this window it is
    replicated to the regions of earlier pivots. Sets far from all pivots would fall in every
    window, so they form the outer region `None` instead, with a window of one radius.
    """
    radius = 1 - threshold + _EPSILON
    centres: list[int] = []
    for pivot, similarities in enumerate(inter_pivot_similarities):
        # Skip pivots within two radii of a selected one, as their windows would cover both regions.
        if np.all(1 - similarities[centres] > 2 * radius):
            centres.append(pivot)
    distances = 1 - pivot_similarities[centres]
    nearest_idx = distances.argmin(axis=0)
    min_distance = distances.min(axis=0)
    outer_cutoff = min(3 * radius, (1 + radius) / 2)
    regions = {
        pivot: (min_distance <= outer_cutoff)
        & (i <= nearest_idx)
        & (distances[i] <= min_distance + 2 * radius)
        for i, pivot in enumerate(centres)
    }
    return regions | {None: min_distance >= outer_cutoff - radius}


def merge_linked_components(
    sets: SetCollection, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the component `labels` of any two sets whose similarity meets the threshold.

    Components are merged as links are found, so a large group of duplicates needs only one pass.
    """
    labels = labels.copy()
    for set_idx, neighbours, _ in iter_links_by_region(sets, labels, threshold):
        linked_labels = np.append(labels[neighbours], labels[set_idx])
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels


def iter_links_by_region(
    sets: SetCollection, labels: np.ndarray, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set index, neighbour indices, similarities), recursively partitioning into regions.

    Every link between two components is yielded at least once, unless the caller merges them first.
    """

    def filter_links(
        set_idx: int, candidates: np.ndarray, similarities: np.ndarray
    ) -> tuple:
        return (
            set_idx,
            candidates[similarities >= threshold],
            similarities[similarities >= threshold],
        )

    pending = [np.arange(len(labels))]
    while pending:
        members = pending.pop()
        pivot_similarities = np.empty((0, len(members)))
        if len(members) > PIVOTS:
            pivot_indices = np.arange(0, len(members), max(4, len(members) // PIVOTS))
            pivot_similarities = np.array(
                [sets.similarities(pivot, members) for pivot in members[pivot_indices]]
            )
            for pivot, similarities in zip(members[pivot_indices], pivot_similarities):
                yield filter_links(pivot, members, similarities)
            regions = assign_voronoi_regions(
                pivot_similarities, pivot_similarities[:, pivot_indices], threshold
            ).values()
            if (
                sum(mask.sum() ** 2 for mask in regions)
                <= MAX_SPLIT_COST_RATIO * len(members) ** 2
            ):
                pending += [members[mask] for mask in regions]
                continue
        candidate_mask = np.tril(sets.ceilings(members) >= threshold, -1)
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            set_idx = members[i]
            candidate_positions = np.flatnonzero(
                candidate_mask[i] & (labels[members] != labels[set_idx])
            )
            # The difference in two sets' distances to any pivot is a lower bound on their distance.
            lower_bounds = np.abs(
                pivot_similarities[:, candidate_positions] - pivot_similarities[:, [i]]
            ).max(axis=0, initial=0)
            if len(
                candidates := members[
                    candidate_positions[lower_bounds <= 1 - threshold + _EPSILON]
                ]
            ):
                yield filter_links(
                    set_idx, candidates, sets.similarities(set_idx, candidates)
                )
