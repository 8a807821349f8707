"""Reference implementation of connected components using union-find."""

from collections.abc import Iterable


def reference_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """For each node from 0 to `num_nodes` - 1, return the lowest node id in its component."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
