"""Brute-force reference implementation of connected components."""

from collections.abc import Iterable


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return roots
