"""Reference implementation of connected components using union-find."""

from collections.abc import Iterable


def find_min_reachable_nodes(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    parent = {}

    def find_root(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
