"""A hierarchical index for Hamming range queries over 64-bit patterns in Gray order.

Neighbours in Gray order share most of their leading bits. Bits common to a group of entries are
stored in the parent node, and each entry keeps only its residual bits. A search accumulates the
Hamming distance along each path and prunes a subtree once it exceeds the radius. See Tang et al.,
"Efficient processing of Hamming-distance-based similarity-search queries over MapReduce" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 4
_MAX_FRONTIER = 1 << 14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's rank in the reflected Gray sequence.

    The sequence is cyclic, so ranks can safely be treated as signed integers.
    """
    ranks = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks.view(np.int64)


def gray_code(ranks: np.ndarray) -> np.ndarray:
    """Return the unsigned Gray code for each rank."""
    ranks = ranks.astype(np.uint64)
    return ranks ^ (ranks >> 1)


class GrayIndex:
    """An index over one or more patterns. ``masks`` selects their known bits (default: all)."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = ~np.zeros_like(patterns) if masks is None else masks
        self._levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        while not self._levels or len(patterns) > 1:
            count = len(patterns)
            patterns, masks = (
                np.pad(values, (0, -count % FANOUT), "edge").reshape(-1, FANOUT)
                for values in (patterns, masks)
            )
            shared_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            residual_masks = (
                masks if count <= FANOUT else masks & ~shared_masks[:, None]
            )
            self._levels.insert(0, (patterns, residual_masks, count))
            patterns, masks = patterns[:, 0], shared_masks

    def search(
        self, queries: np.ndarray, radius: int, start_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, entry indices) within Hamming distance ``radius``.

        Query ``i`` skips all entries before ``start_indices[i]``.
        """
        zeros = np.zeros(len(queries), np.int64)
        stack = [(0, np.arange(len(queries)), zeros, zeros.astype(np.uint8))]
        while stack:
            depth, query, node, distances = stack.pop()
            if depth == len(self._levels):
                yield query, node
            elif len(query) > _MAX_FRONTIER:
                halves = zip(
                    *(np.array_split(array, 2) for array in (query, node, distances))
                )
                stack += [(depth, *half) for half in halves]
            elif len(query):
                patterns, residual_masks, count = self._levels[depth]
                diff_bits = patterns.take(node, axis=0) ^ queries[query, None]
                diff_bits &= residual_masks.take(node, axis=0)
                path_distances = (
                    distances[:, None] + np.bitwise_count(diff_bits)
                ).ravel()
                hits = np.flatnonzero(path_distances <= radius)
                row = hits // FANOUT
                query, child = query[row], (node[row] - row) * FANOUT + hits
                subtree_size = FANOUT ** (len(self._levels) - depth - 1)
                valid = (child < count) & (
                    (child + 1) * subtree_size > start_indices[query]
                )
                stack.append(
                    (depth + 1, query[valid], child[valid], path_distances[hits[valid]])
                )
