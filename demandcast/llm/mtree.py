"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

The inner product is not a metric, so each vector is augmented with one coordinate that places it
on a sphere, and each query with a zero. Then ``distance^2 = |query|^2 + sphere^2 - 2 * product``,
so the nearest neighbours are the vectors with the largest inner products.

Each page entry stores a vector, its distance to the page's routing vector and, in internal pages,
the covering radius of its subtree. The search applies the triangle inequality to these values to
prune entries and whole subtrees without computing their inner products.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

LEAF_ENTRIES = 256
FANOUT = 16
# Queries for a page are batched by lower bound, in bands of this fraction of the sphere's radius.
_BAND = 1 / 8
# Relative tolerance added to bounds, so that rounding errors never prune a valid result.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. ``targets`` holds vector ids in a leaf, and child page indices otherwise."""

    leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


class MTree(NamedTuple):
    """The tree's pages (root last) and the radius of the sphere of augmented vectors."""

    pages: list[Page]
    sphere: float


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_entries: int = LEAF_ENTRIES
) -> MTree:
    """Bulk-load a tree by recursively assigning each vector to its nearest sampled pivot."""
    squared_norms = _squares(vectors)
    augmented = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages, rng = [], np.random.default_rng(0)

    def get_distances(rows: np.ndarray, pivot: int | None) -> np.ndarray:
        if pivot is None:
            return np.zeros(len(rows))
        return np.linalg.norm(augmented[rows] - augmented[pivot], axis=1)

    def build_subtree(rows: np.ndarray, pivot: int | None) -> int:
        if len(rows) <= leaf_entries:
            radii = np.zeros(len(rows))
            pages.append(
                Page(True, ids[rows], vectors[rows], get_distances(rows, pivot), radii)
            )
        else:
            clusters = _split_into_clusters(
                augmented, rows, min(FANOUT, 1 + 2 * len(rows) // leaf_entries), rng
            )
            pivots = np.array(
                [_find_medoid(augmented, cluster) for cluster in clusters]
            )
            radii = np.array(
                [get_distances(*subtree).max() for subtree in zip(clusters, pivots)]
            )
            children = np.array(
                [build_subtree(*subtree) for subtree in zip(clusters, pivots)]
            )
            pages.append(
                Page(
                    False,
                    children,
                    vectors[pivots],
                    get_distances(pivots, pivot),
                    radii,
                )
            )
        return len(pages) - 1

    build_subtree(np.arange(len(ids)), None)
    return MTree(pages, float(np.sqrt(squared_norms.max())))


class TopKSearch:
    """Best-first search of one tree for the top ``k`` matches of each query in a batch.

    Each query visits pages in order of its lower bounds, and stops once they exceed the distance
    to its current ``k``-th best match. ``products`` counts the inner products computed.
    """

    def __init__(
        self,
        tree: MTree,
        queries: np.ndarray,
        k: int,
        query_ids: np.ndarray | None = None,
    ):
        self._tree = tree
        self._queries = queries
        self._own_ids = query_ids
        self._squares = _squares(queries) + tree.sphere**2
        self._slack = _TOLERANCE * np.sqrt(self._squares)
        self._type = np.result_type(queries, tree.pages[-1].vectors)
        # Doubles multiply much faster than integers, and represent integers exactly up to 2**53.
        self._arithmetic = float if self._squares.max() < 2.0**53 else self._type
        self._best = _TopKBuffer(len(queries), k, self._type)
        self._queue: list[tuple[int, int]] = []
        self._waiting = defaultdict(list)
        self.products = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector ids and inner products of the top-k matches."""
        zeros = np.zeros(len(self._queries))
        self._enqueue(len(self._tree.pages) - 1, np.arange(len(zeros)), zeros, zeros)
        while self._queue:
            key = heapq.heappop(self._queue)
            query_idx, pivot_dist, lower_bound = map(
                np.concatenate, zip(*self._waiting.pop(key))
            )
            in_range = lower_bound <= self._reach(query_idx)
            self._visit(
                self._tree.pages[key[1]], query_idx[in_range], pivot_dist[in_range]
            )
        return self._best.result()

    def _distances(self, query_idx: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_idx] - 2.0 * products, 0))

    def _reach(self, query_idx: np.ndarray) -> np.ndarray:
        return (
            self._distances(query_idx, self._best.least[query_idx])
            + self._slack[query_idx]
        )

    def _enqueue(
        self,
        page: int,
        query_idx: np.ndarray,
        pivot_dist: np.ndarray,
        lower_bound: np.ndarray,
    ) -> None:
        bands = np.maximum(lower_bound, 0) // (_BAND * self._tree.sphere or 1)
        for band in np.unique(bands):
            if (band, page) not in self._waiting:
                heapq.heappush(self._queue, (band, page))
            mask = bands == band
            self._waiting[band, page].append(
                (query_idx[mask], pivot_dist[mask], lower_bound[mask])
            )

    def _visit(self, page: Page, query_idx: np.ndarray, pivot_dist: np.ndarray) -> None:
        lower_bounds = np.abs(pivot_dist[:, None] - page.parent_distances) - page.radii
        candidates = lower_bounds <= self._reach(query_idx)[:, None]
        query_idx = query_idx[candidates.any(axis=1)]
        entries = np.flatnonzero(candidates.any(axis=0))
        products = np.matmul(
            self._queries[query_idx], page.vectors[entries].T, dtype=self._arithmetic
        )
        self.products += products.size
        targets = page.targets[entries]
        if page.leaf:
            row, entry = np.nonzero(products >= self._best.least[query_idx, None])
            if self._own_ids is not None:
                not_self_match = self._own_ids[query_idx[row]] != targets[entry]
                row = row[not_self_match]
                entry = entry[not_self_match]
            self._best.offer(
                query_idx[row], targets[entry], products[row, entry].astype(self._type)
            )
            return
        search_radius = self._reach(query_idx)
        for child, radius, product in zip(targets, page.radii[entries], products.T):
            dist = self._distances(query_idx, product)
            in_range = dist - radius <= search_radius
            self._enqueue(
                child, query_idx[in_range], dist[in_range], dist[in_range] - radius
            )


class _TopKBuffer:
    """Periodically compacted buffer of each query's top ``k`` products; ties favour smaller ids."""

    def __init__(self, num_queries: int, k: int, product_dtype: np.dtype):
        self.least = np.full(num_queries, -np.inf)
        self._k, self._offered = k, 0
        self._held = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, product_dtype))
        ]

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, products: np.ndarray
    ) -> None:
        self._held.append((query_idx, ids, products))
        self._offered += len(query_idx)
        if self._offered >= self._k * len(self.least):
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, ids, products = map(np.concatenate, zip(*self._held))
        order = np.lexsort([ids, -products, query_idx])
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth = order[rank == self._k - 1]
        top_k = order[rank < self._k]
        self.least[query_idx[kth]] = products[kth]
        self._held, self._offered = [(query_idx[top_k], ids[top_k], products[top_k])], 0
        return self._held[0]


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _find_medoid(vectors: np.ndarray, rows: np.ndarray) -> int:
    points = vectors[rows]
    return rows[np.argmax(points @ points.mean(axis=0))]


def _split_into_clusters(
    vectors: np.ndarray, rows: np.ndarray, num_pivots: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Cluster ``rows`` by nearest sampled pivot, or split evenly if duplicates cause heavy skew."""
    num_pivots = min(num_pivots, len(rows))
    labels = np.argmax(
        vectors[rows] @ vectors[rng.choice(rows, num_pivots, replace=False)].T, axis=1
    )
    sizes = np.bincount(labels)
    sorted_rows = rows[np.argsort(labels, kind="stable")]
    if sizes.max() > 0.9 * len(rows):
        return np.array_split(sorted_rows, num_pivots)
    return np.split(sorted_rows, np.cumsum(sizes[sizes > 0])[:-1])
