"""Locality-sensitive hashing on the E8 lattice (Jegou, Amsaleg, Schmid and Gros, 2008).

E8 is the set of 8-dimensional points whose coordinates are all integers or all half-integers and
have an even sum. Its Voronoi cells are much closer to spherical than cubes are, so nearby vectors
are less likely to fall into different cells.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from demandcast.llm.arrays import splitmix64


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe E8 LSH with ``tables`` hash tables of ``blocks`` random projections each.

    A cell consists of one lattice point per projection. Each vector also probes the ``probes``
    neighbouring cells with the closest boundaries. ``jitter`` is the RMS difference per projected
    coordinate between two vectors at the cosine threshold. The defaults give over 99% recall for
    such pairs. Each extra block makes random collisions a few hundred times less likely.
    """

    tables: int = 10
    blocks: int = 3
    probes: int = 3
    jitter: float = 0.11
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return cell hashes per vector and table: the containing cell, then the probed cells."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.blocks, 8)
        scale = self.jitter / np.sqrt(max(2 - 2 * threshold, 1e-9))
        projection = rng.normal(0, scale, (unit_vectors.shape[1], np.prod(shape)))
        coeffs = rng.integers(1 << 63, size=shape) | 1

        points = (unit_vectors @ projection).reshape(-1, *shape)
        nearest = nearest_e8_points(points)
        cell_hash = ((2 * nearest).astype(np.int64) * coeffs).sum(axis=(2, 3))[
            ..., None
        ]
        residual = points - nearest
        offsets = nearest_neighbour_offsets(residual)
        scores = np.concatenate(
            [(offset * residual).sum(axis=-1) for offset in offsets], axis=-1
        )
        deltas = [
            ((2 * offset).astype(np.int64) * coeffs).sum(axis=-1) for offset in offsets
        ]
        top = np.argsort(-scores, axis=-1)[..., : self.probes]
        probe_hashes = cell_hash + np.take_along_axis(
            np.concatenate(deltas, axis=-1), top, axis=-1
        )
        return splitmix64(np.concatenate([cell_hash, probe_hashes], axis=-1)).view(
            np.int64
        )


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each point along the last axis (Conway and Sloane, 1982)."""
    ints = _round_to_even_sum(points)
    half_ints = _round_to_even_sum(points - 0.5) + 0.5
    int_err, half_err = (
        np.square(points - x).sum(-1, keepdims=True) for x in (ints, half_ints)
    )
    return np.where(int_err <= half_err, ints, half_ints)


def nearest_neighbour_offsets(residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer and half-integer offsets best aligned with ``residual``.

    Both are chosen from the 240 minimal vectors of E8.
    """
    signs = np.where(residual < 0, -1.0, 1.0)
    rank = np.abs(residual).argsort(axis=-1).argsort(axis=-1)
    odd_parity = signs.prod(axis=-1, keepdims=True) < 0
    return signs * (rank >= 6), np.where(odd_parity & (rank == 0), -signs, signs) / 2


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    odd_parity = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + np.copysign(is_max_error & odd_parity, error)
