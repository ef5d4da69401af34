"""The cube method of balanced sampling (Deville and Tillé, 2004), with two constraints.

Inclusion probabilities follow a random walk that preserves their sum and their size-weighted sum
until nearly all are 0 or 1. Each step has zero mean, so every unit's inclusion probability is
preserved in expectation.
"""

from __future__ import annotations

import numpy as np

from demandcast.llm.arrays import splitmix64

LANDING_UNITS = 10
_ROUNDING_TOLERANCE = 1e-9
# A count error of one costs as much as a size error of this fraction of the mean unit size.
_COUNT_WEIGHT = 0.1


def find_fractional_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Move all but at most ``LANDING_UNITS`` probabilities to 0 or 1, preserving both totals.

    With two constraints, any three units have a null-space direction. All triples step along their
    directions at once, each until a member reaches 0 or 1. Random draws depend only on ``seeds``.
    """
    probs, seeds = probs.copy(), splitmix64(seeds)
    active = find_fractional_indices(probs)
    while len(active) > LANDING_UNITS:
        num_triples = min(len(active) // 3, len(active) - LANDING_UNITS)
        triples = active[: 3 * num_triples].reshape(num_triples, 3)
        direction = np.cross(sizes[triples].astype(float), np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        seed_indices = triples[:, 0]
        seeds[seed_indices] = splitmix64(seeds[seed_indices] + 1)
        is_forward = seeds[seed_indices] / 2.0**64 < backward / (forward + backward)
        updated = (
            current + np.where(is_forward, forward, -backward)[:, None] * direction
        )
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )
        active = active[find_fractional_indices(probs[active])]
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, searching exhaustively for the best balance."""
    probs, active = probs.copy(), find_fractional_indices(probs)
    if len(active):
        roundings = (np.arange(1 << len(active))[:, None] >> np.arange(len(active))) & 1
        delta = roundings - probs[active]
        size_error = (delta * sizes[active]).sum(axis=1) / max(1, sizes[active].mean())
        cost = size_error**2 + (_COUNT_WEIGHT * delta.sum(axis=1)) ** 2
        probs[active] = roundings[np.argmin(cost)]
    return probs
