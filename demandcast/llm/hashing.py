"""Vectorized XXH64 over many short slices of one buffer, avoiding a Python call per slice.

Slices of equal length need the same operations, so they are hashed together as integer arrays.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import xxhash

from demandcast.llm.arrays import find_run_offsets

# Scalar hashing is faster for slices this long, or when this few slices share a length.
LONG_BYTES, FEW_STRETCHES = 128, 128
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
# (initial value, final rotation) for each of the four lanes of a 32-byte stripe.
_LANE_PARAMS = ((_PRIME_1 + _PRIME_2, 1), (_PRIME_2, 7), (0, 12), (-_PRIME_1, 18))


def hash_stretches(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each byte range ``[start, start + length)`` of ``data``."""
    hashes = np.empty(len(starts), "<u8")
    capped_lengths = np.minimum(lengths, LONG_BYTES).astype(np.uint8)
    by_length = np.argsort(capped_lengths, kind="stable")
    for run_start, run_end in pairwise(
        find_run_offsets(capped_lengths.take(by_length))
    ):
        indices = by_length[run_start:run_end]
        length = int(capped_lengths[indices[0]])
        slice_starts = starts.take(indices)
        if length < LONG_BYTES and len(indices) > FEW_STRETCHES:
            hashes[indices] = _hash_fixed_length(data, slice_starts, length, seed)
        else:
            spans = zip(
                slice_starts.tolist(), (slice_starts + lengths[indices]).tolist()
            )
            hashes[indices] = [
                xxhash.xxh64_intdigest(data[low:high], seed) for low, high in spans
            ]
    return hashes


def _hash_fixed_length(
    data: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def read_uint(offset: int, width: int) -> np.ndarray:
        values = np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, strides=1
        )
        return values[starts].astype(np.uint64, copy=False)

    def init_accumulator(value: int) -> np.ndarray:
        return np.full(len(starts), (seed + value) % 2**64, np.uint64)

    stripes_end = length - length % 32
    if stripes_end:
        lanes = [init_accumulator(initial_value) for initial_value, _ in _LANE_PARAMS]
        for offset in range(0, stripes_end, 8):
            lanes[offset // 8 % 4] = _xxh64_round(
                read_uint(offset, 8), lanes[offset // 8 % 4]
            )
        state = sum(
            _rotate_left(lane.copy(), bits)
            for lane, (_, bits) in zip(lanes, _LANE_PARAMS)
        )
        for lane in lanes:
            state = (state ^ _xxh64_round(lane)) * _PRIME_1 + _PRIME_4
    else:
        state = init_accumulator(_PRIME_5)
    state += length

    for offset in range(stripes_end, length - 7, 8):
        state = (
            _rotate_left(state ^ _xxh64_round(read_uint(offset, 8)), 27) * _PRIME_1
            + _PRIME_4
        )
    if length % 8 >= 4:
        word32 = read_uint(length - length % 8, 4)
        state = _rotate_left(state ^ word32 * _PRIME_1, 23) * _PRIME_2 + _PRIME_3
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ read_uint(offset, 1) * _PRIME_5, 11) * _PRIME_1
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _xxh64_round(values: np.ndarray, acc: np.ndarray | int = 0) -> np.ndarray:
    return _rotate_left(values * _PRIME_2 + acc, 31) * _PRIME_1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    """Rotate each 64-bit value left by ``bits``, in place."""
    wrapped = values >> (64 - bits)
    values <<= bits
    values |= wrapped
    return values
