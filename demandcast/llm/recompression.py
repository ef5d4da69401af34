"""Recompression (Jeż, 2015): alternating rounds of run compression and pair compression.

A symbol is identified by a hash of its content, and each round partitions symbols into left and
right sets by that hash. All tasks therefore produce the same hashes without a shared dictionary,
and identical passages compress to the same symbols except near their boundaries.

To track this exactly, each symbol records its context: the range of words inspected to create it.
Every occurrence of those words produces the same symbol at the same relative position.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from demandcast.llm.arrays import concat_ranges, splitmix64, is_run_start

# Sentinel placed before and after each document and never merged. All other hashes are odd.
SEPARATOR = 0
MAX_WINDOW = (1 << 15) - 1
# Word n-grams of this length rarely repeat by chance.
RARE_WORDS = 5


class Symbols(NamedTuple):
    """Symbol hashes (``name``), word ranges ``[start, end)`` and context ranges ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(field[indices] for field in self))


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash an ordered pair of symbols."""
    return splitmix64(splitmix64(left) + right) | 1


def recompress(word_hashes: np.ndarray) -> Symbols:
    """Compress each document to a single symbol and return every symbol created.

    ``word_hashes`` holds the hashed words of a batch of documents, including separators. The
    result is ordered by round, then by position.
    """
    positions = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(
        word_hashes, positions[:-1], positions[1:], positions[:-1], positions[1:]
    )
    return Symbols(*map(np.concatenate, zip(*_iter_rounds(symbols))))


def find_anchors(
    word_hashes: np.ndarray, symbols: Symbols, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and anchor occurrence id for the window at each position.

    The anchor is a symbol whose context lies entirely within the window, falling back to the
    first word. Symbols that are long enough to be rare and whose context fits in many windows are
    preferred. The choice depends only on the window's words, so equal windows have equal anchors.
    """
    candidates = symbols.take(np.flatnonzero(symbols.high - symbols.low <= window))
    capped_length = np.minimum(candidates.end - candidates.start, RARE_WORDS).astype(
        np.int64
    )
    slack = (window - candidates.high + candidates.low).astype(np.int64)
    priority = (
        (capped_length << 56)
        | (slack << 40)
        | ((candidates.name >> 56).astype(np.int64) << 32)
    )
    first_window = np.maximum(candidates.high - window, 0)
    num_windows = np.maximum(candidates.low - first_window + 1, 0)
    best_keys = np.arange(len(word_hashes))
    packed_keys = priority + np.arange(
        len(word_hashes), len(word_hashes) + len(capped_length)
    )
    np.maximum.at(
        best_keys,
        concat_ranges(first_window, num_windows),
        np.repeat(packed_keys, num_windows),
    )
    occurrence_ids = best_keys & 0xFFFFFFFF
    return (
        np.concatenate([word_hashes, candidates.name])[occurrence_ids],
        occurrence_ids,
    )


def hash_window_halves(
    hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of two overlapping spans that together cover the window at each position."""
    span = 1
    while 2 * span < window:
        hashes = hash_pair(hashes[:-span], hashes[span:])
        span *= 2
    return hashes, hashes[window - span :]


def _iter_rounds(symbols: Symbols) -> Iterator[Symbols]:
    word_hashes = symbols.name
    for round_number in count(1):
        symbols, runs = _compress_runs(symbols, word_hashes)
        yield symbols.take(runs)
        is_content = symbols.name != SEPARATOR
        if not (is_content[1:] & is_content[:-1]).any():
            return
        symbols, pairs = _compress_pairs(
            symbols, splitmix64(np.array([round_number])) | 1
        )
        yield symbols.take(pairs)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # Runs are rare, and a mostly true boolean mask copies much faster than integer indexing.
    is_boundary = np.append(is_run_start(symbols.name), True)
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    bounds = np.flatnonzero(is_boundary)
    run_starts, run_ends = bounds[:-1], bounds[1:]
    start = symbols.start[is_start]
    end = symbols.end[is_end]
    low = symbols.low[is_start]
    high = symbols.high[is_end]
    # One adjacent word usually confirms a run boundary. Otherwise the adjacent symbol is needed.
    first_word = word_hashes.take(start)
    last_word = word_hashes.take(end - 1)
    ambiguous_left = np.flatnonzero(last_word[:-1] == last_word[1:]) + 1
    ambiguous_right = np.flatnonzero(first_word[1:] == first_word[:-1])
    low[ambiguous_left] = symbols.low[run_starts[ambiguous_left] - 1]
    high[ambiguous_right] = symbols.high[run_ends[ambiguous_right]]
    context = np.minimum(low, start - 1), np.maximum(high, end + 1)
    merged = Symbols(symbols.name[is_start], start, end, *context)
    runs = np.flatnonzero(~is_end[is_start] & (merged.name != SEPARATOR))
    # Symbol hashes are odd, so an even right operand distinguishes runs from pairs.
    doubled_lengths = 2 * (run_ends[runs] - run_starts[runs]).astype(np.uint64)
    merged.name[runs] = hash_pair(merged.name[runs], doubled_lengths)
    return merged, runs


def _compress_pairs(
    symbols: Symbols, multiplier: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    is_right = (symbols.name * multiplier).view(np.int64) < 0
    is_pair_end = np.zeros(len(is_right) + 1, bool)
    is_pair_end[1:-1] = is_right[1:] & ~is_right[:-1] & (symbols.name[:-1] != SEPARATOR)
    bounds = np.flatnonzero(~is_pair_end)
    first, last = bounds[:-1], bounds[1:] - 1
    # Pairing inspects the next symbol for a left symbol, and the previous one for a right symbol.
    context_index = first - is_right.take(first)
    context = symbols.low.take(context_index, mode="clip"), symbols.high.take(
        context_index + 1, mode="clip"
    )
    merged = Symbols(
        symbols.name.take(first),
        symbols.start.take(first),
        symbols.end.take(last),
        *context,
    )
    pairs = np.flatnonzero(last > first)
    merged.name[pairs] = hash_pair(merged.name[pairs], symbols.name[last[pairs]])
    return merged, pairs
