"""A cache of token ids for recently seen words, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from demandcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    to_binary,
)
from demandcast.llm.words import TokenizedTexts

# Words that exceed either limit are not cached and are encoded once per batch.
KEY_BYTES, ENTRY_IDS = 24, 11
_KEY_MASKS = (255 * np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8)).view(np.uint64)


class WordCache:
    """A fixed-size, direct-mapped cache in which a word's hash determines its slot.

    A collision evicts the older entry, so the cache adapts to vocabulary drift and lookup cost is
    independent of the load factor. Lookups compare the full word, not its hash.
    """

    def __init__(self, size: int, dtype: np.dtype):
        key_field = ("key", np.uint64, KEY_BYTES // 8)
        self._entries = np.zeros(
            size, [("ids", dtype, ENTRY_IDS), ("count", dtype), key_field]
        )
        self._dtype = dtype

    def ids_of(
        self, words: TokenizedTexts, encode: Callable[[pa.Array], pa.ListArray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the per-word offsets into them.

        ``encode`` receives the deduplicated cache misses and returns a list of ids for each.
        """
        lengths = words.lengths()
        keys = _build_cache_keys(words, lengths)
        slots = self._slots(keys)
        entries = self._entries.take(slots)
        is_miss = lengths > KEY_BYTES
        for cached_key, lookup_key in zip(entries["key"].T, keys.T):
            is_miss |= cached_key != lookup_key
        misses = np.flatnonzero(is_miss)

        miss_bytes = words.data[concat_ranges(words.starts[misses], lengths[misses])]
        new_words = to_binary(
            miss_bytes, lengths_to_offsets(lengths[misses])
        ).dictionary_encode()
        encoded = encode(new_words.dictionary)
        dict_indices = new_words.indices.to_numpy()
        new_ids = encoded.values.to_numpy()
        new_offsets = encoded.offsets.to_numpy().astype(np.int64)
        new_counts = np.diff(new_offsets)

        word_indices = np.empty(len(encoded), np.int64)
        word_indices[dict_indices] = misses
        cacheable = np.flatnonzero(
            (lengths[word_indices] <= KEY_BYTES) & (new_counts <= ENTRY_IDS)
        )
        new_entries = np.zeros(len(cacheable), entries.dtype)
        new_entries["key"], new_entries["count"] = (
            keys[word_indices[cacheable]],
            new_counts[cacheable],
        )
        id_mask = np.arange(ENTRY_IDS) < new_counts[cacheable, None]
        new_entries["ids"][id_mask] = new_ids[
            concat_ranges(new_offsets[cacheable], new_counts[cacheable])
        ]
        self._entries[slots[word_indices[cacheable]]] = new_entries

        # The ids are the first field of each entry, so the entries can be viewed as a flat id array.
        cached_ids = entries.view(self._dtype)
        counts = entries["count"].astype(np.int64)
        starts = np.arange(0, len(cached_ids), entries.itemsize // cached_ids.itemsize)
        starts[misses], counts[misses] = 0, new_counts[dict_indices]
        ids = cached_ids.take(concat_ranges(starts, counts), mode="clip")
        offsets = lengths_to_offsets(counts)
        ids[concat_ranges(offsets[misses], counts[misses])] = (
            encoded.take(dict_indices).flatten().to_numpy()
        )
        return ids, offsets

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = splitmix64(keys @ (splitmix64(np.arange(1, keys.shape[1] + 1)) | 1))
        return ((hashes >> 32) * len(self._entries) >> 32).view(np.int64)


def _build_cache_keys(words: TokenizedTexts, lengths: np.ndarray) -> np.ndarray:
    """Pack the first ``KEY_BYTES`` bytes of each word into a zero-padded row of integers."""
    # XOR with 0x20 maps only spaces to zero, so padding cannot be mistaken for part of a word.
    data = np.concatenate([words.data ^ 0x20, np.zeros(KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(words.data), f"V{KEY_BYTES}", data, strides=1)
    keys = windows[words.starts].view(np.uint64).reshape(-1, KEY_BYTES // 8)
    keys &= _KEY_MASKS.take(lengths, axis=0, mode="clip")
    return keys
