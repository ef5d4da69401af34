"""Vectorized word tokenization of text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from demandcast.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    find_run_offsets,
    to_binary,
)
from demandcast.llm.hashing import hash_stretches

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096


def iter_text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts, about ``most_bytes`` each, to limit task memory usage."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    row_offsets = find_run_offsets(
        byte_offsets // most_bytes, np.arange(len(texts)) // SLICE_ROWS
    ).tolist()
    return map(slice, row_offsets, row_offsets[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``most_bytes`` in the column ``by``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[by], most_bytes):
            yield batch[row_slice]


def build_lowercase_table(separators: str = "") -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    from_chars = ascii_uppercase + separators
    to_chars = ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    ``bounds`` holds the word offsets of each text. ``starts`` and ``text_bounds`` hold the byte
    offsets of words and texts in ``data``, the UTF-8 buffer.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        """Tokenize ``texts`` after applying ``translation``, an optional ``bytes.translate`` table."""
        self.data, self.text_bounds = from_binary(texts)
        if translation:
            self.data = np.frombuffer(
                self.data.tobytes().translate(translation), np.uint8
            )
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self._continues = np.zeros(len(self.data) + 1, bool)
        self._continues[1:-1] = self._in_word[1:] & self._in_word[:-1]
        self._continues[self.text_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~self._continues[:-1])
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.flatnonzero(self._in_word & ~self._continues[1:]) + 1 - self.starts

    def values(self) -> pa.Array:
        """Return all words as a binary array."""
        return to_binary(self.data[self._in_word], lengths_to_offsets(self.lengths()))

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets."""
        # Pad each text with one byte so that every word has room for a trailing space.
        data, keep_mask = (
            np.insert(array, self.text_bounds[1:], 0)
            for array in (self.data, self._in_word)
        )
        keep_mask[1:] |= keep_mask[:-1]
        buffer = data[keep_mask]
        offsets = lengths_to_offsets(self.lengths() + 1)
        buffer[offsets[1:] - 1] = 0x20
        return buffer, offsets

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each selected word (all words by default)."""
        return hash_stretches(self.data, self.starts[indices], self.lengths()[indices])
