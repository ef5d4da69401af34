"""Word and character features and sliding windows for the text classifier.

A word's features are the word itself, its byte 4-grams, and its prefixes of five to eight bytes,
which are shared by its inflections. Spaces mark the word boundaries. A word's input vector is the
sum of the embeddings of its in-vocabulary features.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcast.llm.arrays import lengths_to_offsets, from_binary, concat_ranges
from demandcast.llm.recurrent import sigmoid
from demandcast.llm.words import TokenizedTexts, hash_strings, build_lowercase_table

GRAM_BYTES = 4
STEM_BYTES = (5, 6, 7, 8)
# Set for whole-word features and clear for byte n-gram and prefix features.
_WORD_BIT = 1 << 63


class WindowedTexts:
    """Texts split into sliding windows of ``length`` words, starting every ``stride`` words.

    Every word is in at least one window, and an empty text has one window of padding. Case and
    ASCII punctuation are ignored. ``window_bounds`` holds the window offsets of each text.
    """

    def __init__(self, texts: pa.Array, length: int, stride: int):
        words = TokenizedTexts(texts, build_lowercase_table(punctuation))
        distinct_words, self._index = words.vocabulary()
        self._length = length
        self._word_counts = words.counts
        self.padding = len(distinct_words)
        self.features, self.owners = _features(
            pc.utf8_lower(distinct_words.cast(pa.string()))
        )

        window_counts = 1 + np.maximum(0, -((length - words.counts) // stride))
        self.window_bounds = lengths_to_offsets(window_counts)
        relative_starts = stride * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        self._starts = np.repeat(words.bounds[:-1], window_counts) + relative_starts
        self._ends = np.repeat(words.bounds[1:], window_counts)

    def windows(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows as a (time, window) array of word ids or ``padding``."""
        positions = self._starts[indices] + np.arange(self._length)[:, None]
        word_ids = np.full(positions.shape, self.padding)
        in_bounds = positions < self._ends[indices]
        word_ids[in_bounds] = self._index[positions[in_bounds]]
        return word_ids

    def look_up(self, vocabulary: np.ndarray) -> None:
        """Replace features with their ``vocabulary`` indices, dropping out-of-vocabulary ones."""
        indices = (
            pc.index_in(self.features, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        self.features, self.owners = indices[indices >= 0], self.owners[indices >= 0]

    def feature_counts(self, labels: np.ndarray) -> pa.Table:
        """Count feature occurrences per label (0 and 1), deduplicating words within each text."""
        text_ids = np.repeat(np.arange(len(labels)), self._word_counts)
        pairs = pc.unique(text_ids * (self.padding + 1) + self._index).to_numpy()
        text_ids, word_ids = np.divmod(pairs, self.padding + 1)
        counts = np.bincount(
            2 * word_ids + labels[text_ids], minlength=2 * self.padding
        ).reshape(-1, 2)
        negative, positive = counts[self.owners].T
        return _sum_counts(
            pa.table({"feature": self.features, "0": negative, "1": positive})
        )


def embed(
    table: np.ndarray, features: np.ndarray, segment_ids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Look up each feature's row in ``table`` and sum the rows by segment id."""
    sums = [
        np.bincount(segment_ids, values[features], num_segments)
        for values in table.T.copy()
    ]
    return np.stack(sums, axis=1).astype(np.float32)


def init_embeddings(
    counts: Sequence[pa.Table], vocabulary_size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a vocabulary of the most predictive and most frequent features, and their embeddings.

    Predictive words are rare, and text-level labels are too weak for the network to find them among
    thousands. Dimension 0 of a word's embedding, or dimension 1 of a character feature's, is
    therefore initialized from its log-count ratio (Wang and Manning, 2012), shrunk towards zero
    when it is not statistically significant.
    """
    table = _sum_counts(pa.concat_tables(counts)).sort_by("feature")
    features, negative, positive = (
        table[name].to_numpy() for name in ("feature", "0", "1")
    )
    total = negative + positive
    positive_rate = (positive.sum() + 1) / (total.sum() + 2)
    log_count_ratio = np.log(
        (positive / positive_rate + 1) / (negative / (1 - positive_rate) + 1)
    )
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (total * expected_rate))
        for observed, expected_rate in (
            (positive, positive_rate),
            (negative, 1 - positive_rate),
        )
    )
    weights = np.maximum(log_count_ratio, 0) * sigmoid(
        log_likelihood_ratio - 0.8 * np.log(len(features) + 1)
    )

    predictive, frequent = (
        np.argsort(-scores, kind="stable")[: vocabulary_size // 2]
        for scores in (weights, total)
    )
    selected = np.union1d(predictive, frequent)
    embeddings = np.zeros((len(selected), width), np.float32)
    dimension = np.where(features[selected] >= _WORD_BIT, 0, 1)
    embeddings[np.arange(len(selected)), dimension] = (weights[selected] / 4) ** 2
    return features[selected], embeddings


def _sum_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("feature", use_threads=False).aggregate(
        [("0", "sum"), ("1", "sum")]
    )
    return sums.rename_columns({"0_sum": "0", "1_sum": "1"})


def _features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of all words and the word index of each feature."""
    word_bytes, offsets = from_binary(words)
    padded = np.append(np.insert(word_bytes, offsets, ord(" ")), np.zeros(8, np.uint8))
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    word_ids = np.arange(len(words), dtype=np.int32)
    starts = offsets[:-1] + word_ids
    lengths = np.diff(offsets) + 2

    features = [hash_strings(words.cast(pa.binary())) | _WORD_BIT]
    feature_word_ids = [word_ids]
    for width in (GRAM_BYTES, *STEM_BYTES):
        counts = np.clip(lengths - width + 1, 0, None if width == GRAM_BYTES else 1)
        features.append(
            byte_windows[concat_ranges(starts, counts)]
            & (min(256**width, _WORD_BIT) - 1)
        )
        feature_word_ids.append(np.repeat(word_ids, counts))
    return np.concatenate(features), np.concatenate(feature_word_ids)
