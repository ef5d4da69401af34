"""Encode full texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from demandcast.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    is_run_start,
    to_binary,
)
from demandcast.llm.word_cache import WordCache
from demandcast.llm.words import TokenizedTexts

ENCODE_BYTES = 4 << 20
MAX_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 512
# Detects tokenizers that preserve whitespace or merge across it: they encode this text differently
# as a whole than word by word.
_PROBE_TEXT = " It's  a\ttest ,\n\nof 12 3 \r\n New York . . ́e \x0b\x0c end "

# CLIP's normalizer and pre-tokenizer. Each run of letters or of punctuation becomes one pre-token,
# and each character in ``_ALPHABETS`` is mapped the same way regardless of context.
_LETTER_RUN_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Latin, Greek and Cyrillic letters, except the one whose lowercase form ends in a combining mark.
_ALPHABETS = "".join(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)
_PLAIN_WORD_PATTERN = re.compile(f"[{_ALPHABETS}]*[{re.escape(punctuation)}]*")
_IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with Spark tasks, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load the file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError("pass the tokenizer's folder, or set TOKENIZER_DIR")
        return cls(Path(folder, name).read_text(encoding="utf-8"), end_id)


class Encoder:
    """Encodes batches of texts.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Only
    uncached words are then encoded, which is several times faster and produces the same ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        max_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        text_ids, *ids_per_word = self._encode_each([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._by_word = text_ids == list(chain.from_iterable(ids_per_word))
        self._known = WordCache(MAX_REMEMBERED_WORDS, self.dtype)
        self._spelling = _build_char_translation_table(self._tokenizer, vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end id after each text, and per-text offsets."""
        if self._by_word:
            words = TokenizedTexts(
                self._without_variants(texts) if self._spelling else texts
            )
            ids, bounds = self._encode_by_word(words)
        else:
            ids_per_text = self._encode_each(_decode_strings(texts))
            ids = np.fromiter(chain.from_iterable(ids_per_text), self.dtype)
            bounds = lengths_to_offsets([len(text_ids) for text_ids in ids_per_text])
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def _without_variants(self, texts: pa.Array) -> pa.Array:
        """Normalize texts to fewer distinct words with the same ids: "Word," becomes "word ,".

        Texts with a combining accent or an added token are left unchanged, since case can matter.
        """
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        skip_pattern = "|".join(
            ["[\u0300-\u036f]", *(re.escape(token.content) for token in added_tokens)]
        )
        skip_mask = pc.match_substring_regex(
            texts, skip_pattern, ignore_case=True
        ).fill_null(False)
        data, bounds = from_binary(texts)
        is_letter = (data | 0x20) - ord("a") < 26
        if skip_mask.true_count:
            is_letter &= ~np.repeat(
                skip_mask.to_numpy(zero_copy_only=False), np.diff(bounds)
            )
        letter_run_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] != 0x20)) + 1
        )
        space_positions = letter_run_ends[_IS_PUNCTUATION[data[letter_run_ends]]]
        normalized = np.insert(
            data | is_letter.view(np.uint8) << 5, space_positions, 0x20
        )
        return to_binary(normalized, bounds + np.searchsorted(space_positions, bounds))

    def _encode_by_word(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = self._known.ids_of(words, self._encode_new_words)
        return ids, bounds[words.bounds]

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, passing plain words directly to the model where possible.

        This skips normalization and pre-tokenization, which dominate the encoding time.
        """
        if not self._spelling:
            return self._encode_words(_decode_strings(words))
        plain_mask = pc.match_substring_regex(
            words.view(pa.string()), f"^{_PLAIN_WORD_PATTERN.pattern}$"
        )
        fallback_mask = ~plain_mask.to_numpy(zero_copy_only=False)
        encoded = pa.concat_arrays(
            [
                self._encode_plain_words(words.filter(plain_mask).view(pa.string())),
                self._encode_words(_decode_strings(words.filter(fallback_mask))),
            ]
        )
        return encoded.take(np.argsort(np.argsort(fallback_mask, stable=True)))

    def _encode_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode each word's letters and trailing punctuation as separate pre-tokens."""
        data, bounds = from_binary(words)
        prefix_lengths = pc.binary_length(pc.ascii_rtrim(words, punctuation)).to_numpy()
        split_offsets = np.insert(
            bounds, np.arange(1, len(bounds)), bounds[:-1] + prefix_lengths
        )
        split_offsets = split_offsets[is_run_start(split_offsets)]
        pretokens = pc.ascii_lower(to_binary(data, split_offsets).view(pa.string()))
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        ids, ends = [], [0]
        for pretoken in pretokens.to_numpy(zero_copy_only=False):
            for token in tokenize(
                pretoken
                if pretoken.isascii()
                else pretoken.translate(translation_table)
            ):
                ids.append(token.id)
            ends.append(len(ids))
        offsets = np.array(ends, np.int32)[np.searchsorted(split_offsets, bounds)]
        return pa.ListArray.from_arrays(offsets, np.array(ids, self.dtype))

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_idx = np.array(encoding.word_ids, np.int64)
            lengths[start : start + len(batch)] = np.bincount(
                word_idx, minlength=len(batch)
            )
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(ids, self.dtype))


def make_worker_encoder_factory(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a factory that reuses one encoder, and its word cache, across a worker's tasks."""
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": astuple(vocabulary)})

    def get_encoder() -> Encoder:
        # A Python worker keeps its own copy of a broadcast value from one task to the next.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                Vocabulary(*broadcast_state.value["vocabulary"])
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _build_char_translation_table(
    tokenizer: Tokenizer, vocabulary: Vocabulary
) -> dict[int, str]:
    """Map each plain-word character to its normalized, pre-tokenized form.

    Return an empty table if the mapping may depend on context.
    """
    definition = json.loads(vocabulary.definition)
    if any(definition.get(name) != step for name, step in _LETTER_RUN_STEPS.items()):
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        _PLAIN_WORD_PATTERN.fullmatch(normalize(token.content))
        for token in added_tokens
    ):
        return {}
    return {
        ord(char): pre_tokenize(normalize(char))[0][0]
        for char in _ALPHABETS + punctuation
    }


def _decode_strings(array: pa.Array) -> list[str]:
    """Decode as UTF-8, mapping nulls to "" and invalid bytes to the replacement character."""
    values = array.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in values]
