"""The encoder's cache and fast path do not change token ids. All texts are synthetic."""

import random
from itertools import product
from string import ascii_letters, ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers

from demandcast.llm import tokenizing
from demandcast.llm.tokenizing import Encoder, Vocabulary


def assert_same_ids(vocabulary: Vocabulary, texts: list[str]) -> None:
    """Assert that the encoder matches the tokenizer with both a cold and a warm word cache."""
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def track_encoded_words(encoder: Encoder, monkeypatch) -> list[str]:
    """Return a list that records the words sent through the full tokenizer pipeline."""
    recorded, encode = [], encoder._encode_words
    monkeypatch.setattr(
        encoder, "_encode_words", lambda words: recorded.extend(words) or encode(words)
    )
    return recorded


def test_new_words_are_cached_after_cache_fills(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    encoder = Encoder(vocabulary)
    encoder.encode(pa.array([f"early{i}" for i in range(1000)]))
    encoded_words = track_encoded_words(encoder, monkeypatch)
    for _ in range(3):
        encoder.encode(pa.array(["late7 late7"]))
    assert encoded_words == ["late7"]


def test_plain_words_skip_tokenizer_preprocessing(vocabulary, monkeypatch):
    encoder = Encoder(vocabulary)
    encoded_words = track_encoded_words(encoder, monkeypatch)
    encoder.encode(pa.array(["Größe, señor! Привет route66"]))
    assert encoded_words == ["route66"]


def test_characters_match_tokenizer_in_varied_contexts(vocabulary):
    chars = map(chr, range(0x600))
    assert_same_ids(
        vocabulary, [f"{c} A{c} J{c}b, I{c}{c}'S {c}? Σ{c} {c}Σ" for c in chars]
    )


def test_added_tokens_accents_and_contractions_match_tokenizer(vocabulary):
    edge_cases = [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "J\u030c",
        "İ",
        "\0",
        "\xa0",
        "7",
    ]
    fragments = [*ascii_letters, *punctuation, *edge_cases, *" " * 12]
    rng = random.Random(0)
    assert_same_ids(
        vocabulary, ["".join(rng.choices(fragments, k=n % 20)) for n in range(4000)]
    )


def test_cache_distinguishes_words_with_shared_prefix_or_slot(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 7)
    stems = (
        "internationalization" * 2,
        ascii_lowercase[::-1],
        "1234567890" * 3,
        "a" + "\0" * 30,
    )
    words = [
        stem[:n] + suffix for stem, n, suffix in product(stems, range(27), ("", "s"))
    ]
    assert_same_ids(vocabulary, words)


def test_custom_tokenizers_use_full_pipeline(vocabulary):
    cased, extended = (Tokenizer.from_str(vocabulary.definition) for _ in range(2))
    cased.normalizer = normalizers.NFC()
    extended.add_tokens(["rbou", *(f"<{i}>" for i in range(17_000))])
    for tokenizer in (cased, extended):
        assert_same_ids(Vocabulary(tokenizer.to_str(), 1), ["Harbour, harbour <16999>"])
