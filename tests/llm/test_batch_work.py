"""Tasks avoid per-word, per-duplicate and per-bucket work by batching. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from demandcast.llm import hashing, occurrences, packing, substrings, words
from demandcast.llm.planes import ID_DTYPE
from demandcast.llm.simhash import simhash
from demandcast.llm.tokenizing import Encoder
from tests.llm.test_simhash import fingerprint


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on a function and records each call's arguments in a list."""

    def spy(target, name: str) -> list[tuple]:
        recorded, original = [], getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: recorded.append(args) or original(*args)
        )
        return recorded

    return spy


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("each", [0, 1, hashing.FEW_STRETCHES + 1])
def test_byte_range_hashes_match_xxh64_for_all_lengths(seed, each):
    rng = np.random.default_rng(each)
    data = rng.bytes(400)
    lengths = rng.permutation(
        np.repeat([*range(hashing.LONG_BYTES + 3), 256, 400], each)
    )
    starts = rng.integers(len(data) - lengths + 1)
    expected = [
        xxhash.xxh64_intdigest(data[i : i + n], seed) for i, n in zip(starts, lengths)
    ]
    actual = hashing.hash_stretches(
        np.frombuffer(data, np.uint8), starts, lengths, seed
    )
    assert actual.tolist() == expected


def test_shingle_hashing_is_vectorized(calls):
    texts = [" \t".join(f"Wörd{i}" for i in range(5000)), None, "two words", "", "one"]
    expected = list(map(fingerprint, texts))
    hash_calls = calls(xxhash, "xxh64_intdigest")
    assert simhash(pa.array(texts), 3).view(np.uint64).tolist() == expected
    assert len(hash_calls) < 200


def test_only_words_in_candidate_windows_are_hashed(calls):
    text = " ".join(f"word{i}" for i in range(1000))
    marks = [
        np.array([(start, 2, False)], occurrences.MARK_DTYPE).tobytes()
        for start in (500, 501)
    ]
    columns = {
        "doc": [1, 2],
        "tie": [0, 0],
        "text": [text, f"first {text}"],
        "marks": marks,
    }
    hash_calls = calls(words, "hash_stretches")
    windows = substrings._find_candidate_windows(pa.record_batch(columns), 20)
    assert windows[["doc", "start"]].tolist() == [
        (1, 500),
        (1, 501),
        (2, 501),
        (2, 502),
    ]
    assert (
        windows["name"][0]
        == windows["name"][2]
        != windows["name"][1]
        == windows["name"][3]
    )
    assert sum(len(starts) for _, starts, _ in hash_calls) == 2 * 21


def test_occurrences_are_rebatched_before_partitioning():
    records = np.zeros(100, occurrences.OCCURRENCE_DTYPE)
    records["start"] = np.arange(100)
    batches = list(
        occurrences._rebatch_occurrences(
            iter([*np.split(records, 10), records[:0]]), 35
        )
    )
    assert list(map(len, batches)) == [40, 40, 20]
    assert (np.concatenate(batches) == records).all()


def test_packing_encodes_duplicate_texts_once(vocabulary, plain_ids, calls):
    texts = ["Sail, wind!", "Sail, wind!", None, "oven", "", "Sail, wind!"]
    encoder = Encoder(vocabulary)
    encode_calls = calls(encoder, "encode")
    batch = pa.record_batch({"doc_id": range(6), "tie": range(6), "text": texts})
    encoded = packing._encode_documents(batch, encoder, 4)
    ids = [
        np.frombuffer(buffer, ID_DTYPE).tolist()
        for buffer in encoded["ids"].to_pylist()
    ]
    assert ids == list(map(plain_ids, texts))
    assert encoded["doc_tokens"].to_pylist() == list(map(len, ids))
    assert [len(unique_texts) for (unique_texts,) in encode_calls] == [3]


def test_invalid_utf8_is_not_treated_as_plain_words(vocabulary, plain_ids):
    # Deliberately invalid UTF-8: a truncated character, stray bytes and overlong encodings.
    texts = [b"caf\xc3 ok", b"\xa9a b\xff,", b"\xc1\x81b \xe0\x83\xa9"]
    ids, offsets = Encoder(vocabulary).encode(pa.array(texts).view(pa.string()))
    expected = [plain_ids(text.decode(errors="replace")) for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
