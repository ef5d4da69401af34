"""Substring deduplication matches a brute-force comparison of all windows."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm import queries, recompression
from demandcast.llm.arrays import splitmix64
from demandcast.llm.substrings import remove_repeated_passages
from demandcast.runtime import create_small_df
from tests.llm.corpora import (
    to_multiset,
    are_conflicting_columns_preserved,
    read_rows,
    split_words,
)


def compute_expected_words(rows: list[tuple], window: int) -> dict[tuple, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        retained_words[doc_id, text] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return retained_words


def names(*documents: list[int]) -> np.ndarray:
    separator = np.array([recompression.SEPARATOR], np.uint64)
    hashed_docs = [
        np.append(splitmix64(np.array(words) + 1) | 1, separator) for words in documents
    ]
    return np.concatenate([separator, *hashed_docs])


def test_query_matches_brute_force(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    expected_words = compute_expected_words(rows, 20)
    expected = Counter()
    for doc_id, text in rows:
        num_words = len(split_words(text))
        retained_words = expected_words[doc_id, text]
        digest = hashlib.sha256(" ".join(retained_words).encode()).hexdigest()
        expected[doc_id, num_words, num_words - len(retained_words), digest] += 1
    assert to_multiset(queries.repeated_passages(spark, corpus)) == expected


@pytest.mark.parametrize("window", [1, 7, 16])
def test_small_alphabet_texts_with_runs_and_periodic_repeats(spark, window):
    rng = np.random.default_rng(window)
    sequences = (
        rng.choice(list(alphabet), rng.integers(200))
        for alphabet in ["abc", "aab"] * 75
    )
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(sequences)]
    deduped_df = remove_repeated_passages(
        create_small_df(spark, rows, "doc_id long, text string"), window
    )
    expected = compute_expected_words(rows, window)
    assert {row.doc_id: row.text.split() for row in deduped_df.collect()} == {
        r[0]: expected[r] for r in rows
    }


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(1, "a b c d"), (2, " x\n\na  b c\ty\nb c d "), (3, None), (4, " a b\n")]
    documents_df = create_small_df(spark, rows, "key int, body string")
    deduped_df = remove_repeated_passages(
        documents_df, 3, id_column="key", text_column="body"
    )
    assert [tuple(row) for row in deduped_df.orderBy("key").collect()] == [
        (1, "a b c d", 4, 0, []),
        (2, " x\n\ny\n", 8, 6, [(1, 4), (5, 8)]),
        (3, None, 0, 0, []),
        (4, " a b\n", 2, 0, []),
    ]


def test_shared_passage_is_kept_once_for_texts_with_same_id(spark):
    df = create_small_df(
        spark, [(1, "a b c x"), (1, "a b c y")], "doc_id long, text string"
    )
    assert to_multiset(remove_repeated_passages(df, 3), "n_removed") == {
        (0,): 1,
        (3,): 1,
    }


def test_extra_columns_are_preserved(odd_table):
    assert are_conflicting_columns_preserved(
        remove_repeated_passages(odd_table("documents"))
    )


@settings(deadline=None)
@given(st.data(), st.integers(1, 30), st.integers(1, 9))
def test_window_anchor_is_independent_of_context(data, window, max_word_id):
    word_strategy = st.integers(0, max_word_id)
    passage = data.draw(st.lists(word_strategy, min_size=window, max_size=window))
    prefix, suffix = (data.draw(st.lists(word_strategy, max_size=12)) for _ in range(2))
    word_hashes = names(passage, prefix + passage + suffix)
    anchors, _ = recompression.find_anchors(
        word_hashes, recompression.recompress(word_hashes), window
    )
    assert anchors[1] == anchors[window + 2 + len(prefix)]


def test_identical_documents_compress_to_same_symbol_and_anchors_are_sparse():
    words = np.random.default_rng(0).integers(5000, size=4000).tolist()
    word_hashes = names(words, [1, 2], words)
    symbols = recompression.recompress(word_hashes)
    first, second = symbols.name[symbols.end - symbols.start == len(words)]
    assert first == second
    assert (
        len(np.unique(recompression.find_anchors(word_hashes, symbols, 20)[1]))
        < len(word_hashes) / 4
    )
