"""Tests that M-tree search matches brute-force search and prunes candidates where possible."""

from collections import Counter

import numpy as np
import pytest

from demandcast.llm import queries
from demandcast.llm.mtree import TopKSearch, build_tree
from demandcast.llm.vector_search import build_index, top_k
from demandcast.runtime import create_small_df
from tests.llm.corpora import to_multiset, read_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def compute_expected_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> Counter:
    expected = Counter()
    for query_id, query in query_rows:
        candidates = (row for row in rows if row[0] != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        expected.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )
    return expected


def test_top_inner_products_match_brute_force(spark, corpus):
    rows = [
        (vec_id, np.floor(64 * np.array(vector)).astype(int).tolist())
        for vec_id, vector in read_rows(corpus, "embeddings", "vec_id", "embedding")
        if vector is not None and np.isfinite(np.array(vector, float)).all()
    ]
    expected = compute_expected_top_k(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    assert to_multiset(queries.top_inner_products(spark, corpus)) == expected


def test_top_k_is_exact_across_multiple_trees_and_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (300, 3)).tolist()))
    vectors_df = with_conflicting_columns(create_small_df(spark, rows, VECTOR_SCHEMA))
    index = build_index(vectors_df, components_per_tree=100)
    actual = top_k(index, vectors_df, 5, exclude_own_id=True, components_per_block=300)
    assert to_multiset(actual) == compute_expected_top_k(rows, rows, 5)


def test_top_k_handles_duplicates_ragged_vectors_and_products_beyond_double_precision(
    spark,
):
    large = 2**30 + 1
    rows = [(1, [large, 1]), (2, [large]), (2, [large]), (3, [large, 1, 5]), (4, [])]
    vectors_df = create_small_df(
        spark, [*rows, (None, [1]), (5, [2**40])], VECTOR_SCHEMA
    )
    actual = top_k(build_index(vectors_df), vectors_df, 9, exclude_own_id=True)
    assert to_multiset(actual) == compute_expected_top_k(rows, [rows[0], *rows[2:]], 9)


@pytest.mark.parametrize("spread, most_work", [(0, 0.2), (15, 0.2), (2000, 1.2)])
def test_search_is_exact_and_prunes_clustered_data(spread, most_work):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-500, 500, (40, 12))
    vectors = rng.choice(centroids, 6000) + rng.integers(
        -spread, spread + 1, (6000, 12)
    )
    search = TopKSearch(
        build_tree(np.arange(6000), vectors, leaf_entries=32), vectors[:200], 10
    )
    _, ids, _ = search.run()
    expected = np.argsort(-vectors[:200] @ vectors.T, axis=1, kind="stable")[:, :10]
    assert (ids.reshape(200, 10) == expected).all()
    assert search.products < most_work * 200 * 6000
