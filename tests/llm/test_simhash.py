"""Check SimHash fingerprints, the Gray-order index and duplicate groups against brute force."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from demandcast.llm import queries
from demandcast.llm.components import find_component_roots
from demandcast.llm.gray_index import GrayIndex, gray_code, gray_rank
from demandcast.llm.simhash import drop_near_duplicates, find_hamming_edges
from demandcast.runtime import create_small_df
from tests.llm.corpora import (
    to_multiset,
    are_conflicting_columns_preserved,
    read_rows,
    split_words,
)
from tests.llm.graphs import find_min_reachable_nodes


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    within_radius = np.triu(np.bitwise_count(codes[:, None] ^ codes) <= radius, 1)
    return list(map(tuple, np.argwhere(within_radius).tolist()))


def generate_clustered_codes(count: int) -> np.ndarray:
    """Return distinct codes in Gray order, each within two bits of a random cluster centre."""
    rng = np.random.default_rng(count)
    codes = rng.choice(
        rng.integers(1 << 64, size=1 + count // 40, dtype=np.uint64), count
    )
    for _ in range(2):
        codes ^= np.uint64(1) << rng.integers(64, size=count, dtype=np.uint64)
    return gray_code(np.unique(gray_rank(codes)))


def compute_expected_groups(corpus: str) -> Counter:
    rows = read_rows(corpus, "documents", "doc_id", "text")
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    codes = [fingerprint(text) for _, text in rows]
    roots = find_min_reachable_nodes(
        find_pairs_within_radius(np.array(codes, np.uint64), 2)
    )
    return Counter(
        (rows[i][0], f"{code:016x}", rows[roots.get(i, i)][0])
        for i, code in enumerate(codes)
    )


def test_query_matches_brute_force(spark, corpus):
    assert to_multiset(
        queries.simhash_components(spark, corpus)
    ) == compute_expected_groups(corpus)


def test_deduplication_keeps_exactly_one_row_per_group(odd_table, odd_corpus):
    deduped_df = drop_near_duplicates(
        odd_table("documents").filter("doc_id IS DISTINCT FROM 301")
    )
    root_ids = {(root_id,) for _, _, root_id in compute_expected_groups(odd_corpus)} - {
        (301,)
    }
    assert to_multiset(deduped_df, "doc_id") == Counter(root_ids)
    assert are_conflicting_columns_preserved(deduped_df)


def test_adjacent_gray_codes_differ_by_one_bit():
    ranks = np.arange(-500, 500)
    codes = gray_code(ranks)
    assert (np.bitwise_count(codes[1:] ^ codes[:-1]) == 1).all()
    assert (gray_rank(codes) == ranks).all()


@pytest.mark.parametrize(
    "count, radius", [(1, 2), (4, 4), (5, 4), (700, 0), (3000, 2), (3000, 3)]
)
def test_index_finds_each_pair_within_radius_once(count, radius):
    codes = generate_clustered_codes(count)
    chunks = GrayIndex(codes).search(codes, radius, np.arange(len(codes)) + 1)
    actual = [
        pair for query, entry in chunks for pair in zip(query.tolist(), entry.tolist())
    ]
    assert sorted(actual) == find_pairs_within_radius(codes, radius)


def test_no_edges_are_lost_across_index_pages(spark):
    codes = generate_clustered_codes(2000)
    ranks = gray_rank(codes).tolist()
    nodes_df = create_small_df(
        spark, zip(ranks, codes.view(np.int64)), "node long, fingerprint long"
    )
    expected = find_min_reachable_nodes(
        (ranks[a], ranks[b]) for a, b in find_pairs_within_radius(codes, 2)
    )
    assert (
        dict(find_component_roots(find_hamming_edges(nodes_df, 2, 25)).collect())
        == expected
    )
