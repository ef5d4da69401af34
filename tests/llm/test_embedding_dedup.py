"""Check lattice decoding and the edges and components from lattice hashing against brute force."""

from collections import Counter
from itertools import product

import numpy as np

from demandcast.llm import queries
from demandcast.llm.embedding_dedup import find_embedding_components
from demandcast.llm.lattice import nearest_e8_points, nearest_neighbour_offsets
from demandcast.runtime import create_small_df
from tests.llm.corpora import to_multiset, read_rows
from tests.llm.graphs import find_min_reachable_nodes

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_expected_groups(corpus: str) -> Counter:
    rows = read_rows(corpus, "embeddings", "vec_id", "embedding", "label")
    valid_rows = [
        (vec_id, vector / np.linalg.norm(vector), label)
        for vec_id, embedding, label in rows
        if np.isfinite(vector := np.array(embedding, float)).all() and vector.any()
        if label is not None
    ]
    pairs = product(valid_rows, repeat=2)
    edges = [
        (a, b) for (a, u, x), (b, v, y) in pairs if a != b and x == y and u @ v >= 0.98
    ]
    degrees = Counter(a for a, _ in edges)
    roots = find_min_reachable_nodes(edges)
    return Counter(
        (node, degrees[node], roots.get(node, node), node not in roots)
        for node, _, _ in rows
    )


def test_query_matches_brute_force(spark, corpus):
    assert to_multiset(
        queries.embedding_components(spark, corpus)
    ) == compute_expected_groups(corpus)


def test_tiling_dense_cells_does_not_change_results(odd_table, odd_corpus):
    components_df = find_embedding_components(
        odd_table("embeddings"), 0.98, label_column="label", tile_vectors=7
    )
    assert to_multiset(components_df) == compute_expected_groups(odd_corpus)


def test_high_recall_at_threshold_and_no_edges_below_it(spark):
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(1000, 64, 2))).Q
    cosines = np.where(np.arange(1000) < 700, 0.980001, 0.979999)[:, None]
    neighbours = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    rows = enumerate([*bases[..., 0].tolist(), *(3 * neighbours).tolist()])
    duplicates = (
        find_embedding_components(create_small_df(spark, rows, VECTOR_SCHEMA), 0.98)
        .filter("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - 1000 < 700 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 0.99 * 700


def test_handles_duplicates_null_ids_mixed_dimensions_and_extreme_magnitudes(spark):
    rows = [
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (6, [1.0, 2.0, 0.0]),
        (7, []),
    ]
    assert to_multiset(
        find_embedding_components(create_small_df(spark, rows, VECTOR_SCHEMA), 0.98)
    ) == {
        (5, 2, 5, True): 2,
        (None, 2, 5, False): 1,
        (6, 0, 6, True): 1,
        (7, 0, 7, True): 1,
    }


def test_decoding_finds_nearest_lattice_point_and_voronoi_facet():
    integer_offsets = [
        offset for offset in product((-1, 0, 1), repeat=8) if np.abs(offset).sum() == 2
    ]
    offsets = np.array(
        [
            *integer_offsets,
            *(v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0),
        ]
    )
    assert len(offsets) == 240
    points = np.random.default_rng(3).normal(0, 3, (2000, 8))
    nearest = nearest_e8_points(points)
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    residual = points - nearest
    max_projection = (residual @ offsets.T).max(axis=1)
    assert (max_projection <= 1).all()
    probe_projection = np.maximum(
        *(
            (offset * residual).sum(axis=1)
            for offset in nearest_neighbour_offsets(residual)
        )
    )
    np.testing.assert_allclose(probe_projection, max_projection)
