"""Sources meet their targets, and the cube method preserves totals and inclusion probabilities."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from demandcast.llm import cube, queries
from demandcast.llm.mixing import mix_sources, plan_mix
from demandcast.runtime import create_small_df
from tests.llm.corpora import (
    to_multiset,
    are_conflicting_columns_preserved,
    read_rows,
    split_words,
)


def compute_expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = sizes.total() - sum(capped.values())
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_query_meets_source_targets(spark, corpus):
    documents = read_rows(corpus, "documents", "doc_id", "source", "text")
    documents = [
        (doc_id, source, len(split_words(text))) for doc_id, source, text in documents
    ]
    rows = queries.source_mix(spark, corpus).collect()
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(
        documents
    )
    sizes = Counter()
    for _, source, size in documents:
        sizes[source] += size
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.6 * max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, odd_table, odd_corpus):
    mixed_df = mix_sources(
        odd_table("documents").repartition(5), queries.SOURCE_WEIGHTS
    )
    planned_copies = Counter()
    for row in queries.source_mix(spark, odd_corpus).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    assert to_multiset(mixed_df, "doc_id", "source") == +planned_copies
    assert are_conflicting_columns_preserved(mixed_df)


def test_large_source_is_sampled_in_blocks_and_named_weights_respect_cap(spark):
    rows = [(i, "word " * (1 + i * i % 97), "large") for i in range(1200)]
    rows += [(7, "just four small words", None)] * 50
    rows += [(8, "left out", "other"), (9, None, "bare")]
    documents_df = create_small_df(
        spark, rows, "doc_id long, text string, source string"
    )
    plan = plan_mix(
        documents_df, {"large": 1, None: 9, "bare": 1}, share=0.5, block_documents=60
    )
    plan = plan.toPandas().fillna({"source": "null"}).eval("taken = copies * size")
    totals = plan.groupby("source")[["size", "copies", "taken"]].sum()
    assert totals.taken[["null", "other", "bare"]].tolist() == [600, 0, 0]
    target = plan["size"].sum() / 2 - 600
    assert totals.taken["large"] == pytest.approx(target, abs=30)
    assert totals.copies["large"] == pytest.approx(
        1200 * target / totals["size"]["large"], abs=3
    )


@pytest.mark.parametrize("mix, row_count", [(plan_mix, 3000), (mix_sources, 7500)])
def test_heavily_duplicated_row_is_spread_across_partitions(spark, mix, row_count):
    documents_df = spark.range(3000).selectExpr(
        "7L AS doc_id", "'two words' AS text", "'a' AS source"
    )
    result_df = mix(documents_df, [1], share=2.5, block_documents=70)
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == row_count
    assert sum(row.asDict().get("copies", 1) for row in rows) == 7500
    assert max(Counter(row.task for row in rows).values()) < row_count / 5


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.choice([0, 5, 5, 5, 80, 9000], 200)
    probabilities = rng.uniform(size=200)
    seeds = rng.integers(1 << 62, size=(600, 200))
    trials = np.array(
        [
            cube.run_flight_phase(probabilities, sizes, trial_seeds)
            for trial_seeds in seeds
        ]
    )
    assert all(
        len(cube.find_fractional_indices(trial)) <= cube.LANDING_UNITS
        for trial in trials
    )
    np.testing.assert_allclose(trials.sum(axis=1), probabilities.sum())
    np.testing.assert_allclose(trials @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(trials.mean(axis=0), probabilities, atol=0.09)
    assert set(cube.run_landing_phase(trials[0], sizes)) == {0, 1}
