"""Hot keys are split across tasks without changing the result for any row."""

import pytest

from demandcast.llm.simhash import find_simhash_components
from demandcast.llm.substrings import remove_repeated_passages

NUM_ROWS = 20_000
# Lower the thresholds so that Spark plans this small dataset as it would a large table.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def copies(spark):
    """Return a DataFrame of rows with identical text and distinct ``id`` and ``noise`` values."""
    session = spark.newSession()
    for key, value in SKEW_JOIN_CONF.items():
        session.conf.set(key, value)
    df = session.range(NUM_ROWS, numPartitions=8)
    return df.selectExpr("id", "xxhash64(id) AS noise", "'the same four words' AS text")


def has_skew_join(df, capsys) -> bool:
    df.explain()
    return "skew=true" in capsys.readouterr().out


def test_large_duplicate_group_uses_skew_join_for_components(copies, capsys):
    components_df = find_simhash_components(copies, id_column="id")
    actual = sorted((row.doc_id, row.component_id) for row in components_df.collect())
    assert actual == [(doc_id, 0) for doc_id in range(NUM_ROWS)]
    assert has_skew_join(components_df, capsys)


def test_duplicate_rows_use_skew_join_for_passage_marks(copies, capsys):
    deduped_df = remove_repeated_passages(
        copies.selectExpr("*", "least(id, 1) AS doc_id"), window=3
    )
    actual = sorted((row.id, row.n_removed) for row in deduped_df.collect())
    assert actual == [(0, 0), *((row_id, 4) for row_id in range(1, NUM_ROWS))]
    assert has_skew_join(deduped_df, capsys)
