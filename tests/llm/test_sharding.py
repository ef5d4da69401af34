"""Shards are contiguous, never split a group and minimize the maximum shard size."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from demandcast.llm import queries
from demandcast.llm.sharding import assign_shards
from demandcast.runtime import create_small_df
from tests.llm.corpora import are_conflicting_columns_preserved, read_rows


def compute_optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Minimize the maximum shard size over all contiguous splits using dynamic programming."""
    prefix_sums = np.cumsum([0, *sizes])
    max_sizes = prefix_sums
    for _ in range(num_shards - 1):
        max_sizes = np.maximum(max_sizes, prefix_sums[:, None] - prefix_sums).min(
            axis=1
        )
    return max_sizes[-1]


def get_shard_sizes(rows: list) -> list[int]:
    """Return each shard's size after asserting that shard and slot numbers have no gaps."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    assert sorted(shards) == list(range(len(shards)))
    return [sum(row.size for row in shards[shard]) for shard in sorted(shards)]


def test_query_shards_all_documents_optimally(spark, corpus):
    documents = read_rows(corpus, "documents", "doc_id", "text")
    documents.sort(key=lambda row: (row[0] is None, row[0] or 0))
    rows = queries.document_shards(spark, corpus).collect()
    group_sizes, expected = Counter(), Counter()
    for doc_id, text in documents:
        data = (text or "").encode()
        group_sizes[text] += len(data) + 16
        expected[doc_id, len(data) + 16, zlib.crc32(data), "bytes"] += 1
    assert Counter(row[:4] for row in rows) == expected
    assert max(get_shard_sizes(rows), default=0) == compute_optimal_max_shard_size(
        list(group_sizes.values()), 40
    )
    checksum_shard_pairs = {
        (row.text_crc32, row.shard) for row in rows if row.size > 16
    }
    assert len(checksum_shard_pairs) == len(dict(checksum_shard_pairs))


@pytest.mark.parametrize(
    "sizes, shards, spread",
    [
        (np.random.default_rng(0).integers(1, 500, 3000).tolist(), 7, 1000),
        ([10] * 1001, 40, 10),
        ([10] * 900 + [100_000] + [10] * 900, 19, 0),
        ([5, 6, 7], 8, 2),
    ],
)
def test_shards_are_optimal_contiguous_and_balanced(spark, sizes, shards, spread):
    df = create_small_df(spark, enumerate(sizes), "id long, size long")
    rows = sorted(
        assign_shards(df, shards, col("size"), col("id"), col("id")).collect()
    )
    assignments = [(row.shard, row.slot) for row in rows]
    assert assignments == sorted(assignments)
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == min(shards, len(sizes))
    assert max(shard_sizes) == compute_optimal_max_shard_size(sizes, shards)
    assert np.ptp([size for size in shard_sizes if size != 100_000]) <= spread


def test_extra_columns_are_preserved(odd_table):
    size_col = col("n_chars")
    group_col = col("text")
    order_col = col("lang")
    sharded_df = assign_shards(
        odd_table("documents"), 3, size_col, group_col, order_col
    )
    assert are_conflicting_columns_preserved(sharded_df)
