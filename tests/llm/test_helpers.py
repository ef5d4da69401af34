"""Tests for word splitting, prefix sums, row lookup by key and connected components."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, xxhash64

from demandcast.llm.components import EDGE_SCHEMA, find_component_roots
from demandcast.llm.execution import join_one_row_per_key, store
from demandcast.llm.ordering import with_prefix_sums
from demandcast.llm.words import TokenizedTexts, iter_text_slices
from demandcast.runtime import create_small_df
from tests.llm.corpora import split_words
from tests.llm.graphs import find_min_reachable_nodes


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aé😀 \t\n\x08\x0e\x1f\xa0", max_size=12)))
def test_words_split_on_ascii_whitespace_regardless_of_slicing(texts):
    array, actual = pa.array(texts, pa.string()), []
    for row_slice in iter_text_slices(array, 10):
        tokenized = TokenizedTexts(array[row_slice])
        words = [word.decode() for word in tokenized.values().to_pylist()]
        actual += [words[start:end] for start, end in pairwise(tokenized.bounds)]
    assert actual == [split_words(text) for text in texts]


def test_prefix_sums_span_range_partitions_with_nulls_and_hot_key(spark):
    keys = [None] * 100 + ['a"ü'] * 700 + [f"b{i:03d}" for i in range(200)]
    rows = [(key, serial, serial % 7) for serial, key in enumerate(keys)]
    df = create_small_df(spark, rows[::-1], "key string, serial long, size long")
    totals_df = with_prefix_sums(df, ["key", "serial"], {"before": col("size")})
    expected = list(accumulate((size for _, _, size in rows[:-1]), initial=0))
    assert [row.before for row in totals_df.orderBy("serial").collect()] == expected


def test_join_one_row_per_key_shuffles_each_side_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = struct(xxhash64(col("id") % 5).alias("hash"))
    keys_df = store(session.range(3).select(join_key.alias("key")), "chosen")
    joined_df = join_one_row_per_key(session.range(50), join_key, keys_df)
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert sorted(record.row.id % 5 for record in joined_df.collect()) == [0, 1, 2]


def test_finds_components_of_graph_too_large_for_one_task(spark):
    nodes = np.random.default_rng(0).permutation(400).tolist()
    edges = [*pairwise(nodes[:60]), *((nodes[100], leaf) for leaf in nodes[100:300])]
    edges += [*zip(nodes[300:350], nodes[350:]), *edges[:5]]
    roots_df = find_component_roots(
        create_small_df(spark, edges, EDGE_SCHEMA), links_per_task=100
    )
    assert sorted(roots_df.collect()) == sorted(find_min_reachable_nodes(edges).items())
