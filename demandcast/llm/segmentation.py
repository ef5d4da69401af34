"""Segment concatenated names such as ``bestcasinodeals`` into words using a unigram model.

The model is a word count table of any size. Each name's substrings are joined against it, and the
Viterbi algorithm finds the most likely segmentation from the few that match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from string import digits, punctuation

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    explode,
    left,
    length,
    lit,
    make_valid_utf8,
    map_from_entries,
    regexp_extract_all,
    sequence,
    struct,
)

from demandcast.llm.execution import nondeterministic_arrow_udf, hash128
from demandcast.llm.words import TokenizedTexts, build_lowercase_table, split_batches

MAX_WORD_LETTERS = 24


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return each alphabetic ``word`` in ``text`` and its ``count``, lowercasing ASCII letters."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, most_bytes=8 << 20):
            words = TokenizedTexts(
                batch["text"], build_lowercase_table(punctuation + digits)
            ).values()
            unique_words, counts = pc.value_counts(words).flatten()
            yield pa.record_batch(
                {"word": unique_words.cast(pa.string()), "count": counts}
            )

    texts_df = df.select(make_valid_utf8(text).alias("text"))
    counts_df = texts_df.mapInArrow(count_batch_words, "word string, count long")
    short_words_df = counts_df.filter(length("word") <= MAX_WORD_LETTERS)
    return short_words_df.groupBy("word").agg(F.sum("count").alias("count"))


def segment_names(names_df: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into ``words`` using ``unigrams`` (``word``, ``count``)."""
    total_count = max(unigrams.agg(F.sum("count")).first()[0] or 0, 100)

    def segment_batch(names: pa.Array, word_counts: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), word_counts.to_pylist())
        segmentations = [
            find_best_segmentation(name, dict(counts or ()), total_count)
            for name, counts in pairs
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    names_df = names_df.select("name").distinct().withColumn("key", hash128("name"))
    char_windows = regexp_extract_all("name", lit(f"(?=(.{{1,{MAX_WORD_LETTERS}}}))"))
    windows_df = names_df.select(
        "key", explode(array_distinct(char_windows)).alias("stretch")
    )
    lengths_df = windows_df.withColumn(
        "letters", explode(sequence(lit(1), length("stretch")))
    )
    candidates_df = lengths_df.select("key", left("stretch", "letters").alias("word"))
    matches_df = (
        candidates_df.join(unigrams, "word")
        .groupBy("key")
        .agg(map_from_entries(collect_set(struct("word", "count"))).alias("known"))
    )
    words = nondeterministic_arrow_udf(segment_batch, "array<string>")("name", "known")
    return names_df.join(matches_df, "key", "left").select("name", words.alias("words"))


def find_best_segmentation(
    name: str, counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the most likely segmentation of ``name``, penalizing unknown words 10x per letter."""

    def log_prob(word: str) -> float:
        log_count = (
            math.log(counts[word]) if word in counts else -len(word) * math.log(10)
        )
        return log_count - math.log(total_count)

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(0, end - MAX_WORD_LETTERS), end)
        best.append(
            max((best[start][0] + log_prob(name[start:end]), start) for start in starts)
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
