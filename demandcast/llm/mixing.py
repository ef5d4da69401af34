"""Mix sources to target weights using balanced sampling of whole documents.

A source's sampling rate is its target divided by its size. Each document is guaranteed the integer
part of that rate in copies, and the cube method rounds the fractional part while balancing the
source's word and document totals. Sources are split into blocks that run the flight phase
independently. Undecided documents are pooled for further flight phases, until each source is small
enough for a single landing phase.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from demandcast.llm import cube
from demandcast.llm.execution import column, join_one_row_per_key, store
from demandcast.llm.ordering import with_prefix_sums
from demandcast.llm.words import TokenizedTexts, iter_text_slices
from demandcast.runtime import (
    broadcast_if_small,
    materialize,
    create_small_df,
    repartition_by_keys,
    union_by_name,
)

Weights = Mapping[str | None, float] | Sequence[float]


class _SampleResult(NamedTuple):
    """The deduplicated ``documents`` and the maximum input row count of any one document."""

    documents: DataFrame
    most_rows: int


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
    block_documents: int = 16_384,
) -> DataFrame:
    """Compute how many copies of each input row to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.
    Sizes are word counts. The word budget is ``share`` of all words, allocated by ``weights``:
    either a mapping from source to weight (zero if omitted), or a sequence cycled over the sources
    in code point order. Each target is capped at ``max_repeats`` times the source size, and the
    excess is redistributed to the other sources.

    A null source is treated as a separate source and sorts last. Null or empty text has size 0,
    and a source with no words is not sampled. Duplicate rows all count, and their copy counts
    differ by at most one. Null ids are treated like any other id, other columns are ignored, and
    empty input produces empty output. The result is deterministic for the same rows and ``seed``,
    regardless of row order or partitioning.
    """
    key = _document_key(id_column, text_column, source_column)
    sample = _sample_documents(
        documents, key, text_column, weights, share, max_repeats, seed, block_documents
    )
    expanded_df = _replicate_documents(
        sample.documents, "rows", sample.most_rows, block_documents
    )
    return expanded_df.select(
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        expr("(copies + number) DIV rows").alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
    block_documents: int = 16_384,
) -> DataFrame:
    """Return the sampled documents with all their columns, replicated according to ``plan_mix``.

    Rows with the same id, source and text count as one document, represented by any one of them.
    """
    key = _document_key(id_column, text_column, source_column)
    sample = _sample_documents(
        documents, key, text_column, weights, share, max_repeats, seed, block_documents
    )
    copy_counts_df = sample.documents.filter("copies > 0").select("key", "copies")
    sampled_df = join_one_row_per_key(documents, key, copy_counts_df)
    return _replicate_documents(
        sampled_df, "copies", sample.most_rows * max_repeats, block_documents
    ).select("row.*")


def _replicate_documents(
    documents: DataFrame, count_column: str, max_count: int, block_rows: int
) -> DataFrame:
    """Replicate each document by its ``count_column`` value, adding a zero-based ``number``.

    Counts above ``block_rows`` are split into blocks and repartitioned to avoid task skew.
    """
    start, end = lit(0), col(count_column)
    if max_count > block_rows:
        block_starts = sequence(start, end - 1, lit(block_rows))
        blocks_df = documents.withColumn("first", explode(block_starts))
        documents = repartition_by_keys(
            blocks_df, ["key", "first"], max_count // block_rows
        )
        start = col("first")
        end = least(col("first") + block_rows, end)
    return documents.withColumn("number", explode(sequence(start, end - 1)))


def _document_key(id_column: str, text_column: str, source_column: str) -> Column:
    return struct(
        column(id_column).cast("long").alias("doc_id"),
        column(source_column).cast("string").alias("source"),
        xxhash64(column(text_column)).alias("text_hash"),
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            [TokenizedTexts(texts[rows]).counts for rows in iter_text_slices(texts)]
        )
    )


def _sample_documents(
    documents: DataFrame,
    key: Column,
    text_column: str,
    weights: Weights,
    share: float,
    max_repeats: int,
    seed: int,
    block_documents: int,
) -> _SampleResult:
    """Return each distinct document with its count of input ``rows`` and total ``copies``."""
    if block_documents < 2 * cube.LANDING_UNITS:
        raise ValueError(
            f"a block must hold at least {2 * cube.LANDING_UNITS} documents"
        )
    size = arrow_udf(_count_words, "long")(column(text_column).cast("string"))
    units_df = (
        documents.select(key.alias("key"), size.alias("size"))
        .groupBy("key", "size")
        .count()
    )
    # Wrap the source in a struct to make the join key null-safe.
    stratum = struct("key.source")
    units_df = store(
        units_df.withColumnRenamed("count", "rows").withColumn("stratum", stratum),
        "mix",
    )
    sources_df = units_df.groupBy("stratum").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(count("*") / block_documents).alias("blocks"),
        F.max("rows").alias("most_rows"),
    )
    sources_df = materialize(_with_weights(store(sources_df, "mix-sources"), weights))
    num_sources, total_words, max_blocks, max_rows = sources_df.agg(
        count("*"), F.sum("source_size"), F.max("blocks"), F.max("most_rows")
    ).first()
    targets_df = _with_word_targets(
        sources_df.drop("most_rows"), share * (total_words or 0), max_repeats
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    expected_copies = least(sampling_rate, lit(max_repeats)) * col("rows")
    probs_df = units_df.join(
        broadcast_if_small(targets_df, num_sources), "stratum"
    ).withColumns(
        {
            "copies": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
            "seed": xxhash64("key", lit(seed)),
        }
    )
    rounded_df = _round_probabilities(
        probs_df, max_blocks or 1, block_documents // cube.LANDING_UNITS
    )
    copies = col("copies") + col("chance").cast("long")
    return _SampleResult(rounded_df.withColumn("copies", copies), max_rows or 0)


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if is_mapping:
        pairs = zip(weights, values)
        weights_df = create_small_df(
            sources_df.sparkSession, pairs, "source string, weight double"
        )
        weights_df = weights_df.select(struct("source").alias("stratum"), "weight")
        return sources_df.join(weights_df, "stratum", "left").fillna({"weight": 0.0})
    flagged_df = sources_df.withColumn("last", col("stratum.source").isNull())
    ranked_df = with_prefix_sums(flagged_df, ["last", "stratum"], {"rank": lit(1)})
    weight = get(lit(values), (col("rank") % len(values)).cast("int"))
    return ranked_df.select(*sources_df.columns, weight.alias("weight"))


def _with_word_targets(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` word count using weighted water-filling.

    The level (words per unit of weight) rises until uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", least(cap, level * weight))
        level = next_level


def _round_probabilities(
    units_df: DataFrame, max_blocks: int, blocks_per_pool: int
) -> DataFrame:
    """Round every ``chance`` to 0 or 1. A source's landing phase runs once it has one block."""
    decided_dfs = []
    while True:
        blocks_df = units_df.withColumn("block", pmod("seed", "blocks"))
        rounded_df = blocks_df.groupBy("stratum", "block").applyInArrow(
            _round_block_probabilities, units_df.schema
        )
        if max_blocks == 1:
            return union_by_name([*decided_dfs, rounded_df])
        rounded_df = store(rounded_df, "mix-flight")
        is_decided = col("chance").isin(0.0, 1.0)
        decided_dfs.append(rounded_df.filter(is_decided))
        units_df = rounded_df.filter(~is_decided).withColumns(
            {
                "blocks": ceil(col("blocks") / blocks_per_pool),
                "seed": xxhash64("seed"),
            }
        )
        max_blocks = -(-max_blocks // blocks_per_pool)


def _round_block_probabilities(block: pa.Table) -> pa.Table:
    # Balance large documents against each other first, so mostly small ones reach the landing phase.
    block = block.drop_columns("block").sort_by(
        [("size", "descending"), ("seed", "ascending")]
    )
    sizes = block["size"].to_numpy()
    probs = cube.run_flight_phase(
        block["chance"].to_numpy(), sizes, block["seed"].to_numpy()
    )
    if block["blocks"][0].as_py() == 1:
        probs = cube.run_landing_phase(probs, sizes)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )
