"""Near-duplicate detection using SimHash and a hierarchical index in Gray code order.

Identical fingerprints are first deduplicated into one node, so exact copies add no search cost. The
distinct fingerprints are range-partitioned into pages by Gray rank. The upper index levels, built
on each page's common bits, route a fingerprint to the pages that may contain a neighbour, and each
page's task builds the lower levels. The search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, bit_or, col, struct, xxhash64

from demandcast.llm.arrays import (
    from_binary,
    concat_ranges,
    find_run_offsets,
    to_binary,
)
from demandcast.llm.components import (
    EDGE_SCHEMA,
    SpanningForest,
    with_component_leaders,
)
from demandcast.llm.execution import column, join_one_row_per_key, sortable_id, store
from demandcast.llm.gray_index import GrayIndex, gray_code, gray_rank
from demandcast.llm.hashing import hash_stretches
from demandcast.llm.ordering import search_sorted, compute_range_bounds
from demandcast.llm.words import TokenizedTexts, build_lowercase_table, split_batches
from demandcast.runtime import repartition_by_keys, ensure_parallelism

SHINGLE_SEED = 42
PAGE_FINGERPRINTS = 1 << 17


def find_simhash_components(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. A text shorter than a shingle
    is treated as one shingle. A null or empty text has fingerprint zero and is matched normally.
    All rows are returned, including duplicates. Null ids sort last. Other columns are ignored,
    and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(
        documents, id_column, text_column, shingle_words
    )
    return fingerprints.join(
        _find_component_leaders(fingerprints, max_distance).drop("key"), "node"
    ).select("key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_simhash_components``.

    The row with the smallest id is kept, with ties broken by the smallest text hash.
    """
    fingerprints = _compute_fingerprints(
        documents, id_column, text_column, shingle_words
    )
    leader_keys = (
        _find_component_leaders(fingerprints, max_distance)
        .filter(col("key") == col("leader"))
        .select("key")
    )
    return join_one_row_per_key(
        documents, _document_key(id_column, text_column), leader_keys
    ).select("row.*")


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, fingerprints_per_page: int = PAGE_FINGERPRINTS
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``nodes`` is a materialized table of distinct ``fingerprint`` values with their Gray rank as
    ``node``. Only one bit pattern per page is collected to the driver, for at most
    ``ordering.MAX_RANGES`` pages.
    """
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    bounds = compute_range_bounds(
        nodes, col("node"), fingerprints_per_page, parallelism
    )
    page_stats = nodes.groupBy(search_sorted(col("node"), bounds).alias("page")).agg(
        F.min("node"), F.max("node"), bit_and("fingerprint"), bit_or("fingerprint")
    )
    pages = np.array(sorted(page_stats.drop("page").collect()), np.int64).reshape(-1, 4)
    min_ranks, max_ranks, and_bits, or_bits = pages.T

    def route_to_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upper_index = GrayIndex(
                and_bits.astype(np.uint64), ~(and_bits ^ or_bits).astype(np.uint64)
            )
            ranks = batch["node"].to_numpy()
            matches = upper_index.search(
                gray_code(ranks), max_distance, np.searchsorted(max_ranks, ranks)
            )
            query_idx, page_ids = np.concatenate(list(matches), axis=1)
            page_order = np.argsort(page_ids)
            run_offsets = find_run_offsets(page_ids[page_order])
            query_ranks = to_binary(ranks[query_idx[page_order]], run_offsets)
            yield pa.record_batch(
                {"page": page_ids[page_order[run_offsets[:-1]]], "ranks": query_ranks}
            )

    def search_page(queries: pa.Table) -> pa.Table:
        ranks = np.sort(from_binary(queries["ranks"].combine_chunks(), np.int64)[0])
        page_ranks = ranks[ranks >= min_ranks[queries["page"][0].as_py()]]
        index = GrayIndex(gray_code(page_ranks))
        forest = SpanningForest()
        search_starts = np.searchsorted(page_ranks, ranks, "right")
        for query_idx, match_idx in index.search(
            gray_code(ranks), max_distance, search_starts
        ):
            forest.add(ranks[query_idx], page_ranks[match_idx])
        return forest.stars()

    routed = nodes.select("node").mapInArrow(route_to_pages, "page long, ranks binary")
    return (
        repartition_by_keys(routed, ["page"], len(pages))
        .groupBy("page")
        .applyInArrow(search_page, EDGE_SCHEMA)
    )


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's fingerprint from the bits set in over half of its shingle hashes."""
    words = TokenizedTexts(texts, build_lowercase_table())
    normalized, word_starts = words.single_spaced()

    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    first_word_idx = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(shingle_widths, shingle_counts)] - 1
    hashes = hash_stretches(normalized, starts, ends - starts, SHINGLE_SEED)

    # Counting each byte's values per text is much cheaper than unpacking every hash into bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")


def _document_key(id_column: str, text_column: str) -> Column:
    return struct(
        sortable_id(id_column).alias("order"),
        xxhash64(column(text_column)).alias("text_hash"),
        column(id_column).cast("long").alias("doc_id"),
    )


def _compute_fingerprints(
    documents: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = simhash(batch["text"], shingle_words)
            columns = {
                "key": batch["key"],
                "fingerprint": fingerprints,
                "node": gray_rank(fingerprints),
            }
            yield pa.record_batch(columns)

    texts = documents.select(
        _document_key(id_column, text_column).alias("key"),
        column(text_column).cast("string").alias("text"),
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint long, node long"
    return store(
        ensure_parallelism(texts).mapInArrow(fingerprint_batches, schema),
        "fingerprints",
    )


def _find_component_leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's minimum ``key`` and the minimum key of its component."""
    nodes = store(
        fingerprints.groupBy("node", "fingerprint").agg(F.min("key").alias("key")),
        "distinct",
    )
    return with_component_leaders(
        nodes.drop("fingerprint"), find_hamming_edges(nodes, max_distance), "key"
    )
