"""Near-duplicate vector detection using E8 lattice hashing, verified by cosine similarity.

Identical vectors are first deduplicated into one node. Only node IDs are shuffled to the lattice
cells, and vectors are joined in only for cells with a collision. Large cells are split into tiles
of bounded size. Each pair is counted only in the first hash table where it collides, so tiles can
emit link counts and a spanning forest without ever shuffling the list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from demandcast.llm.arrays import find_run_offsets, to_lists, to_matrix
from demandcast.llm.components import SpanningForest, with_component_leaders
from demandcast.llm.execution import column, hash128, estimate_partitions_by_size, store
from demandcast.llm.lattice import LatticeHash
from demandcast.runtime import join_skewed, repartition_by_keys

_NODE_BYTES_PER_TASK = 64 << 20
_HASH_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 1 << 18


def find_embedding_components(
    df: DataFrame,
    threshold: float,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    hashing: LatticeHash = LatticeHash(),
    tile_vectors: int = 512,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their hashes collide and their double-precision cosine similarity is at
    least ``threshold``. If ``label_column`` is set, their labels must also be equal and non-null.
    ``n_links`` counts the row's direct neighbours, ``component_id`` is the smallest ID in its
    component, and ``kept`` is true if that is the row's own ID.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked.
    Vectors of different lengths are not linked to each other. Duplicate rows are all returned and
    linked to each other. Null IDs sort last. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector, label = col("vector"), col("label")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    vectors_df = df.select(
        column(id_column).cast("long").alias("vec_id"),
        column(vector_column).alias("vector"),
        (column(label_column) if label_column else lit(0)).alias("label"),
    ).withColumn("content", when(is_valid, hash128(label, vector)))

    nodes_df = store(
        _build_hashed_nodes(vectors_df, hashing, threshold), "lattice-nodes"
    )
    verify = partial(_verify_tiles, threshold=threshold, tables=hashing.tables)
    edges_df = _assign_tiles(nodes_df, hashing, tile_vectors).mapInArrow(
        verify, "node long, root long, n long"
    )
    edges_df = store(edges_df, "lattice-links")
    components_df = with_component_leaders(
        nodes_df.select("node", "content", "copies", "vec_id"), edges_df, "vec_id"
    )
    components_df = components_df.join(
        edges_df.groupBy("node").agg(F.sum("n").alias("n")), "node", "left"
    )

    # Invalid rows bypass the join, since their null join key would skew them into one task.
    valid_df = vectors_df.filter("content IS NOT NULL").join(
        components_df.drop("vec_id"), "content"
    )
    valid_df = valid_df.selectExpr(
        "vec_id", "coalesce(n, 0) + copies - 1 AS n_links", "leader AS component_id"
    )
    result_df = valid_df.union(
        vectors_df.filter("content IS NULL").select("vec_id", lit(0), "vec_id")
    )
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _build_hashed_nodes(
    vectors_df: DataFrame, hashing: LatticeHash, threshold: float
) -> DataFrame:
    """Deduplicate valid vectors per label into nodes with a row count, minimum ID and cells."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            order = np.argsort(lengths, kind="stable")
            offsets = find_run_offsets(
                lengths[order], np.arange(len(order)) // _HASH_BATCH_SIZE
            )
            for start, end in pairwise(offsets):
                chunk = batch.take(order[start:end])
                cells = hashing.cells(_normalize_vectors(chunk["vector"]), threshold)
                scoped_cells = (
                    cells.reshape(end - start, -1) ^ chunk["scope"].to_numpy()[:, None]
                )
                yield chunk.append_column("cells", to_lists(scoped_cells))

    valid_df = vectors_df.filter("content IS NOT NULL")
    distinct_df = valid_df.groupBy(
        "content", xxhash64("label").alias("scope"), "vector"
    ).agg(count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    hashed_df = distinct_df.mapInArrow(
        add_cells, f"{distinct_df.schema.toDDL()}, cells array<long>"
    )
    return hashed_df.withColumn("node", monotonically_increasing_id())


def _assign_tiles(
    nodes_df: DataFrame, hashing: LatticeHash, tile_vectors: int
) -> DataFrame:
    """Assign nodes in candidate cells to tiles, sorted by cell and tile within each partition.

    A candidate cell has multiple nodes and is the primary (nearest) cell of at least one. Its
    nodes are split into blocks (``part``), and each pair of blocks forms a tile.
    """
    probes_df = nodes_df.select("node", posexplode("cells").alias("slot", "cell"))
    cell_stats_df = probes_df.groupBy("cell").agg(
        count("*").alias("visits"),
        F.min(col("slot") % (hashing.probes + 1)).alias("nearest"),
    )
    num_blocks = ceil(col("visits") / tile_vectors).alias("parts")
    candidate_cells_df = cell_stats_df.filter("visits > 1 AND nearest = 0").select(
        "cell", num_blocks
    )
    vectors_df = nodes_df.select("node", "copies", "vector", "cells")
    candidates_df = join_skewed(probes_df, candidate_cells_df, "cell").join(
        vectors_df, "node"
    )
    replicated_df = candidates_df.select(
        "*",
        pmod(xxhash64("node"), "parts").alias("part"),
        explode(sequence(lit(0), col("parts") - 1)).alias("other"),
    )
    tile_id = least("part", "other") * col("parts") + greatest("part", "other")
    tiles_df = replicated_df.withColumn("tile", tile_id).drop("parts")
    num_partitions = estimate_partitions_by_size(nodes_df, _NODE_BYTES_PER_TASK)
    return repartition_by_keys(
        tiles_df, ["cell", "tile"], num_partitions
    ).sortWithinPartitions("cell", "tile", "part")


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float, tables: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, yielding spanning forest edges and partial link counts per node."""
    for batch in _rebatch_by_tile(batches):
        node_ids = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        cells = to_matrix(batch["cells"]).reshape(batch.num_rows, tables, -1)
        table_ids, probe_ranks = np.divmod(batch["slot"].to_numpy(), cells.shape[2])
        link_counts = np.zeros(batch.num_rows, np.int64)
        forest = SpanningForest()
        for queries, targets in _find_similar_pairs(batch, probe_ranks == 0, threshold):
            queries, targets = _deduplicate_pairs(
                queries, targets, node_ids, table_ids, cells
            )
            np.add.at(link_counts, queries, copies[targets])
            np.add.at(link_counts, targets, copies[queries])
            forest.add(node_ids[queries], node_ids[targets])
        stars = forest.stars()
        linked = np.flatnonzero(link_counts)
        yield from stars.append_column(
            "n", [np.zeros(stars.num_rows, np.int64)]
        ).to_batches()
        yield pa.record_batch(
            {
                "node": node_ids[linked],
                "root": node_ids[linked],
                "n": link_counts[linked],
            }
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no tile is split across batches."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        last_tile_start = find_run_offsets(
            batch["cell"].to_numpy(), batch["tile"].to_numpy()
        )[-2]
        remainder = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from remainder


def _find_similar_pairs(
    batch: pa.RecordBatch, is_primary: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (query, target) row indices with cosine similarity at least ``threshold``.

    A query's targets are the rows in its tile's opposite block that are in their primary cell.
    """
    unit_vectors = _normalize_vectors(batch["vector"])
    cell, tile, block, other_block = (
        batch[name].to_numpy() for name in ("cell", "tile", "part", "other")
    )
    tile_offsets = find_run_offsets(cell, tile)
    block_offsets = find_run_offsets(cell, tile, block)
    pairs = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for (start, end), next_tile in zip(
        pairwise(block_offsets), np.searchsorted(tile_offsets, block_offsets, "right")
    ):
        tile_slice = slice(tile_offsets[next_tile - 1], tile_offsets[next_tile])
        candidates = tile_slice.start + np.flatnonzero(
            is_primary[tile_slice] & (block[tile_slice] == other_block[start])
        )
        queries, targets = np.nonzero(
            unit_vectors[start:end] @ unit_vectors[candidates].T >= threshold
        )
        pairs.append(np.array([start + queries, candidates[targets]]))
        num_buffered += len(queries)
        if num_buffered > _PAIR_BATCH_SIZE:
            yield np.concatenate(pairs, axis=1)
            pairs, num_buffered = pairs[:1], 0
    yield np.concatenate(pairs, axis=1)


def _deduplicate_pairs(
    queries: np.ndarray,
    targets: np.ndarray,
    node_ids: np.ndarray,
    table_ids: np.ndarray,
    cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier hash table.

    If two nodes probe each other's primary cell, keep the pair whose query has the smaller node ID.
    """

    def probes_hit(
        src: np.ndarray, dst: np.ndarray, table_id: np.ndarray | int
    ) -> np.ndarray:
        return (cells[src, table_id] == cells[dst, table_id, :1]).any(axis=1)

    for prior_table in range(cells.shape[1] - 1):
        collided = probes_hit(queries, targets, prior_table) | probes_hit(
            targets, queries, prior_table
        )
        is_new = ~collided | (table_ids[queries] <= prior_table)
        queries = queries[is_new]
        targets = targets[is_new]
    is_canonical = (node_ids[queries] < node_ids[targets]) | ~probes_hit(
        targets, queries, table_ids[queries]
    )
    return queries[is_canonical], targets[is_canonical]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors, first scaling by a power of two to avoid overflow and underflow."""
    matrix = to_matrix(vectors).astype(float)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
