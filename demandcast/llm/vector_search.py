"""Exact search for the largest inner products, in a forest of M-trees stored as a table of pages.

Vectors are dealt evenly to trees of bounded size, whatever their values. Queries are dealt to
blocks, each block searches each tree, and the trees' best are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
)
from pyspark.sql.types import IntegralType

from demandcast.llm.arrays import lengths_to_offsets, to_lists, to_matrix
from demandcast.llm.execution import column, store
from demandcast.llm.mtree import Page, TopKSearch, MTree, build_tree

COMPONENTS_PER_TASK = 1 << 21
_QUERY_BATCH_SIZE = 1024


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components_per_tree: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """The pages of M-trees over all usable vectors. It may be saved like any other table.

    A row takes no part if its id or vector is null, a component is null or not finite, or its
    squared length overflows: a long for integer components, and a double for others.
    """
    rows, trees = _assign_partitions(
        _filter_valid_vectors(vectors, id_column, vector_column),
        components_per_tree,
        True,
    )
    vector = rows.schema["vector"].dataType.simpleString()
    pages = (
        "tree int, page int, sphere double, leaf boolean, targets array<long>, "
        f"vectors array<{vector}>, parent_distances array<double>, radii array<double>"
    )
    by_tree = rows.repartitionById(trees, col("part")).groupBy("part")
    return store(by_tree.applyInArrow(_to_pages, pages), "m-trees")


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = False,
    components_per_block: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Each query's ``k`` largest inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller id, and a query gets fewer rows if there are fewer vectors. Scores are
    longs if both sides are integers. Shorter vectors count as padded with zeros. Queries that
    ``build_index`` would leave out get no rows, a repeated query is answered once, and a repeated
    indexed row can be found twice. Other columns are ignored, and an empty side gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    asked = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    asked, blocks = _assign_partitions(asked, components_per_block, False)
    trees = 1 + (index.agg(F.max("tree")).first()[0] or 0)
    types = (
        asked.schema["vector"].dataType,
        index.schema["vectors"].dataType.elementType,
    )
    whole = all(isinstance(vector.elementType, IntegralType) for vector in types)

    def search(pages: pa.Table, block: pa.Table) -> pa.Table:
        if not pages.num_rows or not block.num_rows:
            return pa.table({})
        return pa.concat_tables(_search_tree(pages, block, k, exclude_own_id))

    def to_each(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def by_task(rows: DataFrame) -> GroupedData:
        numbered = rows.withColumn("task", col("tree") * blocks + col("part"))
        return numbered.repartitionById(trees * blocks, col("task")).groupBy("task")

    pages = by_task(index.withColumn("part", to_each(blocks)))
    asked = by_task(asked.withColumn("tree", to_each(trees)))
    schema = f"serial long, query_id long, vec_id long, score {'long' if whole else 'double'}"
    found = pages.cogroup(asked).applyInArrow(search, schema)
    rank = row_number().over(
        Window.partitionBy("serial").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = column(vector_column)
    whole = isinstance(rows.select(vector).schema[0].dataType.elementType, IntegralType)
    rows = rows.select(
        column(id_column).cast("long").alias("id"),
        vector.cast("array<long>" if whole else "array<double>").alias("vector"),
    )
    # A null component makes this null, and NaN counts as larger than any number.
    square = aggregate(
        "vector", lit(0.0), lambda total, value: total + value * 1.0 * value
    )
    return rows.filter(col("id").isNotNull() & (square < (2.0**63 if whole else 1e300)))


def _assign_partitions(
    rows: DataFrame, components_per_part: int, fill_cores: bool
) -> tuple[DataFrame, int]:
    """``rows`` with a ``serial`` and the ``part`` that it falls to, and the number of parts."""
    rows = store(rows.withColumn("serial", monotonically_increasing_id()), "vectors")
    components = rows.agg(F.sum(size("vector") + 1)).first()[0] or 0
    least = rows.sparkSession.sparkContext.defaultParallelism if fill_cores else 1
    parts = max(least, math.ceil(components / components_per_part))
    return rows.withColumn("part", pmod(F.hash("serial"), lit(parts))), parts


def _to_pages(rows: pa.Table) -> pa.Table:
    tree = build_tree(rows["id"].to_numpy(), to_matrix(rows["vector"]))
    leaf, *entries = zip(*tree.pages)
    offsets = lengths_to_offsets([len(page.targets) for page in tree.pages]).astype(
        np.int32
    )
    columns = {
        "tree": pa.repeat(rows["part"][0], len(leaf)),
        "page": np.arange(len(leaf), dtype=np.int32),
        "sphere": np.full(len(leaf), tree.sphere),
        "leaf": list(leaf),
    }
    for name, values in zip(Page._fields[1:], map(np.concatenate, entries)):
        flat = to_lists(values) if name == "vectors" else values
        columns[name] = pa.ListArray.from_arrays(offsets, flat)
    return pa.table(columns)


def _from_pages(pages: pa.Table, least_width: int) -> MTree:
    pages = pages.sort_by("page")
    cuts = lengths_to_offsets(
        pages["targets"].combine_chunks().value_lengths().to_numpy()
    )[1:-1]
    entries = []
    for name in Page._fields[1:]:
        flat = pages[name].combine_chunks().flatten()
        values = to_matrix(flat, least_width) if name == "vectors" else flat.to_numpy()
        entries.append(np.split(values, cuts))
    return MTree(
        list(map(Page, pages["leaf"].to_pylist(), *entries)), pages["sphere"][0].as_py()
    )


def _search_tree(
    pages: pa.Table, block: pa.Table, k: int, exclude_own_id: bool
) -> list[pa.Table]:
    tree = _from_pages(pages, to_matrix(block["vector"]).shape[1])
    answers = []
    for some in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        queries = to_matrix(some["vector"], tree.pages[-1].vectors.shape[1])
        own_ids = some["id"].to_numpy() if exclude_own_id else None
        query, ids, scores = TopKSearch(tree, queries, k, own_ids).run()
        asking = {
            "serial": some["serial"].take(query),
            "query_id": some["id"].take(query),
        }
        answers.append(pa.table({**asking, "vec_id": ids, "score": scores}))
    return answers
