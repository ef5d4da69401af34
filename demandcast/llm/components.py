"""Distributed connected components for graphs of any size.

In each iteration, tasks contract bounded partitions of the graph to stars, then a join redirects
every edge to its root's root (pointer jumping). This alternation follows Kiveris et al.,
"Connected components in MapReduce and beyond" (2014). Edges are partitioned by their larger
endpoint, so the centre of a large star does not cause task skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, pmod, xxhash64

from demandcast.llm.execution import store
from demandcast.runtime import join_skewed

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1 << 20


class SpanningForest:
    """Accumulates edges within a task, compacting them while preserving connectivity."""

    def __init__(self):
        self._links = [np.empty((2, 0), np.int64)]
        self._added = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self._links.append(np.stack([left, right]))
        self._added += len(left)
        if self._added > max(EDGES_PER_TASK // 4, self._links[0].shape[1]):
            self._reduce()

    def stars(self) -> pa.Table:
        """Return each non-root node with its ``root``, the smallest node in its component."""
        self._reduce()
        return pa.table(list(self._links[0]), names=["node", "root"])

    def _reduce(self) -> None:
        nodes, endpoints = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        roots = nodes[parent]
        self._links, self._added = [np.stack([nodes, roots])[:, nodes != roots]], 0


def find_component_roots(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root node to the smallest node in its connected component.

    ``links`` holds undirected edges between ``node`` and ``root``.
    """
    larger = greatest("node", "root")
    smaller = least("node", "root")
    links = links.filter("node != root").select(
        larger.alias("node"), smaller.alias("root")
    )
    while True:
        links = store(links.distinct(), "links")
        num_partitions = max(1, math.ceil(links.count() / links_per_task))
        partitioned_df = links.withColumn(
            "part", pmod(xxhash64("node"), lit(num_partitions))
        )
        stars_df = store(
            partitioned_df.groupBy("part").applyInArrow(_to_star_edges, EDGE_SCHEMA),
            "stars",
        )
        if num_partitions == 1:
            return stars_df
        parents_df = stars_df.groupBy("node").agg(
            F.min("root").alias("least"), F.max("root").alias("most")
        )
        grandparents_df = join_skewed(
            stars_df, parents_df.withColumnRenamed("node", "root"), "root", "left"
        )
        if (
            parents_df.filter("least != most").isEmpty()
            and grandparents_df.filter("least IS NOT NULL").isEmpty()
        ):
            return stars_df.distinct()
        links = grandparents_df.select("node", coalesce("least", "root").alias("root"))


def with_component_leaders(
    nodes_df: DataFrame, links: DataFrame, value_column: str
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``value_column`` in each node's component."""
    components_df = nodes_df.join(find_component_roots(links), "node", "left")
    components_df = components_df.withColumn("root", coalesce("root", "node"))
    leaders_df = components_df.groupBy("root").agg(F.min(value_column).alias("leader"))
    return join_skewed(components_df, leaders_df, "root").drop("root")


def _to_star_edges(links: pa.Table) -> pa.Table:
    forest = SpanningForest()
    forest.add(links["node"].to_numpy(), links["root"].to_numpy())
    return forest.stars()
