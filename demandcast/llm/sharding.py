"""Partition rows into contiguous shards, minimizing the largest shard without splitting groups.

Spark sorts the groups and computes each group's start offset. A binary search then finds the
smallest capacity at which a greedy pass fits within the requested number of shards. That pass only
looks up the group boundaries adjacent to a position, so it reads just a page directory and the few
boundary pages around the split points: about ``sqrt(rows * shards)`` values each.

Only built-in DataFrame functions run on the executors.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from demandcast.llm.execution import store, unpack_rows
from demandcast.llm.ordering import array_literal, search_sorted, with_prefix_sums
from demandcast.runtime import join_skewed

MIN_PAGE_ROWS = 128


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within each shard.

    Rows with the same ``group_key``, including null, stay together. Groups are ordered by their
    minimum ``sort_key``, nulls last, with ties broken by ``group_key``. The split minimizes the
    largest shard by ``size`` for that ordering. A group that exceeds the capacity gets its own
    shard so it does not skew the others. A null or non-positive size counts as 1, and duplicate
    rows each get a slot. If there are fewer groups than shards, the trailing shards are empty.
    Empty input produces empty output.

    All columns are materialized and shuffled, so pass ids and digests rather than full texts.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    positioned_df = _with_cumulative_offsets(df, size, group_key, sort_key)
    boundaries = _PagedBoundaries(
        positioned_df,
        max(MIN_PAGE_ROWS, math.isqrt(positioned_df.count() // num_shards)),
    )
    splits = _find_optimal_splits(boundaries, num_shards)
    first_ranks = array_literal([0, *map(boundaries.rows_before, splits)])
    sharded_df = positioned_df.withColumn(
        "shard", search_sorted(col("position"), splits)
    )
    slot = col("rank") - get(first_ranks, col("shard"))
    return unpack_rows(sharded_df, {"shard": col("shard"), "slot": slot})


def _with_cumulative_offsets(
    df: DataFrame, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add the total size and count of preceding rows, plus the group size on its first row."""
    members_df = df.select(
        struct("*").alias("row"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        struct(group_key.alias("value")).alias("group"),
        struct(sort_key.isNull().alias("last"), sort_key.alias("value")).alias("order"),
        monotonically_increasing_id().alias("serial"),
    )
    members_df = store(members_df, "shard-members")
    groups_df = members_df.groupBy("group").agg(
        F.min(struct("order", "serial")).alias("first"),
        F.sum("size").alias("group_size"),
    )
    joined_df = join_skewed(members_df, groups_df, "group").select(
        *members_df.columns,
        col("first.order").alias("group_order"),
        when(col("first.serial") == col("serial"), col("group_size")).alias(
            "group_size"
        ),
    )
    positioned_df = with_prefix_sums(
        store(joined_df, "shard-order"),
        ["group_order", "group", "order", "serial"],
        {"position": col("size"), "rank": lit(1)},
    )
    return store(
        positioned_df.select("row", "position", "rank", "group_size"), "shard-positions"
    )


class _PagedBoundaries:
    """Index of group start offsets, loaded to the driver in pages.

    Lookups in an unloaded page treat every position as a boundary and add the page to ``guessed``.
    """

    def __init__(self, positioned_df: DataFrame, rows_per_page: int):
        starts_df = positioned_df.filter(col("group_size").isNotNull())
        self._starts = starts_df.withColumn("page", expr(f"rank DIV {rows_per_page}"))
        directory_df = self._starts.groupBy("page").agg(
            F.min("position").alias("start"),
            F.max(col("position") + col("group_size")).alias("end"),
            F.max("group_size").alias("largest"),
        )
        self._pages = sorted(directory_df.collect())
        self._page_starts = [page.start for page in self._pages]
        self._open: dict[int, list[int]] = {}
        self._ranks: dict[int, int] = {}
        self.guessed: set[int] = set()
        self.total = self._pages[-1].end if self._pages else 0

    def pages_of_largest_groups(self, count: int) -> list[int]:
        by_size = sorted(
            range(len(self._pages)), key=lambda index: -self._pages[index].largest
        )
        return by_size[:count]

    def open(self, indices: Iterable[int]) -> None:
        unloaded = (index for index in set(indices) - self._open.keys() if index >= 0)
        page_to_index = {
            self._pages[index].page: index
            for index in unloaded
            if index < len(self._pages)
        }
        starts_df = self._starts.filter(col("page").isin(list(page_to_index)))
        for page, position, rank in sorted(
            starts_df.select("page", "position", "rank").collect()
        ):
            self._open.setdefault(page_to_index[page], []).append(position)
            self._ranks[position] = rank
        for index in page_to_index.values():
            self._open[index].append(self._pages[index].end)

    def rows_before(self, boundary: int) -> int:
        return self._ranks[boundary]

    def around(self, position: int) -> tuple[int, int]:
        """Return the nearest boundaries at or below, and at or above, ``position``."""
        if not 0 < position < self.total:
            clamped = max(0, min(position, self.total))
            return clamped, clamped
        index = bisect_right(self._page_starts, position) - 1
        if index not in self._open:
            self.guessed.add(index)
            return position, position
        page = self._open[index]
        return page[bisect_right(page, position) - 1], page[bisect_left(page, position)]

    def fill_forward(self, start: int, capacity: int) -> int:
        """Return the end of a shard filled greedily from ``start`` with at least one group."""
        end = self.around(start + capacity)[0]
        return end if end > start else self.around(start + 1)[1]

    def fill_backward(self, end: int, capacity: int) -> int:
        """Return the start of a shard filled greedily back from ``end`` with at least one group."""
        start = self.around(end - capacity)[1]
        return start if start < end else self.around(end - 1)[0]


def _find_optimal_splits(boundaries: _PagedBoundaries, num_shards: int) -> list[int]:
    """Return the start offset of every shard after the first.

    Unloaded pages can only make the feasibility check optimistic, so the smallest capacity that
    passes it is the true optimum once its splits touch no unloaded page.
    """
    boundaries.open(boundaries.pages_of_largest_groups(num_shards))
    while True:
        capacities = range(boundaries.total + 1)
        capacity = bisect_left(
            capacities,
            True,
            key=lambda candidate: _is_feasible_capacity(
                boundaries, num_shards, candidate
            ),
        )
        boundaries.guessed.clear()
        splits = _find_balanced_splits(boundaries, num_shards, capacity)
        for split in splits:
            boundaries.around(split)
        if not boundaries.guessed:
            return splits
        boundaries.open(
            index + step for index in boundaries.guessed for step in (-1, 0, 1)
        )


def _is_feasible_capacity(
    boundaries: _PagedBoundaries, num_shards: int, capacity: int
) -> bool:
    position = 0
    for _ in range(num_shards):
        position = boundaries.fill_forward(position, capacity)
    return position == boundaries.total


def _find_balanced_splits(
    boundaries: _PagedBoundaries, num_shards: int, capacity: int
) -> list[int]:
    """Split within a feasible capacity, spreading slack so the last shard is not underfilled."""
    earliest_starts = [boundaries.total]
    for _ in range(num_shards - 1):
        earliest_starts.append(boundaries.fill_backward(earliest_starts[-1], capacity))
    splits, start = [], 0
    for remaining_shards in range(num_shards, 1, -1):
        target = start + max(1, (boundaries.total - start) // remaining_shards)
        below, above = boundaries.around(target)
        nearest = below if below > start and target - below <= above - target else above
        start = min(
            max(nearest, earliest_starts[remaining_shards - 1]),
            boundaries.fill_forward(start, capacity),
        )
        if start == boundaries.total:
            break
        splits.append(start)
    return splits
