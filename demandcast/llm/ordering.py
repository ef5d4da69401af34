"""Running totals over a whole table in a given order, with built-in functions only."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from demandcast.llm.execution import get_shuffle_partitions

MAX_RANGES = 1 << 16
ROWS_PER_RANGE = 250_000
# Ranges are dealt to tasks by their hash, which evens out only if each task gets several.
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16


def array_literal(values: Sequence, element: DataType = LongType()) -> Column:
    """A constant array, handed to the JVM in one call however long it is."""
    return from_json(lit(json.dumps(list(values))), ArrayType(element))


def search_sorted(
    key: Column, bounds: Sequence, element: DataType = LongType()
) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, found by binary search."""
    if not bounds:
        return lit(0)
    array = array_literal(bounds, element)

    def advance(found: Column, step: Column) -> Column:
        return when(get(array, found + step - 1) <= key, found + step).otherwise(found)

    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def with_prefix_sums(
    rows: DataFrame, order: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add, under each name of ``amounts``, the sum of that integer over all earlier rows.

    The order is cut into ranges. One sum per range is collected, and the rest is a window within
    each range. ``rows`` are read several times and so should be stored. Rows that tie on ``order``
    share a range, so it should end in a column that tells them apart.
    """
    key = struct(*order)
    least_ranges = RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    bounds = compute_range_bounds(rows, key, ROWS_PER_RANGE, least_ranges)
    ranged = rows.withColumn(
        "_range", search_sorted(key, bounds, rows.select(*order).schema)
    )
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    of_range = {
        row["_range"]: row for row in ranged.groupBy("_range").agg(*sums).collect()
    }

    so_far = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name, amount in amounts.items():
        sizes = (
            of_range[index][name] if index in of_range else 0
            for index in range(len(bounds))
        )
        before_range = get(array_literal(accumulate(sizes, initial=0)), col("_range"))
        totals[name] = before_range + F.sum(amount).over(so_far) - amount
    return ranged.withColumns(totals).drop("_range")


def compute_range_bounds(
    rows: DataFrame, key: Column, rows_per_range: int, least_ranges: int
) -> list:
    """Ascending keys that cut ``rows`` into at most ``MAX_RANGES`` ranges of similar size."""
    count = rows.count()
    wanted = max(least_ranges, count // rows_per_range)
    one_in = count // (SAMPLES_PER_RANGE * min(wanted, MAX_RANGES)) + 1
    sample = rows.filter(pmod(xxhash64(key), lit(one_in)) == 0)
    ascending = sort_array(collect_list(key))
    spaced = F.filter(ascending, lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0)
    return json.loads(sample.agg(to_json(spaced)).first()[0])
