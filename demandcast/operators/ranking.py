"""Exact top rows, ranks and quantiles that avoid shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct, when

from demandcast.runtime import materialize


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window over the whole partition, sharing one sort with its other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_by``.

    Spark keeps each task's top row per group before the shuffle, so skewed groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows`` to a table of row counts (``rows``) per value.

    Each group is processed by a single task, so this suits low-cardinality values, such as whole
    hours. ``compute_value_distribution`` has no such limit.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    return histogram.withColumns(
        {
            "rows_before": F.sum("rows").over(cumulative_window(window)) - col("rows"),
            "group_rows": F.sum("rows").over(unbounded_window(window)),
        }
    )


def compute_value_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``rows``, ``rows_before`` and ``group_rows`` per group and distinct non-null value.

    Rows are first counted per value, then range-partitioned into roughly equal partitions.
    Cumulative counts are computed within each partition and offset by the totals of the
    preceding ones. ``extra_aggs`` are additional aggregates over each value's rows.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("rows"), *extra_aggs)
        .repartitionByRange(*keys, value_col)
        .withColumn("_range", struct(*keys, spark_partition_id().alias("_number")))
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    histogram = materialize(histogram)
    range_sizes = histogram.groupBy(*keys, "_range").agg(F.sum("rows").alias("rows"))
    offsets = with_cumulative_counts(range_sizes, keys, "_range").select(
        "_range", col("rows_before").alias("_offset"), "group_rows"
    )
    local_counts = with_cumulative_counts(histogram, ["_range"], value_col).drop(
        "group_rows"
    )
    rows_before = col("_offset") + col("rows_before")
    distribution = local_counts.join(offsets, "_range").withColumn(
        "rows_before", rows_before
    )
    return distribution.drop("_range", "_offset")


def quantile(value_col: str, fraction: Fraction) -> Column:
    """Aggregate a cumulative distribution to its ceil(fraction * n)-th smallest value."""
    running_count = col("rows_before") + col("rows")
    meets_rank = (
        running_count * fraction.denominator >= col("group_rows") * fraction.numerator
    )
    return F.min(when(meets_rank, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate a cumulative distribution to its median, averaging the middle two if n is even."""
    above_half = (col("rows_before") + col("rows")) * 2 > col("group_rows")
    return (
        quantile(value_col, Fraction(1, 2)) + F.min(when(above_half, col(value_col)))
    ) / 2
