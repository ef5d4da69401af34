"""Helpers for sizing stages by input size and persisting intermediate tables to shared storage."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from demandcast.functions.columns import quoted
from demandcast.runtime import new_scratch_dir

MAX_ID = 2**63 - 1


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return col(quoted(name))


def sortable_id(name: str) -> Column:
    """Cast an id column to long, replacing nulls with ``MAX_ID`` so that they sort last."""
    return coalesce(column(name).cast("long"), lit(MAX_ID))


def hash128(*cols: Column | str) -> Column:
    """Return a 128-bit hash of ``cols``, usable as a compact join key in place of large values."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def unpack_rows(
    packed_df: DataFrame, result_columns: Mapping[str, Column]
) -> DataFrame:
    """Flatten the ``row`` struct into columns, adding or overwriting ``result_columns``.

    Operators nest the caller's columns in this struct to avoid name collisions with their own.
    """
    row = col("row")
    for name, value in result_columns.items():
        row = row.withField(quoted(name), value)
    return packed_df.select(row.alias("row")).select("row.*")


def join_one_row_per_key(
    df: DataFrame, join_key: Column, keys_df: DataFrame
) -> DataFrame:
    """Join ``keys_df`` to one arbitrary row of ``df`` per key, nested in a ``row`` struct."""
    # Matching the other side's key type exactly lets deduplication and the join share one shuffle.
    join_key = join_key.cast(keys_df.schema["key"].dataType)
    keyed_df = df.select(join_key.alias("key"), struct("*").alias("row"))
    return keyed_df.dropDuplicates(["key"]).join(keys_df, "key")


def nondeterministic_arrow_udf(
    func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that the optimiser cannot inline into a filter and evaluate twice."""
    return arrow_udf(func, return_type).asNondeterministic()


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, so that later passes can prune columns."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def estimate_partitions_by_size(df: DataFrame, partition_bytes: int) -> int:
    """Estimate the number of partitions of ``partition_bytes`` from the source tables' sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    tables = (node for node in nodes if "Relation" in node.nodeName())
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables)
    # Skip tables without statistics, which report a size of Long.MaxValue.
    return math.ceil(sum(size for size in sizes if size < MAX_ID) / partition_bytes)
