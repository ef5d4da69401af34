"""SparkSession setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000
CONCURRENT_JOBS = 6

# Default configuration for sessions created by this library.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Wide tables generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites costs several JVM round trips per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Performance settings that do not affect results, so they also apply to caller-provided sessions.
TUNING_DEFAULTS = {
    # The JVM does not JIT-compile larger methods; whole-stage codegen for 80 columns exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Allow identical stages in different queries to reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}


@dataclass(frozen=True)
class RunContext:
    """Run ID and timestamp attached to all output of a single invocation."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    time: datetime = field(default_factory=lambda: datetime.now(UTC))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Jobs also accept any existing session."""
    builder = SparkSession.builder.appName("demandcast")
    if master:
        builder = builder.master(master)
    return tune_session(
        builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_DEFAULTS`` without overriding values already set on the session."""
    for setting, value in TUNING_DEFAULTS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if shared_dir and not (
        current_dir and urlsplit(shared_dir).path.rstrip("/") in current_dir
    ):
        sc.setCheckpointDir(shared_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="demandcast-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_tasks: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before a stage that is expensive relative to its input size.

    Adaptive query execution (AQE) sizes tasks by shuffle bytes and would coalesce such a stage
    into a few partitions. The partition count is the maximum of ``min_tasks``, the default
    parallelism and ``spark.sql.shuffle.partitions`` (if explicitly set).
    """
    if not keys:
        return df
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return df.repartition(
        max(min_tasks, configured, spark.sparkContext.defaultParallelism), *keys
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch input for expensive per-row work if it has too few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is small enough."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` that was aggregated by the join key.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffles,
    so the lookup is rebalanced instead of reusing the partitioning from its aggregation.
    """
    return df.join(lookup_df.hint("rebalance"), join_keys, how)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as a model's per-iteration losses."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
