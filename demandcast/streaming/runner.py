"""Helpers for running checkpointed streaming queries that write to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from demandcast.sources.warehouse import StoredTable, Warehouse

_LAST_BATCH_KEY = "stream_batch"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and version retention settings for a streaming query.

    Without an ``interval``, the query processes all available files and stops. With one, such
    as ``"5 minutes"``, it polls for new files until stopped. The query retains only the latest
    ``keep_versions`` of the table versions it writes; set this high enough to cover the slowest
    reader.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    keep_versions: int = 12


def get_last_batch_id(table: StoredTable) -> int:
    """Return the ID of the last batch merged into ``table``, or -1 if there is none."""
    return table.notes.get(_LAST_BATCH_KEY, -1)


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether a micro-batch has already been merged into ``table``."""
    last_batch_id = get_last_batch_id(table)
    # Spark only replays the last batch, so an earlier ID means the checkpoint was lost.
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.name} is ahead of its stream's checkpoint; use a new target"
        )
    return batch_id == last_batch_id


def build_batch_metadata(batch_id: int) -> dict:
    """Build the commit metadata that ``is_batch_applied`` uses to detect a replayed batch."""
    return {_LAST_BATCH_KEY: batch_id}


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply: Callable[[DataFrame, int], None],
    pacing: TriggerConfig,
) -> None:
    """Call ``apply(batch_df, batch_id)`` per micro-batch. A restart may replay the last batch."""

    def apply_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        apply(batch_df, batch_id)
        warehouse.discard_superseded(pacing.keep_versions)

    _run_streaming_query(
        stream.writeStream.foreachBatch(apply_and_clean_up), warehouse, name, pacing
    )


def append_to_table(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a stream to a warehouse table exactly once and return the full table."""
    table = warehouse.table(name)
    table.ensure(stream.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            table.append(batch_df, build_batch_metadata(batch_id))

    for_each_batch(stream, warehouse, name, process_batch, pacing)
    return table.read()


def append_to_partitioned_parquet(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    pacing: TriggerConfig,
    folders: Sequence[str],
) -> DataFrame:
    """Append a stream to a Parquet file sink exactly once and return all committed rows.

    The output is partitioned by the columns in ``folders``. Rebalancing produces one file per
    partition per batch, or more if a partition is too large for one task.
    """
    path = warehouse.path("appended", name)
    writer = stream.hint("rebalance", *folders).writeStream.partitionBy(*folders)
    _run_streaming_query(
        writer.format("parquet").option("path", path), warehouse, name, pacing
    )
    return (
        warehouse.spark.read.schema(stream.schema).parquet(path).select(*stream.columns)
    )


def _run_streaming_query(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, pacing: TriggerConfig
) -> None:
    trigger = (
        {"processingTime": pacing.interval}
        if pacing.interval
        else {"availableNow": True}
    )
    checkpoint_path = warehouse.path("checkpoints", name)
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
