"""Training and validation fact tables that store the latest results for each model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from demandcast.runtime import create_small_df
from demandcast.sources import schemas
from demandcast.sources.partitioning import hash_bucket_sql, auto_hash_bucket_sql
from demandcast.sources.versions import ConcurrentWriteError
from demandcast.sources.warehouse import StoredTable, Warehouse

_NEW_LOG_BUCKETS = 16
_MAX_ATTEMPTS = 5
_WRITE_LOCK = Lock()


class FactLog(NamedTuple):
    """A fact table, bucketed by model so that logging one model rewrites only its bucket."""

    name: str
    schema: StructType

    def open(self, warehouse: Warehouse) -> StoredTable:
        """Return the table, creating it if missing and evolving its schema if outdated."""
        table = warehouse.table(self.name)
        table.ensure(self.schema, hash_bucket_sql("model_id", _NEW_LOG_BUCKETS))
        return table

    def adopt(self, warehouse: Warehouse, facts_df: DataFrame) -> None:
        """Initialize the table from an external log unless it already exists in the warehouse."""
        if not warehouse.has(self.name):
            warehouse.table(self.name).replace(
                facts_df, auto_hash_bucket_sql("model_id", facts_df)
            )

    def record(self, warehouse: Warehouse, facts_df: DataFrame) -> None:
        """Atomically upsert ``facts_df`` by ``model_id``, leaving other models' rows unchanged.

        A lock serializes writes within a run. If another job commits first, the upsert is retried
        against the new table version.
        """
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with _WRITE_LOCK:
                    return self.open(warehouse).replace_by_key(facts_df, ["model_id"])
            except ConcurrentWriteError:
                if not attempts_left:
                    raise

    def record_rows(
        self, warehouse: Warehouse, facts: Iterable[Mapping[str, object]]
    ) -> None:
        """Upsert a small in-memory batch of facts from a single run using ``record``."""
        rows = [tuple(fact[name] for name in self.schema.names) for fact in facts]
        self.record(warehouse, create_small_df(warehouse.spark, rows, self.schema))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read all stored facts, selecting only the columns in the declared schema."""
        return self.open(warehouse).read().select(*self.schema.names)


TRAINING_LOG = FactLog("ml_fct_train", schemas.TRAINING_FACTS)
VALIDATION_LOG = FactLog("ml_fct_validate", schemas.VALIDATION_FACTS)
