"""Cross-session views over warehouse tables, updated on every write."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from demandcast.functions.columns import quoted
from demandcast.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

_GLOBAL_TEMP_PREFIX = "global_temp."


class SharedViews:
    """Manages persistent views in the warehouse's registered databases, and global temp views.

    Persistent views are visible to every application sharing the catalog. Global temp views are
    visible to all sessions within one application.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._record = VersionedFolder(spark, folder)

    @property
    def databases(self) -> list[str]:
        """The databases in which the warehouse is published."""
        version = self._record.latest_version()
        return self._record.record(version)["databases"] if version else []

    def add_database(self, database: str) -> None:
        """Register ``database`` so that later writes from any job keep its views up to date."""
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        if database not in (registered := self.databases):
            record = {"databases": [*registered, database]}
            self._record.publish(self._record.latest_version() + 1, record)

    def define(self, name: str, query: str, database: str | None = None) -> str:
        """Create or replace a view in ``database`` (global temp if unset); return its SQL name."""
        view = self._view(name, database)
        view_type = "VIEW" if database else "GLOBAL TEMP VIEW"
        self._spark.sql(
            f"CREATE OR REPLACE {view_type} {view.removeprefix(_GLOBAL_TEMP_PREFIX)} AS {query}"
        )
        return view

    def shared(self, name: str, build_query: Callable[[], str]) -> str:
        """Return the SQL name of a table's persistent view, or of a new global temp view."""
        persistent_views = (self._view(name, database) for database in self.databases)
        existing_view = next(
            filter(self._spark.catalog.tableExists, persistent_views), None
        )
        return existing_view or self.define(name, build_query())

    def follow(self, name: str, build_query: Callable[[], str]) -> bool:
        """Update a table's views. Return True if it has persistent views and all were updated."""
        databases = self.databases
        catalog = self._spark.catalog
        existing = [
            database
            for database in databases
            if catalog.databaseExists(quoted(database))
        ]
        targets = (
            [*existing, None]
            if catalog.tableExists(self._view(name, None))
            else existing
        )
        for database in targets:
            self.define(name, build_query(), database)
        if missing := sorted(set(databases) - set(existing)):
            logger.warning(
                "%s is not updated in %s: not in this catalog", name, ", ".join(missing)
            )
        return bool(databases) and not missing

    def _view(self, name: str, database: str | None) -> str:
        if database:
            return f"{quoted(database)}.{quoted(name)}"
        warehouse_hash = hashlib.sha256(self._record.uri.encode()).hexdigest()[:16]
        return _GLOBAL_TEMP_PREFIX + quoted(f"{name}_{warehouse_hash}")
