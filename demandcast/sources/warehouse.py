"""Versioned Parquet tables with atomic overwrites and merges.

Readers see a consistent snapshot from before or after a write, never a partial write. Each table
supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from demandcast.functions.columns import quoted
from demandcast.runtime import (
    materialize,
    new_scratch_dir,
    create_small_df,
    union_by_name,
)
from demandcast.sources.schemas import SchemaError
from demandcast.sources.versions import NotStoredError, VersionedFolder, record_file
from demandcast.sources.views import SharedViews

_PARTITION_COLUMN = "partition_number"
# Bookmark for the version that the table's persistent views read.
_VIEWED = "viewed"


@dataclass(frozen=True)
class _TableState:
    """Metadata for one committed table version: its schema and partition directories."""

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A named table, optionally partitioned by an integer expression to limit merge rewrites.

    ``notes`` holds JSON metadata committed atomically with the data, such as the last applied
    batch ID. A restarted job uses it to check whether its write was committed.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, views: SharedViews):
        self.spark = spark
        self.name = name
        self._views = views
        self._folder = VersionedFolder(spark, root)

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if the table does not exist."""
        return self._folder.latest_version()

    @property
    def notes(self) -> dict:
        """The commit metadata of the current version."""
        return self._state().notes

    @property
    def partition_by(self) -> str:
        """The SQL expression that computes each row's partition number."""
        return self._existing_state().partition_by or "0"

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition numbers of ``rows``."""
        return [
            partition
            for (partition,) in rows.selectExpr(self.partition_by).distinct().collect()
        ]

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.version > 0

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        return self._read(self._existing_state(), partitions)

    def as_sql(self) -> str:
        """Return a standalone Spark SQL query that reads the current version's files directly."""
        state = self._existing_state()
        relation, file_columns = "VALUES (0) WHERE false", []
        if state.folders:
            path_glob = self._folder.path("{" + ",".join(state.folders.values()) + "}")
            relation = f"parquet.{quoted(path_glob)} WITH (mergeSchema = true)"
            file_columns = self.spark.sql(f"SELECT * FROM {relation}").columns
        select_exprs = [
            (
                quoted(column.name)
                if column.name in file_columns
                else f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
            )
            for column in StructType.fromJson(state.schema)
        ]
        return f"SELECT {', '.join(select_exprs)} FROM {relation}"

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the whole table, including its schema and partitioning."""
        empty_state = _TableState(
            self.version, rows.schema.toNullable().jsonValue(), partition_by
        )
        self._write(empty_state, rows, (), notes)

    def ensure(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table if none exists, or add any missing columns from ``schema``.

        No files are rewritten: new columns are null for existing rows. An existing table keeps its
        other columns and its partitioning.
        """
        state = self._state()
        if not state.version:
            self._publish(_TableState(0, schema.toNullable().jsonValue(), partition_by))
            return
        fields_by_name = {
            column.name: column for column in StructType.fromJson(state.schema)
        }
        for column in schema.toNullable():
            stored_type = fields_by_name.setdefault(column.name, column).dataType
            if stored_type != column.dataType:
                raise SchemaError(
                    f"{self.name}: {column.name} is stored as {stored_type.simpleString()}"
                )
        merged_schema = StructType(list(fields_by_name.values())).jsonValue()
        if merged_schema != state.schema:
            self._publish(replace(state, schema=merged_schema))

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[int], notes: Mapping | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, clearing any that receive no rows."""
        self._write(self._existing_state(), rows, partitions, notes)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: Mapping | None = None,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        state = self._existing_state()
        affected_partitions = list(map(int, state.folders))
        if state.folders and state.partition_by:
            updates_df = materialize(updates_df)
            affected_partitions = self.partitions_of(updates_df)
        self._write(
            state,
            merge_fn(self._read(state, affected_partitions), updates_df),
            affected_partitions,
            notes,
        )

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``rows``, creating the table or evolving its schema as needed.

        Unpartitioned tables compact appended directories in levels, like carries in a binary
        counter. After ``n`` appends there are ``O(log n)`` directories, and each row has been
        rewritten at most ``log n`` times.
        """
        self.ensure(rows.schema)
        state = self._state()
        if state.partition_by:
            self.merge(
                rows,
                lambda existing_df, new_df: union_by_name([existing_df, new_df]),
                notes,
            )
            return
        free_level = next(
            level for level in count(1) if str(level) not in state.folders
        )
        lower_levels = range(1, free_level)
        self._write(
            state,
            union_by_name([self._read(state, lower_levels), rows]),
            lower_levels,
            notes,
            free_level,
        )

    def replace_by_key(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` on ``keys``, replacing all existing rows with a matching key."""

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.join(
                updates_df.select(*keys).distinct(), list(keys), "left_anti"
            )
            return unmatched_df.unionByName(updates_df, allowMissingColumns=True)

        self.ensure(rows.schema)
        self.merge(rows, upsert)

    def changed_since(self, version: int) -> set[int]:
        """Return the partitions written or cleared since ``version``, or all if it has expired."""
        changed_entries = (
            self._state(version).folders.items() ^ self._state().folders.items()
        )
        return {int(partition) for partition, _ in changed_entries}

    def update_views(self) -> None:
        """Point the table's shared views at its current version. Called after every write."""
        version = self.version
        if self._views.follow(self.name, self.as_sql):
            self._folder.set_bookmark(_VIEWED, version)

    def unused_paths(self, keep_versions: int = 1) -> list[str]:
        """Return data and metadata paths not referenced by retained versions or persistent views.

        These are safe to delete while no job is running.
        """
        paths = [f"data/{name}" for name in self._folder.names("data/*")]
        paths += [f"versions/{name}" for name in self._folder.names("versions/*.json")]
        return list(
            map(self._folder.path, sorted(set(paths) - self._needed(keep_versions)))
        )

    def discard_superseded(self, keep_versions: int = 1) -> None:
        """Delete only the unreferenced paths that were written by this instance."""
        self._folder.discard_own(self._needed(keep_versions))

    def _needed(self, keep_versions: int) -> set[str]:
        latest = self.version
        versions = {
            latest,
            *range(latest, 0, -1)[:keep_versions],
            self._folder.bookmark(_VIEWED),
        }
        data_dirs = {
            path
            for version in versions
            for path in self._state(version).folders.values()
        }
        return {
            *map(record_file, versions),
            *("/".join(path.split("/")[:2]) for path in data_dirs),
        }

    def _state(self, version: int | None = None) -> _TableState:
        version = self.version if version is None else version
        version_exists = self._folder.has_record(version)
        return (
            _TableState(**self._folder.record(version))
            if version_exists
            else _TableState()
        )

    def _existing_state(self) -> _TableState:
        state = self._state()
        if not state.version:
            raise NotStoredError(f"no table has been stored at {self._folder.root}")
        return state

    def _read(
        self, state: _TableState, partitions: Collection[int] | None
    ) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        paths = [
            self._folder.path(partition_dir)
            for partition, partition_dir in state.folders.items()
            if partitions is None or int(partition) in partitions
        ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        state: _TableState,
        rows: DataFrame,
        replaced_partitions: Collection[int],
        notes: Mapping | None,
        level: int = 0,
    ) -> None:
        data_dir = self._folder.new_data_folder()
        partition_dirs = {
            key: path
            for key, path in state.folders.items()
            if int(key) not in replaced_partitions
        }
        if state.partition_by:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            partitioned_df = rows.withColumn(
                _PARTITION_COLUMN, expr(state.partition_by)
            )
            writer = _writer(
                partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            ).partitionBy(_PARTITION_COLUMN)
            writer.parquet(self._folder.path(data_dir))
            for name in self._folder.names(f"{data_dir}/{_PARTITION_COLUMN}=*"):
                partition_dirs[name.partition("=")[2]] = f"{data_dir}/{name}"
        else:
            _writer(rows).parquet(self._folder.path(data_dir))
            partition_dirs[str(level)] = data_dir
        self._publish(
            replace(
                state, folders=partition_dirs, notes={**state.notes, **(notes or {})}
            )
        )

    def _publish(self, state: _TableState) -> None:
        next_state = replace(state, version=state.version + 1)
        self._folder.publish(next_state.version, asdict(next_state))
        self.update_views()


class Warehouse:
    """The tables, models and streaming checkpoints under one target directory.

    The target defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.root = (
            str(target).rstrip("/") if target else new_scratch_dir(spark, "warehouse")
        )
        self.views = SharedViews(spark, f"{self.root}/catalog")
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, whether or not it exists yet."""
        if name not in self._tables:
            root = self.path("tables", name)
            self._tables[name] = StoredTable(self.spark, name, root, self.views)
        return self._tables[name]

    def has(self, name: str) -> bool:
        """Return whether the named table exists in this warehouse."""
        return _is_simple_identifier(name) and self.table(name).exists()

    def has_appended(self, name: str) -> bool:
        """Return whether a stream has committed any files to the named append-only sink."""
        sink_dir = VersionedFolder(self.spark, self.path("appended", name))
        reader = self.spark.read.schema("unread int")
        return bool(sink_dir.names("*") and reader.parquet(sink_dir.root).inputFiles())

    def table_names(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        return sorted(
            filter(self.has, VersionedFolder(self.spark, self.root).names("tables/*"))
        )

    def live_relation(
        self, name: str, fallback_query: Callable[[], str] | None = None
    ) -> str:
        """Return the SQL name of a view that tracks the table's latest version across writers.

        ``fallback_query`` returns the query to use until the table exists.
        """
        table = self.table(name)
        use_fallback = fallback_query and not table.exists()
        return self.views.shared(name, fallback_query if use_fallback else table.as_sql)

    def discard_superseded(self, keep_versions: int = 1) -> None:
        """Delete superseded files written by this run, leaving other runs' files untouched."""
        for table in list(self._tables.values()):
            table.discard_superseded(keep_versions)

    def path(self, subdir: str, name: str) -> str:
        """Return the path for ``name`` under the given warehouse subdirectory."""
        if not _is_simple_identifier(name):
            raise ValueError(
                f"{name!r} cannot name a folder: use letters, digits, '_' and '-'"
            )
        return f"{self.root}/{subdir}/{name}"


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as a session-scoped temp view and return a DataFrame that reads it."""
    rows.createOrReplaceTempView(quoted(name))
    return rows.sparkSession.table(quoted(name))


def publish_query(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Like ``publish_view``, but for a SQL query, whose tables Spark resolves on every read."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {quoted(name)} AS {query}")
    return spark.table(quoted(name))


def _writer(rows: DataFrame) -> DataFrameWriter:
    """Return a zstd writer with dictionary encoding disabled for bigint and double columns.

    Compressing measures directly is faster and produces files of about the same size.
    """
    numeric_columns = [
        name for name, dtype in rows.dtypes if dtype in ("bigint", "double")
    ]
    options = {f"parquet.enable.dictionary#{name}": False for name in numeric_columns}
    options |= {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
    return rows.write.options(**options)


def _is_simple_identifier(name: str) -> bool:
    return name.replace("-", "_").isidentifier()
