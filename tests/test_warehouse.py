"""Tests for warehouse table overwrites, upserts and schema evolution, including failed writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from demandcast import runtime
from demandcast.plans.publishing import publish_to_catalog
from demandcast.sources.schemas import SchemaError
from demandcast.sources.versions import (
    ConcurrentWriteError,
    NotStoredError,
    VersionedFolder,
)
from demandcast.sources.warehouse import Warehouse


@pytest.fixture
def rows(spark):
    """Return a function that builds a DataFrame from (key, value) pairs."""
    return lambda *pairs: runtime.create_small_df(
        spark, pairs, "key long, value string"
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse, rows):
    table = warehouse.table("things")
    table.replace(rows((1, "old")))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(9).filter("assert_true(id < 8, 'stopped midway') IS NULL")
        )
    assert table.read().collect() == [(1, "old")]


def test_reader_keeps_snapshot_when_table_is_overwritten(warehouse, rows):
    table = warehouse.table("things")
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", lit("new")))
    assert (snapshot_df.collect(), table.read().collect()) == (
        [(1, "old")],
        [(1, "new")],
    )
    unused_path, _ = table.unused_paths()
    assert all(unused_path in file for file in snapshot_df.inputFiles())


def test_upsert_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse.table("things")
    table.replace(
        rows((1, "a"), (1, "b"), (4, "c"), (2, "d"), (2, "d")), partition_by="key % 3"
    )
    version = table.version
    unchanged_files = table.read([2]).inputFiles()
    table.replace_by_key(rows((1, "new"), (3, "added")), ["key"])
    expected = [(1, "new"), (2, "d"), (2, "d"), (3, "added"), (4, "c")]
    assert sorted(table.read().collect()) == expected
    assert (table.changed_since(version), table.read([2]).inputFiles()) == (
        {0, 1},
        unchanged_files,
    )


def test_overwriting_partition_with_no_rows_clears_it(warehouse, rows):
    table = warehouse.table("things")
    table.replace(rows((1, "a"), (2, "b")), partition_by="key", notes={"first": 1})
    table.replace_partitions(rows(), [1], notes={"second": 2})
    assert (table.read().collect(), table.notes) == (
        [(2, "b")],
        {"first": 1, "second": 2},
    )


def test_schema_evolution_preserves_rows_and_is_idempotent(warehouse, rows):
    table = warehouse.table("things")
    new_schema = StructType.fromDDL("key long, extra double")
    table.replace(rows((1, "a")))
    table.ensure(new_schema)
    version = table.version
    table.ensure(new_schema)
    assert (table.read().collect(), table.version) == ([(1, "a", None)], version)
    with pytest.raises(SchemaError, match="key is stored as bigint"):
        table.ensure(StructType.fromDDL("key string"))


def test_publishing_same_version_twice_raises_concurrent_write_error(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.publish(1, {"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        folder.publish(1, {"by": "second"})
    assert (folder.latest_version(), folder.record(1)) == (1, {"by": "first"})


def test_latest_version_avoids_directory_listing_and_tolerates_stale_or_corrupt_bookmark(
    spark, tmp_path, monkeypatch
):
    folder = VersionedFolder(spark, str(tmp_path))
    for version in range(1, 6):
        folder.publish(version, {})
    with monkeypatch.context() as patch:
        patch.delattr(VersionedFolder, "names")
        assert folder.latest_version() == 5
        folder.set_bookmark("latest", 3)
        assert folder.latest_version() == 5
    (tmp_path / "versions" / "latest").write_text("torn on purpose")
    assert folder.latest_version() == 5


def test_discard_superseded_removes_only_versions_from_current_run(
    spark, warehouse, rows
):
    warehouse.table("things").replace(rows((0, "of an earlier run")))
    reopened_warehouse = Warehouse(spark, warehouse.root)
    table = reopened_warehouse.table("things")
    snapshots = []
    for key in range(1, 5):
        table.replace(rows((key, "x")))
        snapshots.append(table.read())
    reopened_warehouse.discard_superseded(keep_versions=2)
    assert len(list(Path(warehouse.root).glob("tables/things/data/*"))) == 3
    assert [Path(path).name for path in table.unused_paths(2)][1:] == ["00000001.json"]
    assert (table.version, snapshots[-2].first().key, table.changed_since(2)) == (
        5,
        3,
        {0},
    )


def test_appends_are_compacted_into_few_directories(warehouse, rows):
    table = warehouse.table("things")
    table.replace(rows((0, "base")))
    for key in range(1, 7):
        table.append(rows((key, "added")))
    assert sorted(row.key for row in table.read().collect()) == list(range(7))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    table.replace_by_key(rows((6, "new")), ["key"])
    assert sorted(table.read().collect())[-2:] == [(5, "added"), (6, "new")]


def test_missing_tables_and_unsafe_names_are_rejected(warehouse):
    with pytest.raises(NotStoredError):
        warehouse.table("absent").read()
    with pytest.raises(ValueError, match="cannot name a folder"):
        warehouse.table("../elsewhere")


def test_catalog_views_expose_published_version(spark, warehouse, rows):
    warehouse.table("blank").ensure(rows().schema)
    table = warehouse.table("things")
    table.replace(rows((1, "a"), (2, "b")), partition_by="key")
    table.replace_by_key(rows((2, "c")).withColumn("added", lit(5)), ["key"])
    table.ensure(StructType.fromDDL("unwritten date"))
    publish_to_catalog(warehouse, "published")
    reader_session = spark.newSession()
    assert sorted(reader_session.table("published.things").collect()) == [
        (1, "a", None, None),
        (2, "c", 5, None),
    ]
    assert reader_session.table("published.blank").collect() == []


def test_intermediate_results_use_shared_checkpoint_directory(spark):
    session = spark.newSession()
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert runtime.materialize(session.range(3)).count() == 3
    assert checkpoint_dir in runtime.new_scratch_dir(session, "anything")
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))
