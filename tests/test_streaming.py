"""Tests that streaming results are independent of input order, batching and restarts."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from demandcast import definitions
from demandcast.jobs import JOBS
from demandcast.plans.publishing import STREAMED_REQUESTS
from demandcast.runtime import run_concurrently
from demandcast.streaming import counts, records, runner
from demandcast.streaming.runner import TriggerConfig
from tests.comparing import assert_same_rows
from tests.made_up import (
    at,
    deliver,
    delete_last_commit,
    make_edge_case_tables,
    make_request,
    write_tables,
)

STREAMING_JOBS = [
    name for name in definitions.statements() if name.startswith("stream_")
]
# Source table for each stream that does not read from the request log.
STREAM_SOURCE_TABLES = {
    "stream_request_state": "request_feed",
    "stream_latest_predictions": "agency_predictions",
}


@pytest.fixture(scope="module")
def after_restarts(spark, tmp_path_factory):
    """Return each stream's result for three files of shuffled rows, restarting after the second.

    A failure is injected after the batch is applied but before Spark commits it to the checkpoint,
    so the restarted stream replays that batch.
    """
    for_each_batch = runner.for_each_batch
    failed_streams = set()

    def run_with_failure(stream, warehouse, name, process_batch, trigger_config):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and name not in failed_streams:
                failed_streams.add(name)
                raise RuntimeError("stopped for the test")

        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            for_each_batch(stream, warehouse, name, process_and_fail, trigger_config)

    def fail_on_first_run(stream, warehouse, name, process_batch, trigger_config):
        run = for_each_batch if name in failed_streams else run_with_failure
        run(stream, warehouse, name, process_batch, trigger_config)

    def run_with_restart(name, work_dir):
        tables = make_edge_case_tables()
        source_table = STREAM_SOURCE_TABLES.get(name, "service_requests")
        rows = random.Random(5).sample(tables[source_table], len(tables[source_table]))
        source = write_tables(work_dir / "source", {**tables, source_table: rows[:5]})
        trigger_config = TriggerConfig(files_per_batch=1)
        job = partial(
            JOBS[name], spark.newSession(), source, str(work_dir), trigger_config
        )
        deliver(source, source_table, rows[5:-5])
        job()
        deliver(source, source_table, rows[-5:])
        return name, job().toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "for_each_batch", fail_on_first_run)
        jobs = [
            partial(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_JOBS
        ]
        return dict(run_concurrently(spark, jobs))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarted_stream_matches_batch_result(
    name, after_restarts, odd_source, checker
):
    assert_same_rows(after_restarts[name], checker(odd_source).table(name))


def test_surge_alert_is_retracted_when_late_data_raises_baseline(
    spark, tmp_path, warehouse
):
    source = write_tables(
        tmp_path, {"service_requests": [make_request(1, "2021-03-29")] * 3}
    )
    assert counts.stream_surge_alerts(spark, source, warehouse.root).count() == 1
    deliver(
        source,
        "service_requests",
        [make_request(2, f"2021-03-{day:02}") for day in range(1, 29)],
    )
    assert counts.stream_surge_alerts(spark, source, warehouse.root).isEmpty()


def test_lost_checkpoint_is_detected(spark, warehouse):
    table = warehouse.table("counts")
    table.replace(spark.range(1), notes=runner.build_batch_metadata(3))
    assert runner.is_batch_applied(table, 3) and not runner.is_batch_applied(table, 4)
    with pytest.raises(RuntimeError, match="ahead of its stream's checkpoint"):
        runner.is_batch_applied(table, 0)


def test_staging_stream_replays_uncommitted_batch_without_duplicates(
    spark, tmp_path, warehouse
):
    source = write_tables(tmp_path, {})
    for key in range(6):
        deliver(
            source,
            "service_requests",
            [make_request(key, f"2021-0{m}-01") for m in (1, 2, 3)],
        )
    records.stream_staged_requests(spark, source, warehouse.root)
    delete_last_commit(warehouse, STREAMED_REQUESTS)
    staged_df = records.stream_staged_requests(spark, source, warehouse.root)
    assert (staged_df.count(), len(staged_df.inputFiles())) == (
        18,
        3,
    ), "one file per month and batch"


def test_stream_rewrites_only_affected_key_ranges_and_prunes_old_versions(
    spark, tmp_path, warehouse
):
    def make_message(key):
        return (key, key, at("2021-06-01"), "{}")

    source = write_tables(
        tmp_path, {"request_feed": [make_message(key) for key in range(0, 1000, 5)]}
    )
    run_stream = partial(
        records.stream_request_state, spark, source, warehouse.root, keys_per_range=10
    )
    run_stream()
    state_table = warehouse.table("live_request_states")
    version = state_table.version
    for key in (995, 1000, 1001):
        deliver(source, "request_feed", [make_message(key)])
    assert run_stream(TriggerConfig(files_per_batch=1, keep_versions=1)).count() == 202
    assert (len(state_table.changed_since(0)), state_table.changed_since(version)) == (
        101,
        {99, 100},
    )
    assert (
        len(
            list(
                Path(warehouse.path("tables", state_table.name)).glob("versions/*.json")
            )
        )
        == 3
    )
