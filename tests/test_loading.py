"""Tests for change feed and request batch ingestion, including reruns and failure recovery."""

import os

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from demandcast.operators import feed
from demandcast.operators.series import count_by_complaint
from demandcast.plans import loading, restatement
from demandcast.plans.build import Build
from demandcast.sources.incremental import DerivedTable
from demandcast.sources.inputs import Sources
from demandcast.sources.partitioning import auto_range_bucket_sql
from tests.comparing import assert_same_rows
from tests.made_up import DAY, to_dataframe, at, deliver, make_request, write_tables

# Synthetic payloads that lenient JSON parsers mishandle, mapped to reject reasons (None if valid).
EXPECTED_STATUS_BY_PAYLOAD = {
    '{"agency":"A",}': "malformed",
    '{"agency":NaN}': "malformed",
    '{"agency":01}': "malformed",
    '{agency:"A"}': "malformed",
    '{"agency":"line\nbreak"}': "malformed",
    '{"agency":"A"} // note': "malformed",
    '{},{"_seal":1}': "malformed",
    "{}]": "malformed",
    '{"other":[1,}': "malformed",
    '{"created_date":"2021-04-01T04:10:00+00:00"}': "bad_time",
    '{"created_date":"2021-04-01T04:10:60Z"}': "bad_time",
    '{"created_date":"2021-4-01T04:10:00Z"}': "bad_time",
    '{"closed_date":false}': "bad_time",
    '{"Created_Date":"soon","_seal":"x"}': None,
    '{"created_date":"soon","created_date":"2020-02-29T23:59:59Z"}': None,
}


def test_payloads_are_parsed_strictly(spark):
    messages = [
        (message_id, 1, at("2021-05-01"), payload)
        for message_id, payload in enumerate(EXPECTED_STATUS_BY_PAYLOAD)
    ]
    parsed_df = feed.parse_messages(
        to_dataframe(spark, "request_feed", messages)
    ).orderBy("message_id")
    assert (
        dict(
            zip(
                EXPECTED_STATUS_BY_PAYLOAD,
                [row.reject_reason for row in parsed_df.collect()],
            )
        )
        == EXPECTED_STATUS_BY_PAYLOAD
    )


@pytest.mark.parametrize("job", [loading.feed_ingest, loading.feed_upsert])
def test_feed_jobs_are_idempotent(job, spark, odd_source, warehouse, checker):
    job(spark, odd_source, warehouse.root)
    rerun_df = job(spark, odd_source, warehouse.root)
    assert_same_rows(rerun_df, checker(odd_source).table(job.__name__))
    expected_rejects = checker(odd_source).query(
        "SELECT request_feed.*, reject_reason FROM feed_ingest "
        "JOIN request_feed USING (message_id) WHERE reject_reason IS NOT NULL"
    )
    assert_same_rows(warehouse.table(loading.QUARANTINE_TABLE).read(), expected_rejects)


def test_incremental_loads_match_full_rebuild(
    spark, odd_source, warehouse, monkeypatch
):
    holidays_df = Sources(spark, odd_source).read("holiday_events")
    table = warehouse.table("agency_daily_metrics")
    all_requests = []

    def load_batch(batch_id, rows):
        batch_df = to_dataframe(spark, "service_requests", rows)
        return loading.load_requests(warehouse, batch_df, holidays_df, batch_id)

    def assert_load_matches_rebuild(batch_id, rows):
        all_requests.extend(rows)
        source_overrides = {
            "service_requests": to_dataframe(spark, "service_requests", all_requests)
        }
        rebuilt_df = Build(
            Sources(spark, odd_source, source_overrides), warehouse
        ).table(table.name)
        assert_same_rows(load_batch(batch_id, rows), rebuilt_df)

    start = at("2016-01-01")
    history = [
        make_request(n, start + DAY * (n * n % 1_500), "AB"[n % 2]) for n in range(900)
    ]
    assert_load_matches_rebuild(0, history)

    version = table.version
    assert_load_matches_rebuild(1, [make_request(1, start + DAY * 1_800, "A")])
    assert len(table.changed_since(version)) < len(table.changed_since(0)) / 2

    late_requests = [
        make_request(2, start - DAY * 200, "B"),
        make_request(3, start + DAY, "B", complaint_type="New"),
    ]
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(DerivedTable, "refresh", lambda *_, **__: 1 / 0)
        load_batch(2, late_requests)
    assert_load_matches_rebuild(2, late_requests)
    assert_load_matches_rebuild(3, [make_request(4, None, "C")])

    version = table.version
    load_batch(2, late_requests)
    assert table.version == version
    with pytest.raises(ValueError, match="batch 4 must be loaded before batch 5"):
        load_batch(5, late_requests)


def test_incremental_run_counts_new_rows_regardless_of_load_time(
    spark, tmp_path, warehouse
):
    def load_daily_counts():
        metrics_df = loading.incremental_daily_metrics(spark, source, warehouse.root)
        return [row.requests for row in sorted(metrics_df.collect())]

    history = [
        make_request(1, "2021-01-02"),
        make_request(2, "2021-01-02", loaded_at=at("2021-01-03")),
    ]
    source = write_tables(tmp_path, {"service_requests": history})
    assert load_daily_counts() == load_daily_counts() == [2]
    load_times = (None, at("2021-01-03"), at("2020-01-01"), at("2021-01-04"))
    deliver(
        source,
        "service_requests",
        [make_request(3, "2021-01-01", loaded_at=t) for t in load_times],
    )
    os.utime(tmp_path / "service_requests.parquet" / "001.parquet", (1e9, 1e9))
    assert load_daily_counts() == [4, 2]
    table = warehouse.table("agency_daily_metrics")
    assert_same_rows(table.read(), Build.at(spark, source).table(table.name))


def test_upsert_ignores_stale_message_in_later_run(spark, tmp_path, warehouse):
    def upsert_and_collect():
        requests_df = loading.feed_upsert(spark, source, warehouse.root)
        return sorted(requests_df.select("unique_key", "agency", "origin").collect())

    june_messages = [
        (5, 1, at("2021-06-01"), '{"agency":"JUNE"}'),
        (6, 2, at("2021-06-01"), "{}"),
    ]
    source = write_tables(
        tmp_path,
        {"service_requests": [make_request(1, None)], "request_feed": june_messages},
    )
    assert upsert_and_collect() == [(1, "JUNE", "updated"), (2, None, "inserted")]
    deliver(source, "request_feed", [(7, 1, at("2021-05-01"), '{"agency":"MAY"}')])
    deliver(source, "request_feed", [(8, 2, at("2021-06-01"), '{"agency":"B"}')])
    assert upsert_and_collect() == [(1, "JUNE", "updated"), (2, "B", "inserted")]


@pytest.mark.parametrize(
    "odd_key", ["if(id = 0, 1L << 62, id)", "if(id % 3 = 0, 7, id)"]
)
def test_outlier_and_hot_keys_do_not_skew_range_buckets(spark, odd_key):
    keys_df = spark.range(400_000).selectExpr(f"{odd_key} AS key")
    bucket_sizes = (
        keys_df.distinct()
        .groupBy(expr(auto_range_bucket_sql("key", keys_df)))
        .count()
        .collect()
    )
    assert max(size for _, size in bucket_sizes) < 400_000 / 5


def test_restatement_reassigns_counts_and_resumes_after_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    requests = [make_request(1, "2021-01-30", "GONE"), make_request(2, "2021-02-01")]
    updates = [
        (
            1,
            1,
            at("2021-06-01"),
            '{"agency":"PARKS","created_date":"2021-02-03T00:00:00Z"}',
        )
    ]
    source = write_tables(
        tmp_path, {"service_requests": requests, "request_feed": updates}
    )
    sources = Sources(spark, source)
    restatement.restate(sources, warehouse)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Build, "agency_days", lambda _: 1 / 0)
        restatement.restate(sources, warehouse, sources.read("request_feed"))
    restatement.restate(sources, warehouse)

    source_overrides = {
        "service_requests": warehouse.table(loading.REQUEST_LOG_TABLE).read()
    }
    full_build = Build(Sources(spark, source, source_overrides), warehouse)
    for name, _ in restatement.GRAINS.values():
        assert_same_rows(warehouse.table(name).read(), full_build.table(name))
    daily_df = warehouse.table("agency_daily_metrics").read()
    assert [row.requests for row in sorted(daily_df.collect())] == [1, 0, 1]


@pytest.mark.parametrize("counts_split_by", [None, "key_range"])
def test_count_refresh_preserves_unchanged_partitions_nulls_and_duplicates(
    spark, warehouse, counts_split_by
):
    def assert_refresh_matches_full_count():
        assert_same_rows(
            restatement._refresh_counts(log_table, counts_table),
            count_by_complaint(log_table.read()),
        )

    rows = [make_request(key, "2021-01-01") for key in (None, None, 1, 1, 11, 21)]
    rows += [
        make_request(2, None),
        make_request(12, "2021-01-01", None, complaint_type=None),
    ]
    log_table = warehouse.table("log")
    counts_table = warehouse.table("counts")
    log_table.replace(
        to_dataframe(spark, "service_requests", rows), "coalesce(unique_key DIV 10, -1)"
    )
    counts_table.ensure(
        StructType.fromDDL("asof_date date, key_range long"), counts_split_by
    )
    assert_refresh_matches_full_count()
    updated_df = to_dataframe(
        spark, "service_requests", [make_request(11, "2021-01-02", "TAX")]
    )
    log_table.replace_partitions(updated_df, [1, 2])
    assert_refresh_matches_full_count()
    log_table.replace_partitions(updated_df.limit(0), [-1, 0, 1])
    assert_refresh_matches_full_count()
