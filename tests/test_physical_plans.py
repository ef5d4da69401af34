"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from demandcast import runtime
from demandcast.jobs import JOBS
from demandcast.operators import feed, series, sketches
from demandcast.operators.calendars import DateSpan
from demandcast.operators.daily import with_calendar
from demandcast.plans import demand, reports, restatement, tables
from demandcast.plans.build import TABLES, Build
from demandcast.plans.demand import Demand
from demandcast.sources import warehouse as storage
from demandcast.sources.inputs import Sources
from demandcast.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import (
    to_dataframe,
    deliver,
    make_edge_case_tables,
    make_request,
    write_tables,
)


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}$", plan_text, re.MULTILINE))


@pytest.fixture
def unbroken(monkeypatch):
    """Skip materializing the counts so one plan shows the full lineage from the request log."""
    monkeypatch.setattr(demand, "materialize", lambda df: df)


@pytest.mark.parametrize(
    "name", [name for name in TABLES if name != "monthly_insights"]
)
def test_tables_avoid_python_udfs_and_prune_log_columns(
    name, spark, odd_source, plan, unbroken
):
    plan_text = plan(Build.at(spark, odd_source).table(name))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan_text)
    for schema in re.findall(r"ReadSchema: struct<(created_date.*)>", plan_text):
        assert set(re.findall(r"(\w+):", schema)) <= {
            "created_date",
            "agency",
            "complaint_type",
        }


def test_daily_measures_share_two_windows_without_shuffle_after_gap_fill(
    spark, odd_source, plan, unbroken
):
    build = Build.at(spark, odd_source)
    build.store(["holiday_calendar"])
    plan_text = plan(build.table("complaint_daily_metrics"))
    # One shuffle aggregates counts and one partitions by series; a third window detects gaps.
    assert (
        count_operators(plan_text, "Exchange"),
        count_operators(plan_text, "Window"),
    ) == (2, 3)
    assert plan_text.rindex(") Exchange") < plan_text.index(") Generate")
    assert "partial_count" in plan_text


def test_daily_table_derives_date_range_from_counts(
    spark, odd_source, plan, monkeypatch
):
    monkeypatch.delattr(series, "log_span")
    assert "service_requests" not in plan(
        Build.at(spark, odd_source).table("agency_daily_metrics")
    )


def test_date_filter_is_pushed_down_and_preserves_all_series(
    spark, tmp_path, plan, unbroken
):
    log = [
        make_request(1, "2019-05-05", "EARLY"),
        make_request(2, "2020-12-31T23:59:59", "INSIDE"),
    ]
    log += [make_request(3, "2021-01-01", "LATE"), make_request(4, None, "UNDATED")]
    source = write_tables(tmp_path, {"service_requests": log})
    daily_df = (
        Demand.at(spark, source).within(DateSpan.of_years(2020, 2020)).by_complaint()
    )
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(created_date.*LessThan\(created_date"
    )
    assert re.search(pushdown_pattern, plan(daily_df))
    totals = (
        daily_df.groupBy("agency_code").agg(count("*"), F.sum("requests")).collect()
    )
    expected = [
        ("EARLY", 366, 0),
        ("INSIDE", 366, 1),
        ("LATE", 366, 0),
        ("UNDATED", 366, 0),
    ]
    assert sorted(totals) == expected


def test_jobs_reuse_stored_tables_without_reading_log(
    spark, odd_source, tmp_path, checker
):
    build = Build.at(spark, odd_source)
    build.store(["agency_daily_metrics", "complaint_daily_metrics"])
    deliver(
        tmp_path, "agency_predictions", make_edge_case_tables()["agency_predictions"]
    )
    monitoring_jobs = (
        "forecast_skill",
        "prediction_gaps",
        "complaint_forecast_allocation",
    )
    for name in (
        *monitoring_jobs,
        "holiday_effects",
        "demand_anomalies",
        "monthly_seasonality",
    ):
        actual_df = JOBS[name](spark, str(tmp_path), build.warehouse.root)
        assert_same_rows(actual_df, checker(odd_source).table(name))


def test_gap_fill_partitions_scale_with_series_and_days(spark, odd_source, plan):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")

    def count_partitions(num_agencies, num_days):
        requests_df = session.range(num_agencies).selectExpr(
            "id AS unique_key",
            f"timestamp_seconds(id % 2 * {num_days} * 86400) AS created_date",
            "created_date AS closed_date",
            "string(id) AS agency",
            "'Noise' AS complaint_type",
        )
        sources = Sources(session, odd_source, {"service_requests": requests_df})
        plan_text = plan(
            Build(sources, Warehouse(session)).table("complaint_daily_metrics")
        )
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan_text)[1])

    baseline = count_partitions(10, 1_000)
    more_series = count_partitions(100_000, 1_000)
    more_days = count_partitions(100_000, 4_000)
    assert baseline == spark.sparkContext.defaultParallelism
    assert 100 < more_series < 400 and more_days > 3 * more_series


def test_merge_uses_skew_join_for_hot_key_in_stored_log(spark, plan):
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for setting, value in settings.items():
        session.conf.set(setting, value)
    df = session.range(60_000, numPartitions=8).selectExpr(
        "id AS message_id",
        *[
            f"timestamp_seconds(id) AS {field}"
            for field in ("sent_at", *feed.TIME_FIELDS)
        ],
        "'PARKS' AS agency",
        "'Noise' AS complaint_type",
    )
    log_df = df.selectExpr("*", "if(message_id % 3 = 0, message_id, 7) AS unique_key")
    messages_df = df.where("message_id < 9").selectExpr("*", "message_id AS unique_key")
    states_df = feed.merge_request_states(feed.as_request_states(messages_df))
    merged_df = feed.apply_states(feed.as_request_log(log_df), states_df)
    assert len(merged_df.collect()) == 20_000 + 6
    assert "skew=true" in plan(merged_df)


def test_merge_avoids_sorting_or_grouping_entire_stored_log(spark, plan, monkeypatch):
    monkeypatch.setattr(feed, "materialize", lambda df: df, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    requests_df = session.range(1000).selectExpr(
        *[f"id AS {name}" for name in ("unique_key", "message_id")],
        *[
            f"timestamp_seconds(id) AS {field}"
            for field in ("sent_at", *feed.TIME_FIELDS)
        ],
        "'PARKS' AS agency",
        "'Noise' AS complaint_type",
    )
    log_df = runtime.materialize(feed.as_request_log(requests_df))
    merged_df = feed.apply_states(
        log_df, feed.as_request_states(requests_df.where("unique_key < 9"))
    )
    joins = re.findall(r"(\w+Join) (LeftSemi|LeftAnti)", plan(merged_df))
    assert set(joins) == {
        ("ShuffledHashJoin", "LeftSemi"),
        ("ShuffledHashJoin", "LeftAnti"),
    }
    assert dict(merged_df.groupBy("origin").count().collect()) == {
        "kept": 991,
        "updated": 9,
    }


def test_refresh_counts_aggregates_key_ranges_in_bounded_partitions(
    spark, warehouse, plan, monkeypatch
):
    monkeypatch.setattr(restatement, "COUNTS_PER_TASK", 50, raising=False)
    requests_df = spark.range(1000).selectExpr(
        "id AS unique_key",
        "timestamp_seconds(id % 250 * 86400) AS created_date",
        "'PARKS' AS agency",
        "'Noise' AS complaint_type",
    )
    log_table = warehouse.table("log")
    log_table.replace(requests_df, "unique_key DIV 250")
    totals_df = restatement._refresh_counts(log_table, warehouse.table("counts"))
    plan_text = plan(totals_df)
    assert (
        plan_text.index(") Exchange") < plan_text.index("partial_sum")
        and count_operators(plan_text, "Exchange") == 1
    )
    assert totals_df.rdd.getNumPartitions() >= 1000 / 50
    assert [row.requests for row in totals_df.collect()] == [4] * 250


def test_merge_shuffles_only_stored_log_columns(spark, plan, monkeypatch):
    monkeypatch.setattr(feed, "materialize", lambda df: df)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    requests_df = to_dataframe(
        session, "service_requests", [make_request(1, "2021-01-01")]
    )
    log_df = runtime.materialize(feed.as_request_log(requests_df))
    plan_text = plan(
        feed.apply_states(log_df, runtime.materialize(log_df.drop("origin")))
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*origin.*)\]", plan_text
    )
    assert shuffle_inputs
    for columns in shuffle_inputs:
        assert set(re.findall(r"(\w+)#", columns)) <= set(log_df.columns)


def test_refresh_counts_writes_after_one_shuffle_and_colocates_each_agency_day(
    spark, warehouse, plan, monkeypatch
):
    requests_df = spark.range(1000).selectExpr(
        "id AS unique_key",
        "timestamp_seconds(id % 25 * 86400) AS created_date",
        "'PARKS' AS agency",
        "string(id % 7) AS complaint_type",
    )
    log_table = warehouse.table("log")
    original_writer = storage._writer
    write_plans = []
    log_table.replace(requests_df, "unique_key DIV 250")
    monkeypatch.setattr(
        storage,
        "_writer",
        lambda df: write_plans.append(plan(df)) or original_writer(df),
    )
    totals_df = restatement._refresh_counts(log_table, warehouse.table("counts"))
    assert [count_operators(plan_text, "Exchange") for plan_text in write_plans] == [1]
    assert totals_df.select("asof_date", spark_partition_id()).distinct().count() == 25


def test_null_key_filter_is_pushed_down(spark, odd_source, plan):
    plan_text = plan(tables.request_key_check(spark, odd_source))
    assert "PushedFilters: [IsNull(unique_key)]" in plan_text


@pytest.mark.parametrize(
    "job",
    [
        reports.latest_request_versions,
        reports.repeat_request_episodes,
        reports.closure_time_stats,
        reports.approx_closure_percentiles,
        reports.point_in_time_counts,
    ],
)
def test_log_is_partially_aggregated_before_first_shuffle(job, spark, odd_source, plan):
    plan_text = plan(job(spark, odd_source))
    assert plan_text.index("partial_") < plan_text.index(") Exchange")


def test_oversized_calendar_is_not_broadcast(spark, odd_source, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    daily_demand = Demand.at(session, odd_source)
    for span, expected_broadcasts in (
        (daily_demand.span, 1),
        (DateSpan(0, runtime.MAX_BROADCAST_ROWS), 0),
    ):
        joined_df = with_calendar(
            daily_demand.by_agency(), ["agency_code"], daily_demand.calendar, span
        )
        assert (
            count_operators(plan(joined_df), "BroadcastExchange") == expected_broadcasts
        )


def test_frequent_addresses_avoid_window_and_sort_with_tiny_min_share(
    spark, odd_source, plan
):
    requests_df = Sources(spark, odd_source).read("service_requests")
    plan_text = plan(sketches.find_frequent_addresses(requests_df, min_share=1e-6))
    assert count_operators(plan_text, "BroadcastExchange") == 1 and not re.search(
        "Window|Sort", plan_text
    )
