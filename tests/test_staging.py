"""Example-based tests for cleaning rules and source validation."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from demandcast.functions import cleaning
from demandcast.operators.staging import stage_holidays, stage_requests
from demandcast.plans import tables
from demandcast.sources.inputs import Sources
from demandcast.sources.schemas import SchemaError
from tests.made_up import to_dataframe, at, make_request


def test_staging_derives_agency_codes_groups_and_complaint_slugs(spark):
    office = "MARSHAL’S OFFICE OF SPECIAL ENFORCEMENT"
    expected = {
        ("PARKS", "Noise - Residential"): (
            "PARKS",
            "PARKS",
            "parks-noise--residential",
        ),
        ("3-1-1", "HEAT/HOT WATER"): ("CITY311", "OTHER", "city311-heathot-water"),
        (office, "Quality of Life"): ("MOSE", "OTHER", "mose-quality-of-life"),
        ("TAX", "Café - Late"): ("TAX", "OTHER", "tax-caf--late"),
        ("TAX ", " x "): ("TAX ", "TAX ", "tax --x-"),
        ("ÉCLUSE", ""): ("ÉCLUSE", "ÉCLUSE", "écluse-"),
        ("PARKS", None): ("PARKS", "PARKS", None),
        (None, "Other"): (None, None, None),
    }
    rows = [
        make_request(1, None, agency, complaint_type=complaint)
        for agency, complaint in expected
    ]
    staged_df = stage_requests(to_dataframe(spark, "service_requests", rows)).select(
        "agency",
        "complaint_type",
        "agency_code",
        "agency_group_code",
        "complaint_type_normalized",
    )
    assert {row[:2]: row[2:] for row in staged_df.collect()} == expected


def test_hours_to_close_truncates_elapsed_time_toward_zero(spark):
    expected_hours = {"11:01": 0, "11:59": 1, "10:00": 0, "09:29": -1}
    rows = [
        make_request(1, "2021-01-03T10:59", closed_date=at(f"2021-01-03T{t}"))
        for t in expected_hours
    ]
    staged_df = stage_requests(to_dataframe(spark, "service_requests", rows))
    assert [row.hours_to_close for row in staged_df.collect()] == list(
        expected_hours.values()
    )


def test_recoding_rules_are_configurable_and_use_first_match(spark):
    names_df = spark.createDataFrame([("ab",), ("ac",), ("b",)], "name string")
    code_col = expr(cleaning.agency_code("name", {"_b": "FIRST", "a%": "SECOND"}))
    group_col = expr(cleaning.agency_group_code("name", names=["b"], patterns=["%c"]))
    assert names_df.select(code_col, group_col).collect() == [
        ("FIRST", "ab"),
        ("SECOND", "OTHER"),
        ("b", "OTHER"),
    ]


def test_holiday_deduplication_ranks_null_window_width_below_negative(spark):
    day = date(2021, 1, 1)
    rows = [("US", "A", day, None, 9), ("US", "C", day, -1, 0), ("US", "B", day, -1, 0)]
    staged_df = stage_holidays(
        to_dataframe(spark, "holiday_events", [*rows, ("GB", "D", day, 5, 5)])
    )
    assert staged_df.collect() == [rows[2]]


def test_all_schema_errors_are_reported_together(spark):
    log_df = spark.createDataFrame(
        [], "unique_key string, created_date timestamp, agency string"
    )
    with pytest.raises(
        SchemaError, match="closed_date is missing.*unique_key is string"
    ):
        Sources(spark, "unused", {"service_requests": log_df}).read("service_requests")


@pytest.mark.parametrize("location", ["/no/such/folder", "catalog:default"])
def test_missing_table_error_includes_table_name(spark, location):
    with pytest.raises(SchemaError, match="has no table zip_census"):
        tables.staged_zip_codes(spark, location)


def test_narrower_types_are_widened_and_extra_columns_are_preserved(spark):
    log_df = spark.createDataFrame(
        [(1, datetime(2021, 1, 1, 23), None, "A", "b", "kept")],
        "unique_key int, created_date timestamp_ntz, closed_date timestamp, agency string, "
        "complaint_type string, `odd.name` string",
    )
    validated_df = Sources(spark, "unused", {"service_requests": log_df}).read(
        "service_requests"
    )
    (row,) = stage_requests(validated_df).toArrow().to_pylist()
    assert dict(validated_df.dtypes)["unique_key"] == "bigint"
    assert (row["created_date"], row["odd.name"]) == (at("2021-01-01T23:00"), "kept")


def test_sources_can_be_catalog_tables(spark):
    spark.sql("CREATE DATABASE raw")
    to_dataframe(spark, "zip_census", [("00501", 1, 1, 1.0, 1.0)]).write.saveAsTable(
        "raw.zip_census"
    )
    assert tables.staged_zip_codes(spark, "catalog:raw").first().zip_code == "00501"


def test_key_check_logs_failures_and_raises_in_strict_mode(
    spark, odd_source, empty_source, caplog
):
    failure_count = tables.request_key_check(spark, odd_source).count()
    assert f"FAIL: {failure_count} requests" in caplog.text
    with pytest.raises(tables.DataTestError):
        tables.request_key_check(spark, odd_source, strict=True)
    assert tables.request_key_check(spark, empty_source, strict=True).isEmpty()
