"""Tests for full and selective warehouse builds."""

from datetime import date
from functools import partial

import pytest

from demandcast import definitions
from demandcast.operators.calendars import DateSpan
from demandcast.plans import tables
from demandcast.plans.build import TABLES, Build
from demandcast.runtime import run_concurrently
from demandcast.sources.inputs import Sources
from demandcast.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import to_dataframe, deliver, make_request, write_tables

COLUMN_COUNTS = {
    "staged_requests": 17,
    "staged_holidays": 5,
    "staged_zip_codes": 5,
    "agency_daily_forecast": 25,
    "holiday_calendar": 19,
    "city_daily_metrics": 81,
    "agency_daily_metrics": 82,
    "complaint_daily_metrics": 78,
    "city_daily_features": 60,
    "agency_daily_features": 61,
    "city_weekly_metrics": 16,
    "city_monthly_metrics": 15,
    "agency_weekly_metrics": 24,
    "agency_monthly_metrics": 24,
    "monthly_insights": 5,
}


@pytest.fixture(scope="module")
def builds(spark, odd_source, empty_source):
    """Return the warehouse and table inventory of a full build, keyed by source."""

    def build(source):
        warehouse = Warehouse(spark.newSession())
        inventory = tables.warehouse_build(
            warehouse.spark, source, warehouse.root
        ).collect()
        return source, (warehouse, {row.table_name: row for row in inventory})

    return dict(
        run_concurrently(
            spark, [partial(build, odd_source), partial(build, empty_source)]
        )
    )


def test_inventory_matches_published_tables(builds, odd_source, checker):
    _, inventory = builds[odd_source]
    assert {name: row.column_count for name, row in inventory.items()} == COLUMN_COUNTS
    assert {
        name for name, row in inventory.items() if row.materialized == "table"
    } == set(TABLES)
    for name in inventory.keys() & definitions.statements().keys():
        expected = checker(odd_source).table(name)
        has_requests = "requests" in expected.column_names
        total = sum(expected["requests"].to_pylist()) if has_requests else None
        assert inventory[name][2:] == (expected.num_rows, COLUMN_COUNTS[name], total)


@pytest.mark.parametrize(
    "name", sorted(TABLES.keys() & definitions.statements().keys())
)
def test_stored_tables_match_sql_definitions(name, builds, odd_source, checker):
    warehouse, _ = builds[odd_source]
    expected = checker(odd_source).table(name)
    assert_same_rows(
        warehouse.table(name).read().select(expected.column_names), expected
    )


def test_stored_series_include_calendar_and_variation_columns(
    builds, odd_source, checker
):
    warehouse, _ = builds[odd_source]
    stored_df = warehouse.table("complaint_daily_metrics").read()
    expected = checker(odd_source).query(
        "FROM daily_measures JOIN holiday_calendar USING (asof_date) WHERE grain = 'complaint'"
    )
    assert_same_rows(stored_df, expected.select(stored_df.columns))


@pytest.mark.parametrize("years", [(2021, None), (None, 2019), (2030, 2030)])
def test_excerpt_matches_full_table_filtered_by_date(years, spark, builds, odd_source):
    name = "complaint_daily_metrics"
    date_span = DateSpan.of_years(*years)
    full_df = builds[odd_source][0].table(name).read()
    excerpt_df = Build.at(spark, odd_source).excerpt(name, date_span)
    assert_same_rows(excerpt_df, full_df.filter(date_span.contains("asof_date")))


def test_empty_source_builds_empty_tables_with_all_columns(builds, empty_source):
    _, inventory = builds[empty_source]
    assert {name: row[2:] for name, row in inventory.items()} == {
        name: (0, column_count, None) for name, column_count in COLUMN_COUNTS.items()
    }


def test_daily_metrics_are_empty_when_all_dates_are_null(spark, tmp_path):
    source = write_tables(tmp_path, {"service_requests": [make_request(1, None)]})
    assert tables.agency_daily_metrics(spark, source).isEmpty()


def test_initial_build_needs_no_predictions_and_rebuild_adds_no_duplicates(
    spark, tmp_path
):
    def build_and_count_rows():
        inventory = tables.warehouse_build(spark, str(tmp_path), warehouse.root)
        return dict(inventory.select("table_name", "row_count").collect())

    warehouse = Warehouse(spark)
    deliver(
        tmp_path,
        "service_requests",
        [make_request(1, "2021-01-01"), make_request(2, "2021-01-09")],
    )
    deliver(tmp_path, "holiday_events", [])
    deliver(tmp_path, "zip_census", [])
    initial_counts = build_and_count_rows()
    assert (
        initial_counts["agency_daily_metrics"],
        initial_counts["agency_daily_forecast"],
    ) == (9, 0)
    predictions_df = to_dataframe(
        spark, "agency_predictions", [("PARKS", date(2021, 1, 2), 1.0, "run")]
    )
    warehouse.table("ml_agency_daily_predictions").replace(predictions_df)
    assert build_and_count_rows() == {**initial_counts, "agency_daily_forecast": 1}


def test_stop_on_null_keys_aborts_build(spark, odd_source, warehouse):
    with pytest.raises(tables.DataTestError):
        tables.warehouse_build(
            spark, odd_source, warehouse.root, stop_on_null_keys=True
        )
    assert warehouse.table_names() == []


def test_rebuild_overwrites_only_selected_tables(spark, tmp_path, warehouse):
    def rebuild(*names):
        tables.rebuild_tables(Sources(spark, source), warehouse, names)
        return [
            warehouse.table(name).read().count() for name in (calendar, daily, monthly)
        ]

    calendar = "holiday_calendar"
    daily = "agency_daily_metrics"
    monthly = "city_monthly_metrics"
    source = write_tables(
        tmp_path, {"service_requests": [make_request(1, "2021-01-31")]}
    )
    assert rebuild(calendar, daily, monthly) == [1, 1, 1]
    deliver(source, "service_requests", [make_request(2, "2021-02-02")])
    assert rebuild(monthly) == [1, 1, 1], "the monthly table reads the stored daily one"
    assert rebuild(daily) == [3, 3, 1], "the daily table brings its calendar up to date"
    assert rebuild(monthly) == [3, 3, 2]
    with pytest.raises(ValueError, match="unknown tables: nonsense"):
        rebuild("nonsense")


def test_table_output_is_sorted(spark, odd_source):
    df = tables.agency_monthly_metrics(spark, odd_source).select(
        "agency_code", "asof_month"
    )
    assert df.collect() == sorted(df.collect())


def test_complaint_series_are_sorted_with_single_scan(
    spark, odd_source, checker, capsys
):
    df = tables.complaint_daily_metrics(spark, odd_source)
    df.explain()
    # Range partitioning would scan the stored table a second time to sample it.
    assert "rangepartitioning" not in capsys.readouterr().out
    actual = df.toArrow()
    sort_keys = [(key, "ascending") for key in TABLES["complaint_daily_metrics"].order]
    assert actual.equals(actual.sort_by(sort_keys, null_placement="at_start"))
    assert_same_rows(actual, checker(odd_source).table("complaint_daily_metrics"))
