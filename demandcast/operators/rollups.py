"""Weekly and monthly tables, rolled up from the agencies' gap-free daily series.

Because the input is gap-free, ``request_days`` counts calendar dates and ``agency_count``
includes agencies with no requests. Requests with a null agency are excluded from all tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, month, size, year

from demandcast.functions.dates import month_start, week_start
from demandcast.operators.daily import DAY_SPANS
from demandcast.operators.rolling import (
    Measure,
    ahead,
    relative_change_formulas,
    build_measure_family,
    mean,
    preceding,
    preceding_inclusive,
    total,
    trailing,
    with_formulas,
    with_measures,
)
from demandcast.operators.series import AGENCY_KEYS

# Measures for each table: column name template, statistic, frame type and frame lengths.
CITY_WEEKLY_MEASURES = {
    **build_measure_family("requests_next_{}week", total, ahead, (1, 12)),
    **build_measure_family("requests_last_{}week", total, trailing, (3, 6, 12)),
    **build_measure_family("avg_requests_last_{}week", mean, trailing, (3, 6, 12)),
    **build_measure_family("avg_requests_prev_{}week", mean, preceding, (3, 6, 12)),
}
CITY_MONTHLY_MEASURES = {
    **build_measure_family("requests_next_{}month", total, ahead, (1, 12)),
    **build_measure_family("requests_last_{}month", total, trailing, (3, 6, 12)),
    **build_measure_family("avg_requests_prev_{}month", mean, preceding, (3, 6, 12)),
}
AGENCY_WEEKLY_MEASURES = {
    **build_measure_family("requests_next_{}week", total, ahead, (1, 4)),
    **build_measure_family("requests_last_{}week", total, trailing, (4, 12, 28, 52)),
    **build_measure_family("avg_requests_last_{}week", mean, trailing, (4, 12, 28, 52)),
    # These frames are in weeks, but existing dashboards depend on the "day" column names.
    **build_measure_family(
        "avg_requests_prev_{}day", mean, preceding_inclusive, DAY_SPANS
    ),
}
AGENCY_MONTHLY_MEASURES = {
    **build_measure_family("requests_next_{}month", total, ahead, (1, 12)),
    **build_measure_family("requests_last_{}month", total, trailing, (3, 6, 12)),
    **build_measure_family("avg_requests_last_{}month", mean, trailing, (3, 6, 12)),
    **build_measure_family("requests_prev_{}month", total, preceding, (1, 3, 6, 12)),
}
AGENCY_MONTHLY_GROWTH = {
    **relative_change_formulas(
        "requests_pop_{}month", "requests", "requests_prev_{}month", (1,)
    ),
    **relative_change_formulas(
        "requests_pop_{}month",
        "requests_last_{}month",
        "requests_prev_{}month",
        (3, 6, 12),
    ),
}


def aggregate_agency_weeks(agency_daily: DataFrame) -> DataFrame:
    """Count days and requests per agency and Sunday-to-Saturday week."""
    return _aggregate_agency_periods(agency_daily, _week())


def aggregate_agency_months(agency_daily: DataFrame) -> DataFrame:
    """Count days and requests per agency and month."""
    return _aggregate_agency_periods(agency_daily, _month())


def agency_weekly(agency_daily: DataFrame) -> DataFrame:
    """Build the weekly agency rollup with share of city totals and rolling measures."""
    weekly = _build_agency_rollup(agency_daily, _week(), AGENCY_WEEKLY_MEASURES)
    return weekly.drop("pct_city_request_days")


def agency_monthly(agency_daily: DataFrame) -> DataFrame:
    """Build the monthly agency rollup with share of city totals, rolling measures and growth."""
    monthly = _build_agency_rollup(agency_daily, _month(), AGENCY_MONTHLY_MEASURES)
    return with_formulas(monthly, AGENCY_MONTHLY_GROWTH)


def city_weekly(agency_daily: DataFrame) -> DataFrame:
    """Build the weekly citywide rollup with rolling measures."""
    weekly = _aggregate_city_periods(agency_daily, _week()).drop("holiday_count")
    return with_measures(weekly, (), "asof_week", CITY_WEEKLY_MEASURES)


def city_monthly(agency_daily: DataFrame) -> DataFrame:
    """Build the monthly citywide rollup with rolling measures."""
    monthly = _aggregate_city_periods(agency_daily, _month()).select(
        col("asof_month").alias("asof_month_date"),
        month("asof_month").cast("long").alias("asof_month"),
        year("asof_month").cast("long").alias("asof_year"),
        "agency_count",
        "holiday_count",
        "request_days",
        "requests",
    )
    return with_measures(monthly, (), "asof_month_date", CITY_MONTHLY_MEASURES)


def _week() -> Column:
    return week_start("asof_date").alias("asof_week")


def _month() -> Column:
    return month_start("asof_date").alias("asof_month")


def _aggregate_agency_periods(agency_daily: DataFrame, period: Column) -> DataFrame:
    return agency_daily.groupBy(period, *AGENCY_KEYS).agg(
        count("*").alias("request_days"), F.sum("requests").alias("requests")
    )


def _aggregate_city_periods(agency_daily: DataFrame, period: Column) -> DataFrame:
    """Compute citywide totals per period. The non-holiday placeholder counts as a holiday name."""
    # Every agency has a row on every date, so plain counts are equivalent to distinct counts.
    daily_totals = agency_daily.groupBy("asof_date", "holiday_name").agg(
        count("*").alias("agencies"), F.sum("requests").alias("requests")
    )
    return daily_totals.groupBy(period).agg(
        F.max("agencies").alias("agency_count"),
        F.max("holiday_name").alias("holiday_name"),
        size(collect_set("holiday_name")).cast("long").alias("holiday_count"),
        count("*").alias("request_days"),
        F.sum("requests").alias("requests"),
    )


def _build_agency_rollup(
    agency_daily: DataFrame, period: Column, measures: Mapping[str, Measure]
) -> DataFrame:
    agency_totals = _aggregate_agency_periods(agency_daily, period)
    time_col = agency_totals.columns[0]
    city_totals = _aggregate_city_periods(agency_daily, period).selectExpr(
        time_col,
        "holiday_name",
        "request_days AS city_days",
        "requests AS city_requests",
    )
    return (
        with_measures(agency_totals, AGENCY_KEYS, time_col, measures)
        .join(city_totals, time_col)
        .selectExpr(
            time_col,
            *AGENCY_KEYS,
            "holiday_name",
            "request_days",
            "requests",
            "city_requests",
            "request_days / city_days AS pct_city_request_days",
            "try_divide(requests, city_requests) AS pct_city_requests",
            *measures,
        )
    )
