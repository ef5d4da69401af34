"""Reports on data quality, service levels and demand patterns in the request log.

Daily series are read from ``target`` when stored there, and aggregated from the log otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import (
    clusters,
    geography,
    patterns,
    quality,
    rollups,
    series,
    service,
    sketches,
    smoothing,
    structure,
)
from demandcast.operators.calendars import mark_as_non_holiday
from demandcast.plans.build import Build
from demandcast.plans.demand import Demand
from demandcast.sources.inputs import Sources, read_requests
from demandcast.sources.warehouse import Warehouse


def source_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the log per agency for data quality issues that the key check does not catch."""
    return quality.profile_data_quality(
        read_requests(spark, source, "loaded_at", "incident_zip")
    )


def latest_request_versions(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the log, keeping the latest version of each request."""
    return quality.get_latest_versions(read_requests(spark, source, "loaded_at"))


def complaint_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """List each complaint slug's spelling variants, most common spelling and dates in use."""
    return quality.build_spelling_dictionary(read_requests(spark, source))


def point_in_time_counts(spark: SparkSession, source: str) -> DataFrame:
    """Compare each agency's counts as of forecast time with its final counts."""
    return quality.compute_point_in_time_counts(
        read_requests(spark, source, "loaded_at")
    )


def grain_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile monthly totals across the log, daily and monthly tables, and report shortfalls.

    Tables stored in ``target`` are audited as is. Series for missing tables are recomputed.
    """
    demand = Demand.at(spark, source)
    warehouse = Warehouse(spark, target)

    def read_or_default(table_name: str, default_df: DataFrame) -> DataFrame:
        return (
            warehouse.table(table_name).read()
            if warehouse.has(table_name)
            else default_df
        )

    counts = demand.counts().rows
    date_span = demand.span
    agency_series = series.build_agency_series(counts, date_span)
    monthly_df = read_or_default(
        "city_monthly_metrics", rollups.city_monthly(mark_as_non_holiday(agency_series))
    )
    tables = {
        "city_requests": read_or_default(
            "city_daily_metrics", series.build_city_series(counts, date_span)
        ),
        "agency_requests": read_or_default("agency_daily_metrics", agency_series),
        "complaint_requests": read_or_default(
            "complaint_daily_metrics", demand.by_complaint()
        ),
        "mart_requests": monthly_df.withColumnRenamed("asof_month_date", "asof_date"),
    }
    return quality.reconcile_months(counts, tables)


def closure_survival(spark: SparkSession, source: str) -> DataFrame:
    """Compute closure-time survival curves per agency, accounting for still-open requests."""
    return service.compute_closing_curves(read_requests(spark, source, "loaded_at"))


def closure_time_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact closure-time statistics by agency group and month opened."""
    return service.compute_monthly_closing_times(read_requests(spark, source))


def approx_closure_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate closure-time percentiles at complaint type, agency and city level."""
    return service.compute_closing_percentiles(read_requests(spark, source))


def open_backlog_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count opened requests, closed requests and the open backlog per agency and day."""
    return service.compute_daily_backlog(read_requests(spark, source, "loaded_at"))


def repeat_request_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize repeated reports of the same issue at the same address into episodes."""
    return service.sessionize_reports(read_requests(spark, source, "incident_address"))


def zip_request_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute yearly requests per 1,000 residents for each ZIP code."""
    census = Sources(spark, source).read("zip_census")
    return geography.compute_yearly_zip_rates(
        read_requests(spark, source, "incident_zip"), census
    )


def income_band_service(spark: SparkSession, source: str) -> DataFrame:
    """Summarize request rates and closure times across five ZIP code income bands."""
    census = Sources(spark, source).read("zip_census")
    return geography.summarize_service_by_income(
        read_requests(spark, source, "incident_zip"), census
    )


def approx_distinct_rollups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store daily sketches and merge them to estimate distinct requests and addresses by period."""
    sketch_table = Warehouse(spark, target).table("agency_daily_sketches")
    sketch_table.replace(
        sketches.build_daily_sketches(read_requests(spark, source, "incident_address"))
    )
    return sketches.roll_up_sketches(sketch_table.read())


def approx_address_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """Find the addresses that account for a notable share of each year's requests."""
    return sketches.find_frequent_addresses(
        read_requests(spark, source, "incident_address")
    )


def top_complaints_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Return each month's top ten complaint series by volume, with their share and growth."""
    return patterns.rank_monthly_complaints(read_requests(spark, source))


def weekday_hour_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each agency group's request distribution by hour of week, for shift planning."""
    return patterns.build_hour_of_week_profile(read_requests(spark, source))


def holiday_effects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Measure the effect on agency demand of each day in each holiday window."""
    return patterns.compute_holiday_demand(
        _create_build(spark, source, target).agency_days()
    )


def demand_anomalies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Detect spikes and drops in agency demand relative to the same weekday in recent weeks."""
    return patterns.detect_weekday_anomalies(
        _create_build(spark, source, target).agency_requests()
    )


def monthly_seasonality(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Decompose monthly agency demand into trend, seasonal index and seasonally adjusted rate."""
    monthly_df = rollups.aggregate_agency_months(
        _create_build(spark, source, target).agency_requests()
    )
    return patterns.decompose_seasonality(monthly_df)


def smoothed_baselines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute each agency's exponentially smoothed daily and same-weekday levels."""
    agency_series = _create_build(spark, source, target).agency_requests()
    return smoothing.compute_smoothed_levels(agency_series, series.AGENCY_KEYS)


def smoothing_weight_fit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit the best smoothing weight per complaint series and return it with the next forecast."""
    complaint_series = _create_build(spark, source, target).complaint_requests()
    return smoothing.fit_smoothing_weights(complaint_series, series.COMPLAINT_KEYS)


def calendar_factor_fit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit each agency's demand using only year, month, weekday and holiday factors."""
    return structure.fit_calendar_factors(
        _create_build(spark, source, target).agency_days()
    )


def level_shift_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Segment weekly agency demand at persistent level shifts to identify outdated history."""
    weekly_df = rollups.aggregate_agency_weeks(
        _create_build(spark, source, target).agency_requests()
    )
    return structure.segment_by_level(weekly_df)


def demand_profile_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster complaint series by their weekday and seasonal demand profiles."""
    return clusters.cluster_profiles(
        clusters.build_demand_profiles(read_requests(spark, source))
    )


def _create_build(spark: SparkSession, source: str, target: str | None) -> Build:
    return Build.at(spark, source, target, reuse_stored=True)
