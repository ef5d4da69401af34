"""Jobs that publish warehouse views and rebuild tables, individually or as a full build."""

from __future__ import annotations

import logging
from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from demandcast.insights.generation import TextService
from demandcast.insights.prompts import build_agency_prompts, build_city_prompts
from demandcast.insights.summaries import generate_missing_responses
from demandcast.operators import comparison, rollups
from demandcast.operators.calendars import mark_as_non_holiday
from demandcast.operators.daily import select_core_columns, with_daily_measures
from demandcast.operators.quality import find_null_violations
from demandcast.operators.series import (
    AGENCY_KEYS,
    COMPLAINT_KEYS,
    count_with_display_name,
)
from demandcast.plans import publishing
from demandcast.plans.build import TABLES, Build
from demandcast.plans.demand import Demand
from demandcast.runtime import union_by_name
from demandcast.sources.inputs import MissingTableError, Sources, read_requests
from demandcast.sources.schemas import AGENCY_PREDICTIONS
from demandcast.sources.warehouse import Warehouse, publish_query, publish_view

logger = logging.getLogger(__name__)


class DataTestError(ValueError):
    """Raised when source data fails a data quality check in strict mode."""


def request_key_check(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Return requests with a null key and log the count. If ``strict``, raise when any exist."""
    requests = Sources(spark, source).read("service_requests", required=["unique_key"])
    violations_df = find_null_violations(requests, "unique_key")
    null_count = violations_df.count()
    message = (
        f"{'FAIL' if null_count else 'PASS'}: {null_count} requests have no unique_key"
    )
    if null_count and strict:
        raise DataTestError(message)
    logger.log(logging.WARNING if null_count else logging.INFO, message)
    return violations_df


def staged_requests(spark: SparkSession, source: str) -> DataFrame:
    """Publish the requests staging view with agency codes, complaint slugs and hours to close."""
    return publishing.publish_staged(Sources(spark, source), "staged_requests")


def staged_holidays(spark: SparkSession, source: str) -> DataFrame:
    """Publish the staging view of home-region holidays, deduplicated by date."""
    return publishing.publish_staged(Sources(spark, source), "staged_holidays")


def staged_zip_codes(spark: SparkSession, source: str) -> DataFrame:
    """Publish the ZIP code census data as a pass-through view with a stable name."""
    return publishing.publish_staged(Sources(spark, source), "staged_zip_codes")


def daily_complaint_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count requests by day, agency and complaint slug, using one raw value as the display name."""
    return count_with_display_name(read_requests(spark, source))


def holiday_calendar(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the request log's date spine with nearest holiday windows and time encodings."""
    return Build.at(spark, source, target).deliver("holiday_calendar")


def city_daily_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write citywide daily metrics and return the counts, labels and rolling measures."""
    return select_core_columns(
        Build.at(spark, source, target).deliver("city_daily_metrics"), ()
    )


def agency_daily_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write daily metrics per agency and return the counts, labels and rolling measures."""
    metrics_df = Build.at(spark, source, target).deliver("agency_daily_metrics")
    return select_core_columns(metrics_df, AGENCY_KEYS)


def complaint_daily_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write daily metrics per complaint type and return the counts, labels and measures."""
    metrics_df = Build.at(spark, source, target).deliver("complaint_daily_metrics")
    return select_core_columns(metrics_df, COMPLAINT_KEYS)


def city_daily_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the citywide daily feature table, filling undefined measures with 0."""
    return Build.at(spark, source, target).deliver("city_daily_features")


def agency_daily_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the forecasting feature table and return it without the duplicate flag column."""
    features_df = Build.at(spark, source, target).deliver("agency_daily_features")
    return features_df.drop("has_requests_next_7day")


def city_weekly_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the citywide weekly rollup with forward, trailing and prior-period measures."""
    return Build.at(spark, source, target).deliver("city_weekly_metrics")


def city_monthly_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the citywide monthly rollup with forward, trailing and prior-period measures."""
    return Build.at(spark, source, target).deliver("city_monthly_metrics")


def agency_weekly_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the weekly agency rollup with share of the city total and rolling measures."""
    return Build.at(spark, source, target).deliver("agency_weekly_metrics")


def agency_monthly_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the monthly agency rollup with share of the city total, rolling measures and growth."""
    return Build.at(spark, source, target).deliver("agency_monthly_metrics")


def agency_daily_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Publish a view comparing the latest stored predictions to actuals and a weekday baseline."""
    sources = Sources(spark, source)
    demand = Demand(sources).by_agency()
    metrics_df = with_daily_measures(demand, AGENCY_KEYS, comparison.REQUIRED_MEASURES)
    publish_view(metrics_df, "agency_daily_actuals")
    predictions_sql = sources.live_relation(
        "agency_predictions", AGENCY_PREDICTIONS.names
    )
    query = comparison.comparison_sql(predictions_sql, "agency_daily_actuals")
    return publish_query(spark, query, comparison.FORECAST_VIEW)


def monthly_insight_prompts(spark: SparkSession, source: str) -> DataFrame:
    """Return the JSON metrics and summarization prompt for each recent month."""
    return build_city_prompts(Build.at(spark, source).table("city_monthly_metrics"))


def monthly_insights(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    text_service: TextService = TextService(),
) -> DataFrame:
    """Generate and write an LLM summary for each recent month."""
    return Build.at(spark, source, target, text_service=text_service).deliver(
        "monthly_insights"
    )


def agency_monthly_insights(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    text_service: TextService = TextService(),
) -> DataFrame:
    """Write a summary per agency and recent month, generating only the missing ones."""
    monthly_df = rollups.agency_monthly(
        mark_as_non_holiday(Demand.at(spark, source).by_agency())
    )
    insights_table = Warehouse(spark, target).table("agency_monthly_insights")
    generate_missing_responses(
        build_agency_prompts(monthly_df), insights_table, text_service
    )
    return insights_table.read().drop("prompt_text", "full_response")


def rebuild_tables(
    sources: Sources,
    warehouse: Warehouse,
    names: Collection[str],
    text_service: TextService = TextService(),
) -> DataFrame:
    """Rebuild only the named tables and return their inventory. Stored inputs are reused as is."""
    Build(sources, warehouse, text_service, reuse_stored=True).store(names)
    return union_by_name(
        _build_inventory_row(name, "table", warehouse.table(name).read())
        for name in names
    )


def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    text_service: TextService = TextService(),
    stop_on_null_keys: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Validate the sources, build all views and tables, and return their inventory.

    Each table is replaced atomically, so an interrupted build is safe to rerun. Views are
    registered in the session, and in the catalog if ``database`` is set. They reflect later writes.
    """
    build = Build.at(spark, source, target, text_service=text_service)
    for name in publishing.STAGED_VIEWS.values():
        build.sources.read(name)
    with suppress(MissingTableError):
        build.sources.read("agency_predictions")
    request_key_check(spark, source, strict=stop_on_null_keys)
    build.store()
    if database:
        publishing.publish_to_catalog(build.warehouse, database, build.sources)
    publishing.publish_to_session(build.warehouse, build.sources)
    views = (*publishing.STAGED_VIEWS, comparison.FORECAST_VIEW)
    return union_by_name(
        _build_inventory_row(name, kind, spark.table(name))
        for kind, names in (("view", views), ("table", TABLES))
        for name in names
    )


def _build_inventory_row(name: str, kind: str, rows: DataFrame) -> DataFrame:
    total = F.sum("requests") if "requests" in rows.columns else lit(None)
    return rows.agg(
        lit(name).alias("table_name"),
        lit(kind).alias("materialized"),
        count("*").alias("row_count"),
        lit(len(rows.columns)).cast("long").alias("column_count"),
        total.cast("long").alias("total_requests"),
    )
