"""Prompts for monthly summaries. Each prompt ends with one line of JSON metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, date_format, format_string, lit, struct

from demandcast.functions.dates import in_years
from demandcast.functions.json_text import to_json_with_nulls
from demandcast.operators.rollups import CITY_MONTHLY_MEASURES

FIRST_SUMMARY_YEAR = 2021

CITY_FIELDS = (
    "agency_count",
    "holiday_count",
    "request_days",
    "requests",
    *CITY_MONTHLY_MEASURES,
)
AGENCY_FIELDS = (
    "requests",
    "pct_city_requests",
    "requests_last_12month",
    "requests_pop_1month",
    "requests_pop_12month",
)

# Format arguments: month, metrics.
CITY_PROMPT = (
    "You are a data analyst for a city's service desk, writing the briefing for %s.\n"
    "In the figures below, requests is the month's total, agency_count the number of agencies, "
    "holiday_count the number of distinct holiday labels (ordinary days count as one) and "
    "request_days the days covered. The requests_last fields are totals ending with this month, "
    "the avg_requests_prev fields are monthly means of the periods before those, and the "
    "requests_next fields are the actual totals of later months, not forecasts. Null means that "
    "the period is outside the records.\n"
    "In two or three sentences, describe the seasonality, the month-over-month trend and any "
    "anomalies.\n\n%s"
)
# Format arguments: agency, month, metrics.
AGENCY_PROMPT = (
    "You are a data analyst for a city's service desk, briefing the agency %s on %s.\n"
    "In the figures below, requests is the month's total, pct_city_requests its fraction of the "
    "city's, and requests_last_12month the total of the twelve months ending with it. The "
    "requests_pop fields give the change, as a fraction, on the month before and on the twelve "
    "months before. Null means that there is nothing to compare with.\n"
    "In two or three sentences, describe the trend and any anomalies.\n\n%s"
)


def month_id(month_column: str) -> Column:
    """Format a date column as ``yyyy-MM``, e.g. 2021-03."""
    return date_format(month_column, "yyyy-MM")


def build_city_prompts(
    monthly_df: DataFrame,
    first_year: int = FIRST_SUMMARY_YEAR,
    template: str = CITY_PROMPT,
) -> DataFrame:
    """Build the label, JSON metrics and prompt for each month from ``first_year`` onward."""
    metrics_df = monthly_df.filter(in_years("asof_month_date", first_year)).select(
        "asof_month_date",
        _month_label("asof_month_date").alias("month_label"),
        to_json_with_nulls(struct(*CITY_FIELDS)).alias("metrics_text"),
    )
    prompt = format_string(template, "month_label", "metrics_text")
    return metrics_df.withColumn("prompt_text", prompt)


def build_agency_prompts(
    monthly_df: DataFrame,
    first_year: int = FIRST_SUMMARY_YEAR,
    template: str = AGENCY_PROMPT,
) -> DataFrame:
    """Build the ID, request count and prompt per agency and month from ``first_year`` onward."""
    metrics_json = to_json_with_nulls(struct(*AGENCY_FIELDS))
    prompt = format_string(
        template, "agency_code", _month_label("asof_month"), metrics_json
    )
    return monthly_df.filter(in_years("asof_month", first_year)).select(
        "agency_code",
        "asof_month",
        concat(month_id("asof_month"), lit("/"), "agency_code").alias("insight_id"),
        "requests",
        prompt.alias("prompt_text"),
    )


def _month_label(month_column: str) -> Column:
    return date_format(month_column, "MMMM yyyy")
