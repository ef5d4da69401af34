"""Input data for the closure-time model, which uses only features known at request creation."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, dayofweek, log1p

from demandcast.functions.dates import utc_date
from demandcast.operators.service import valid_hours
from demandcast.operators.staging import stage_requests, with_complaint_slug


def aggregate_training_data(
    requests_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the mean of ln(1 + hours) and the request count for each feature combination.

    Only requests opened and closed within the year range are included. Weighted least squares on
    these aggregates is equivalent to fitting individual requests, and scans the log only once.
    """
    opened_in_range = col("created_date") >= _year_start(first_year)
    closed_in_range = col("closed_date") < _year_start(last_year + 1)
    aggregated_df = (
        _with_weekday(
            requests_df.filter(
                opened_in_range & closed_in_range & valid_hours().isNotNull()
            )
        )
        .groupBy("agency", "complaint_type", "borough", "channel", "weekday")
        .agg(avg(log1p(valid_hours())).alias("log_hours"), count("*").alias("requests"))
    )
    return with_complaint_slug(aggregated_df).drop("agency", "complaint_type")


def scoring_rows(requests_df: DataFrame, first_year: int) -> DataFrame:
    """Return staged requests created in or after ``first_year``, including those still open."""
    recent_df = requests_df.filter(col("created_date") >= _year_start(first_year))
    return _with_weekday(stage_requests(recent_df))


def _with_weekday(requests_df: DataFrame) -> DataFrame:
    return requests_df.withColumn(
        "weekday", dayofweek(utc_date("created_date")).cast("string")
    )


def _year_start(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=UTC)
