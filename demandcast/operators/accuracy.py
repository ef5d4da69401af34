"""Accuracy metrics, gap detection and derived outputs for stored forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    element_at,
    greatest,
    lag,
    lit,
    size,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from demandcast.functions.dates import week_start
from demandcast.operators.comparison import BASELINE, get_latest_predictions
from demandcast.operators.metrics import regression_metrics

AGENCY_DAY_KEYS = ["agency_code", "asof_date"]
PREDICTED = "predicted_requests_next_1day"


def compute_run_metrics(predictions: DataFrame, agency_metrics: DataFrame) -> DataFrame:
    """Compute regression metrics per scoring run and model, including superseded predictions."""
    run_keys = ["model_run_id", "model_id"]
    labels_df = agency_metrics.select(*AGENCY_DAY_KEYS, "requests_next_1day")
    joined_df = (
        predictions.select(*AGENCY_DAY_KEYS, *run_keys, PREDICTED, "predicted_at")
        .distinct()
        .join(labels_df, AGENCY_DAY_KEYS)
        .drop(*AGENCY_DAY_KEYS)
    )
    latest_predicted_at = F.max("predicted_at").alias("predicted_at")
    metrics_df = regression_metrics(
        joined_df, run_keys, "requests_next_1day", PREDICTED, [latest_predicted_at]
    )
    return metrics_df.drop("label_mean", "label_variance")


def compute_monthly_accuracy(comparison: DataFrame) -> DataFrame:
    """Compute bias and error metrics for the next-day forecast per agency and month."""
    error = col("error_tomorrow")
    return (
        comparison.filter(error.isNotNull())
        .groupBy("agency_code", "month_date")
        .agg(
            count("*").alias("scored_days"),
            F.sum("requests_tomorrow").alias("actual_requests"),
            F.sum("predicted_requests_tomorrow").alias("predicted_requests"),
            avg(error).alias("bias"),
            avg("abs_error_tomorrow").alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg("abs_pct_error_tomorrow").alias("mape"),
            try_divide(F.sum("abs_error_tomorrow"), F.sum("requests_tomorrow")).alias(
                "wape"
            ),
        )
    )


def compute_weekly_city_forecast(
    comparison: DataFrame, agency_metrics: DataFrame
) -> DataFrame:
    """Sum agency forecasts by week and compute the share of citywide demand they cover."""
    predicted = F.sum("predicted_requests_tomorrow")
    actual = F.sum("requests_tomorrow")
    scored_df = (
        comparison.filter(col("error_tomorrow").isNotNull())
        .groupBy("week_date")
        .agg(
            count_distinct("agency_code").alias("agencies"),
            count("*").alias("scored_days"),
            predicted.alias("predicted_requests"),
            actual.alias("actual_requests"),
            F.sum("baseline_tomorrow").alias("baseline_requests"),
            try_divide(predicted - actual, actual).alias("pct_error"),
        )
    )
    city_totals_df = agency_metrics.groupBy(
        week_start("asof_date").alias("week_date")
    ).agg(F.sum("requests_next_1day").alias("city_requests"))
    coverage = try_divide("actual_requests", "city_requests")
    return scored_df.join(city_totals_df, "week_date").withColumn("coverage", coverage)


def compare_with_baselines(
    predictions: DataFrame, agency_metrics: DataFrame
) -> DataFrame:
    """Compare each agency's forecast error with two baselines available at forecast time.

    The comparison's ``baseline_tomorrow`` leaks tomorrow's count, so the fair baseline uses the
    same-weekday mean lagged by six days. The naive baseline repeats today's count.
    """
    agency_window = Window.partitionBy("agency_code").orderBy("asof_date")
    baselines_df = agency_metrics.select(
        *AGENCY_DAY_KEYS,
        "requests",
        "requests_next_1day",
        lag(BASELINE, 6).over(agency_window).alias("fair_baseline"),
    ).dropna()

    def mean_absolute_error(prediction_column: str) -> Column:
        return avg(F.abs(col(prediction_column) - col("requests_next_1day")))

    return (
        baselines_df.join(_get_valid_forecasts(predictions), AGENCY_DAY_KEYS)
        .groupBy("agency_code")
        .agg(
            count("*").alias("scored_days"),
            mean_absolute_error(PREDICTED).alias("model_mae"),
            mean_absolute_error("fair_baseline").alias("baseline_mae"),
            mean_absolute_error("requests").alias("naive_mae"),
        )
        .withColumn("skill", 1 - try_divide("model_mae", "baseline_mae"))
    )


def compute_prediction_intervals(
    comparison: DataFrame, history_days: int = 90, min_errors: int = 14
) -> DataFrame:
    """Compute an 80% prediction interval per forecast from the agency's errors on prior days."""
    history_window = (
        Window.partitionBy("agency_code")
        .orderBy(unix_date("asof_date"))
        .rangeBetween(-history_days, -1)
    )
    predicted = col("predicted_requests_tomorrow")
    num_errors = size("errors")

    def interval_bound(decile: int) -> Column:
        error = element_at("errors", ceil(num_errors * decile / 10).cast("int"))
        return when(num_errors >= min_errors, greatest(predicted - error, lit(0.0)))

    return (
        comparison.filter(predicted.isNotNull())
        .withColumn(
            "errors", sort_array(collect_list("error_tomorrow").over(history_window))
        )
        .select(
            *AGENCY_DAY_KEYS,
            predicted,
            "requests_tomorrow",
            num_errors.cast("long").alias("history_days"),
            interval_bound(9).alias("lower_bound"),
            interval_bound(1).alias("upper_bound"),
        )
    )


def find_forecast_gaps(predictions: DataFrame, agency_daily: DataFrame) -> DataFrame:
    """Find runs of consecutive days without a valid forecast for each agency."""
    missing_df = agency_daily.join(
        _get_valid_forecasts(predictions), AGENCY_DAY_KEYS, "left_anti"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy("agency_code").orderBy("asof_date")
    )
    return (
        missing_df.withColumn("stretch", date_sub("asof_date", row_number))
        .groupBy("agency_code", "stretch")
        .agg(
            F.min("asof_date").alias("gap_start"),
            F.max("asof_date").alias("gap_end"),
            count("*").alias("gap_days"),
            F.sum("requests").alias("requests"),
        )
        .drop("stretch")
    )


def allocate_to_complaints(
    predictions: DataFrame, complaint_metrics: DataFrame
) -> DataFrame:
    """Allocate each agency forecast to complaint types by their trailing 28-day request share."""
    recent_requests = col("requests_last_28day")
    return (
        complaint_metrics.filter(recent_requests > 0)
        .join(_get_valid_forecasts(predictions), AGENCY_DAY_KEYS)
        .withColumn(
            "share",
            recent_requests
            / F.sum(recent_requests).over(Window.partitionBy(*AGENCY_DAY_KEYS)),
        )
        .select(
            "agency_code",
            "complaint_type_normalized",
            "asof_date",
            "share",
            (col("share") * col(PREDICTED)).alias("allocated_requests"),
            col("requests_next_1day").alias("requests_tomorrow"),
        )
    )


def _get_valid_forecasts(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per agency and day, dropping it if it is null."""
    return (
        get_latest_predictions(predictions).select(*AGENCY_DAY_KEYS, PREDICTED).dropna()
    )
