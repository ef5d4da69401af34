"""Demand patterns and anomalies: holidays, seasonality, hourly profiles, rankings and surges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofweek,
    element_at,
    explode,
    expr,
    floor,
    inline,
    lag,
    last_day,
    lead,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from demandcast.functions.columns import not_null
from demandcast.functions.dates import month_start, utc_date, utc_hour
from demandcast.operators import rolling
from demandcast.operators.calendars import DateSpan
from demandcast.operators.rolling import WEEKLY
from demandcast.operators.series import AGENCY_KEYS, COMPLAINT_KEYS
from demandcast.operators.staging import with_agency_group, with_complaint_slug
from demandcast.runtime import materialize

SURGE_HISTORY_DAYS = 28

_HOURS_PER_WEEK = 168
# Keeps a day at exactly the threshold from being flagged by floating-point noise.
_Z_MARGIN = 1e-6


def compute_holiday_demand(agency_daily: DataFrame, weeks_around: int = 4) -> DataFrame:
    """Compare each agency's demand on each day of a holiday period with a non-holiday baseline.

    The baseline is the mean for the same weekday in the surrounding weeks, excluding days that
    fall in any holiday period.
    """
    in_holiday_period = col("has_days_since_holiday")
    baseline_window = (
        Window.partitionBy(*AGENCY_KEYS, "asof_dayofweek")
        .orderBy("asof_date")
        .rowsBetween(-weeks_around, weeks_around)
    )
    expected = avg(when(~in_holiday_period, col("requests"))).over(baseline_window)
    return (
        agency_daily.withColumn("expected", expected)
        .filter(in_holiday_period & col("expected").isNotNull())
        .groupBy(*AGENCY_KEYS, "holiday_name", "days_since_holiday")
        .agg(
            count("*").alias("occurrences"),
            F.sum("requests").alias("requests"),
            F.sum("expected").alias("expected_requests"),
        )
        .withColumn("demand_ratio", try_divide("requests", "expected_requests"))
    )


def detect_weekday_anomalies(
    agency_daily: DataFrame, weeks: int = 28, threshold: float = 3
) -> DataFrame:
    """Find agency days whose absolute z-score against same-weekday history exceeds ``threshold``."""
    lookback_frame = rolling.Frame(-weeks, -1, WEEKLY)
    measures = {
        "weeks_seen": rolling.periods_seen(lookback_frame),
        "expected_requests": rolling.mean(lookback_frame),
        "stddev_requests": rolling.stddev(lookback_frame),
    }
    z_score = try_divide(col("requests") - col("expected_requests"), "stddev_requests")
    return (
        rolling.with_measures(agency_daily, AGENCY_KEYS, "asof_date", measures)
        .filter((col("weeks_seen") == weeks) & (F.abs(z_score) > threshold + _Z_MARGIN))
        .select(
            *AGENCY_KEYS,
            "asof_date",
            "requests",
            "expected_requests",
            "stddev_requests",
            z_score.alias("z_score"),
            when(z_score > 0, "spike").otherwise("drop").alias("direction"),
        )
    )


def detect_surges(
    complaint_counts: DataFrame, factor: int = 3, min_requests: int = 3
) -> DataFrame:
    """Find days when a complaint type's count exceeds ``factor`` times its mean over prior days."""
    lookback = (
        Window.partitionBy(*COMPLAINT_KEYS)
        .orderBy(unix_date("asof_date"))
        .rangeBetween(-SURGE_HISTORY_DAYS, -1)
    )
    scaled_requests = SURGE_HISTORY_DAYS * col("requests")
    prior_total = col("prior_requests")
    return (
        complaint_counts.select(*COMPLAINT_KEYS, "asof_date", "requests")
        .dropna()
        .withColumn(
            "prior_requests", coalesce(F.sum("requests").over(lookback), lit(0))
        )
        .filter(
            (col("requests") >= min_requests) & (scaled_requests > factor * prior_total)
        )
        .withColumn("surge_ratio", try_divide(scaled_requests, prior_total))
    )


def decompose_seasonality(agency_monthly: DataFrame) -> DataFrame:
    """Decompose each agency's complete months into a centered 12-month trend and seasonal index."""
    window = Window.partitionBy(*AGENCY_KEYS).orderBy("asof_month")
    rate = col("daily_rate")
    endpoint_mean = (lag(rate, 6).over(window) + lead(rate, 6).over(window)) / 2
    trend = (F.sum(rate).over(window.rowsBetween(-5, 5)) + endpoint_mean) / 12
    seasonal_window = Window.partitionBy(*AGENCY_KEYS, F.month("asof_month"))
    return (
        agency_monthly.filter(col("request_days") == F.day(last_day("asof_month")))
        .select(
            *AGENCY_KEYS, "asof_month", expr("requests / request_days AS daily_rate")
        )
        .withColumn("trend", trend)
        .withColumn(
            "seasonal_index", avg(try_divide(rate, "trend")).over(seasonal_window)
        )
        .withColumn("adjusted_rate", try_divide(rate, "seasonal_index"))
    )


def rank_monthly_complaints(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top complaint series with their prior-month rank and prior-year count.

    To avoid ranking entire months, the top N are selected within each partition first, and each
    prior-month rank is computed by counting the series that ranked higher.
    """
    month = month_start(utc_date("created_date")).alias("asof_month")
    raw_counts = (
        requests.filter(not_null("created_date", "agency", "complaint_type"))
        .groupBy(month, "agency", "complaint_type")
        .agg(count("*").alias("requests"))
    )
    monthly = materialize(
        with_complaint_slug(raw_counts)
        .groupBy("asof_month", *COMPLAINT_KEYS)
        .agg(F.sum("requests").alias("requests"))
    )
    join_keys = ["asof_month", *COMPLAINT_KEYS]
    sort_key = struct((-col("requests")).alias("size"), *COMPLAINT_KEYS)

    def shift_months(months: int, value: Column) -> DataFrame:
        shifted_month = add_months("asof_month", months).alias("asof_month")
        return monthly.select(shifted_month, *COMPLAINT_KEYS, value)

    position = row_number().over(Window.partitionBy("asof_month").orderBy(sort_key))
    top_series = monthly.withColumn("position", position).filter(
        col("position") <= top_n
    )
    previous_month = shift_months(1, sort_key.alias("standing"))
    previous_sort_keys = (
        top_series.join(previous_month, join_keys)
        .groupBy("asof_month")
        .agg(collect_list("standing").alias("leaders"))
    )
    ranked_at_or_below = F.filter("leaders", lambda top_key: top_key >= col("standing"))
    previous_positions = (
        previous_month.join(previous_sort_keys, "asof_month")
        .select("asof_month", inline(ranked_at_or_below))
        .groupBy(*join_keys)
        .agg(count("*").alias("previous_position"))
    )
    totals = monthly.groupBy("asof_month").agg(
        F.sum("requests").alias("month_requests")
    )
    return (
        top_series.join(totals, "asof_month")
        .join(previous_positions, join_keys, "left")
        .join(shift_months(12, col("requests").alias("year_ago")), join_keys, "left")
        .select(
            "asof_month",
            col("position").cast("long"),
            *COMPLAINT_KEYS,
            "requests",
            expr("requests / month_requests AS share"),
            "previous_position",
            coalesce("year_ago", lit(0)).alias("requests_year_ago"),
            expr("requests / year_ago - 1 AS growth"),
        )
    )


def build_hour_of_week_profile(requests: DataFrame) -> DataFrame:
    """Compute each agency group's request volume for all 168 UTC hours of the week."""
    day = utc_date("created_date")
    hour_of_week = (dayofweek(day) - 1) * 24 + utc_hour("created_date")
    hourly_counts = materialize(
        requests.filter(not_null("created_date"))
        .groupBy("agency", hour_of_week.alias("hour"))
        .agg(count("*").alias("requests"), array(F.min(day), F.max(day)).alias("seen"))
    )
    span = DateSpan.of(hourly_counts.select(explode("seen").alias("asof_date")))
    group_counts = (
        with_agency_group(hourly_counts.filter(not_null("agency")))
        .groupBy("agency_group_code", "hour")
        .agg(F.sum("requests").alias("requests"))
        .groupBy("agency_group_code")
        .agg(
            map_from_entries(collect_list(struct("hour", "requests"))).alias("by_hour"),
            F.sum("requests").alias("group_requests"),
        )
    )
    hour = col("hour").cast("long")
    weekday = floor(hour / 24) + 1
    request_count = coalesce(try_element_at("by_hour", hour), lit(0))
    date_count = element_at(lit(span.dates_per_weekday()), weekday.cast("int"))
    all_hours = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    return group_counts.withColumn("hour", all_hours).select(
        "agency_group_code",
        weekday.alias("asof_dayofweek"),
        (hour % 24).alias("hour_of_day"),
        request_count.alias("requests"),
        (request_count / col("group_requests")).alias("share"),
        try_divide(request_count, date_count).alias("avg_requests"),
    )
