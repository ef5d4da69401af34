"""Service metrics: closing times, backlog and repeated reports.

Percentiles are computed from histograms of whole hours. Each histogram is partially aggregated
per task and bounded by the log's time range, so exact percentiles cost no more than estimates.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    pmod,
    product,
    size,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from demandcast.functions.columns import not_null
from demandcast.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    elapsed_hours,
    month_start,
    utc_date,
)
from demandcast.operators.calendars import DateSpan
from demandcast.operators.quality import get_current_lifetimes
from demandcast.operators.ranking import (
    with_cumulative_counts,
    quantile,
    cumulative_window,
)
from demandcast.operators.series import AGENCY_KEYS, COMPLAINT_KEYS, fill_gaps, log_span
from demandcast.operators.staging import (
    with_agency_code,
    with_agency_group,
    with_complaint_slug,
)
from demandcast.runtime import materialize

MEDIAN = Fraction(1, 2)
P90 = Fraction(9, 10)
P99 = Fraction(99, 100)

# Reports are counted per address hash bucket. The largest buckets above this threshold are skewed.
BUSY_REPORTS = 50_000
_ADDRESS_BUCKETS = 2**16
_MOST_BUSY_BUCKETS = 2**12
_EPISODE_KEYS = (*COMPLAINT_KEYS, "incident_address")


def valid_hours() -> Column:
    """Return the hours to close, or null unless the request closed at or after its creation."""
    is_valid = col("closed_date") >= col("created_date")
    return when(is_valid, expr(elapsed_hours("created_date", "closed_date")))


def build_closing_histogram(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a cumulative histogram of valid ``hours`` per group, for use with ``quantile``.

    Requests without valid hours are grouped under null and counted in ``requests``, not ``rows``.
    """
    histogram = (
        requests.withColumn("hours", valid_hours())
        .groupBy(*keys, "hours")
        .agg(
            count("*").alias("requests"),
            count_if(col("closed_date").isNull()).alias("still_open"),
            count("hours").alias("rows"),
        )
    )
    return with_cumulative_counts(histogram, keys, "hours")


def compute_monthly_closing_times(requests: DataFrame) -> DataFrame:
    """Compute open, invalid and closed counts and closing times per agency group and month."""
    keys = ["agency_group_code", "asof_month"]
    with_month = with_agency_group(
        requests.filter(not_null("agency", "created_date"))
    ).withColumn("asof_month", month_start(utc_date("created_date")))
    total_hours = F.sum(col("hours").cast("double") * col("rows"))
    return (
        build_closing_histogram(with_month, keys)
        .groupBy(*keys)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("still_open").alias("still_open"),
            F.sum(expr("requests - still_open - rows")).alias("invalid"),
            F.sum("rows").alias("closed"),
            try_divide(total_hours, F.sum("rows")).alias("mean_hours"),
            quantile("hours", MEDIAN).alias("median_hours"),
            quantile("hours", P90).alias("p90_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def compute_closing_percentiles(requests: DataFrame) -> DataFrame:
    """Compute closing-time percentiles at complaint type, agency and city level."""
    raw_counts = (
        requests.select("agency", "complaint_type", valid_hours().alias("hours"))
        .dropna()
        .groupBy("agency", "complaint_type", "hours")
        .agg(count("*").alias("rows"))
    )
    level = (
        when(col("agency_code").isNull(), "city")
        .when(col("complaint_type_normalized").isNull(), "agency")
        .otherwise("type")
    )
    grouping_sets = [["hours", *COMPLAINT_KEYS], ["hours", *AGENCY_KEYS], ["hours"]]
    histogram = (
        with_complaint_slug(raw_counts)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sum("rows").alias("rows"))
    )
    return (
        with_cumulative_counts(histogram, COMPLAINT_KEYS, "hours")
        .groupBy(level.alias("level"), *COMPLAINT_KEYS)
        .agg(
            F.sum("rows").alias("closed"),
            F.min("hours").alias("min_hours"),
            quantile("hours", MEDIAN).alias("p50_hours"),
            quantile("hours", P90).alias("p90_hours"),
            quantile("hours", P99).alias("p99_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def compute_closing_curves(
    requests: DataFrame, horizons: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Estimate each agency's median closing time and the share closed within each horizon.

    Horizons are in 24-hour days. Using only closed requests would favor agencies that leave hard
    ones open, so the Kaplan-Meier (1958) estimator includes open requests, right-censored at the
    end of the log's last date. A later closing date is a placeholder and is treated as still open.
    Requests closed before their creation are invalid: they are counted but excluded from the curve.
    """
    censor_time = (log_span(requests).last + 1) * MICROS_PER_DAY
    opened = unix_micros("created_date")
    closed = unix_micros("closed_date")
    # Round durations to whole hours: up for closed requests, down for censored ones.
    hours = (
        when(closed < opened, None)
        .when(closed < censor_time, ceil((closed - opened) / MICROS_PER_HOUR))
        .otherwise(floor((censor_time - opened) / MICROS_PER_HOUR))
    )
    closings = count_if((closed >= opened) & (closed < censor_time)).alias("closings")
    histogram = (
        with_agency_code(
            get_current_lifetimes(requests).filter(not_null("agency", "created_date"))
        )
        .groupBy(*AGENCY_KEYS, hours.alias("hours"))
        .agg(count("*").alias("rows"), closings)
    )
    # Null hours sort first, which removes invalid requests from the risk set before any closing.
    step_survival = 1 - col("closings") / (col("group_rows") - col("rows_before"))
    closed_share = 1 - product(step_survival).over(
        Window.partitionBy(*AGENCY_KEYS).orderBy("hours")
    )
    agg_exprs = [
        "sum(rows) AS requests",
        "sum(if(hours IS NULL, rows, 0)) AS invalid_closings",
        "sum(if(hours IS NULL, 0, rows - closings)) AS still_open",
        *[
            f"max(if(hours <= {24 * n}, closed_share, 0)) AS closed_within_{n}day"
            for n in horizons
        ],
        # Round so that floating-point error cannot push a share of exactly 0.5 below the threshold.
        "min(if(round(closed_share, 9) >= 0.5, hours, NULL)) AS median_hours",
    ]
    return (
        with_cumulative_counts(histogram, AGENCY_KEYS, "hours")
        .withColumn("closed_share", closed_share)
        .groupBy(*AGENCY_KEYS)
        .agg(*map(expr, agg_exprs))
    )


def compute_daily_backlog(requests: DataFrame) -> DataFrame:
    """Compute each agency's daily opened and closed counts, backlog and mean backlog age.

    Each request is counted once, in its latest state. The backlog is the running sum of opened
    minus closed, and every request that was open on the previous day ages by one day.
    """
    open_date = utc_date("created_date")
    close_date = when(
        col("closed_date").isNotNull(), greatest(utc_date("closed_date"), open_date)
    )
    value_cols = ("opened", "closed", "closed_age")

    def build_event(day: Column, *values: Column | int) -> Column:
        fields = [
            lit(value).alias(name)
            for name, value in zip(value_cols, values, strict=True)
        ]
        return struct(day.alias("asof_date"), *fields)

    events = array(
        build_event(open_date, 1, 0, 0),
        build_event(close_date, 0, 1, datediff(close_date, open_date)),
    )
    daily_totals = materialize(
        with_agency_code(
            get_current_lifetimes(requests).filter(not_null("agency", "created_date"))
        )
        .select(*AGENCY_KEYS, inline(events))
        .groupBy(*AGENCY_KEYS, "asof_date")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
    )
    running_window = cumulative_window(
        Window.partitionBy(*AGENCY_KEYS).orderBy("asof_date")
    )
    backlog = col("backlog")
    total_open_age = F.sum(backlog - col("closed_age")).over(running_window) - backlog
    return (
        fill_gaps(
            daily_totals,
            AGENCY_KEYS,
            DateSpan.of(daily_totals.filter("opened > 0")),
            value_cols,
        )
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(running_window)
        )
        .withColumn("mean_age_days", try_divide(total_open_age, backlog))
        .drop("closed_age")
    )


def sessionize_reports(requests: DataFrame) -> DataFrame:
    """Group reports into episodes per complaint type and address, split at gaps of 24 hours or more.

    Most addresses need a single shuffle and sort. That would overload one task for a skewed
    address, so those reports are pre-aggregated by day, which takes four shuffles.
    """
    with_address = requests.filter(col("incident_address") != "")
    bucket = pmod(xxhash64("incident_address"), lit(_ADDRESS_BUCKETS))
    skewed_buckets = (
        with_address.groupBy(bucket.alias("busy_bucket"))
        .agg(count("*").alias("reports"))
        .filter(col("reports") > BUSY_REPORTS)
        .orderBy(desc("reports"), "busy_bucket")
        .limit(_MOST_BUSY_BUCKETS)
    )
    valid_requests = with_address.filter(
        not_null("created_date", "agency", "complaint_type")
    )
    reports = with_complaint_slug(valid_requests).select(
        *_EPISODE_KEYS, "created_date", "unique_key"
    )
    regular_reports, skewed_reports = (
        reports.join(broadcast(skewed_buckets), bucket == col("busy_bucket"), join_type)
        for join_type in ("left_anti", "left_semi")
    )
    return _episodes_from_reports(regular_reports).unionByName(
        _episodes_from_days(skewed_reports)
    )


def _episodes_from_reports(reports: DataFrame) -> DataFrame:
    """Sessionize addresses whose reports can be sorted in a single task."""
    report_window = Window.partitionBy(*reversed(_EPISODE_KEYS)).orderBy("created_date")
    gap = unix_micros("created_date") - unix_micros(
        lag("created_date").over(report_window)
    )
    episode_start = when(col("opens"), col("created_date"))
    episode_window = Window.partitionBy(*reversed(_EPISODE_KEYS), "started_at")
    metrics = {
        "ended_at": F.max("created_date").over(episode_window),
        "log_rows": count("*").over(episode_window),
        "distinct_requests": size(collect_set("unique_key").over(episode_window)).cast(
            "long"
        ),
    }
    # Keep the first report of each episode. A groupBy would build several hash tables instead.
    return (
        reports.withColumn("opens", isnull(gap) | (gap >= 24 * MICROS_PER_HOUR))
        .withColumn("started_at", F.max(episode_start).over(report_window))
        .withColumns(metrics)
        .filter("opens")
        .select(*_EPISODE_KEYS, "started_at", *metrics)
    )


def _episodes_from_days(reports: DataFrame) -> DataFrame:
    """Sessionize addresses with any number of reports by pre-aggregating per day.

    Reports on the same UTC date always share an episode, so only the daily aggregates need
    sorting. The calendar's length then bounds the sort, even for the most skewed address.
    """
    reports = reports.withColumns(
        {
            "day": utc_date("created_date"),
            "started_at": col("created_date"),
            "ended_at": col("created_date"),
            "log_rows": lit(1),
        }
    )
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("log_rows").alias("log_rows"),
    ]
    # A request is new to an episode unless its key was last seen on one of the episode's days.
    last_seen = lag("day").over(
        Window.partitionBy("unique_key", *_EPISODE_KEYS).orderBy("day")
    )
    daily_totals = (
        reports.groupBy("unique_key", *_EPISODE_KEYS, "day")
        .agg(*agg_exprs)
        .withColumn("last_seen", last_seen)
        .groupBy(*_EPISODE_KEYS, "day", "last_seen")
        .agg(*agg_exprs, count("unique_key").alias("keys"))
    )
    day_window = Window.partitionBy(*reversed(_EPISODE_KEYS)).orderBy(
        "started_at", "last_seen"
    )
    previous_end = F.max("ended_at").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = unix_micros("started_at") - unix_micros(previous_end)
    opening_day = when(gap < 24 * MICROS_PER_HOUR, None).otherwise(col("day"))
    new_key_count = when(col("last_seen") >= col("first_day"), 0).otherwise(col("keys"))
    return (
        daily_totals.withColumn("opening_day", opening_day)
        .withColumn(
            "first_day", F.max("opening_day").over(cumulative_window(day_window))
        )
        .groupBy(*_EPISODE_KEYS, "first_day")
        .agg(*agg_exprs, F.sum(new_key_count).alias("distinct_requests"))
        .drop("first_day")
    )
