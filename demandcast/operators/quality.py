"""Request log quality checks: invalid values, duplicates, spellings, late and missing rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    trim,
    when,
)

from demandcast.functions.cleaning import ZIP5_PATTERN, complaint_slug
from demandcast.functions.columns import not_null
from demandcast.functions.dates import month_start, utc_date
from demandcast.operators.daily import with_daily_measures
from demandcast.operators.ranking import cumulative_window
from demandcast.operators.series import AGENCY_KEYS, COMPLAINT_KEYS, fill_gaps, log_span
from demandcast.operators.staging import with_agency_code
from demandcast.runtime import union_by_name

# Window length in days -> (final count column, point-in-time count column).
_KNOWN_COUNTS = {
    1: ("requests", "known_requests"),
    7: ("requests_last_7day", "known_last_7day"),
    28: ("requests_last_28day", "known_last_28day"),
}


def find_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Return the rows that fail a not-null check on ``column``."""
    return df.filter(F.col(column).isNull())


def profile_data_quality(requests: DataFrame) -> DataFrame:
    """Count the rows failing each quality check, per agency. A row can fail several checks."""
    key = F.col("unique_key")
    closed_date = F.col("closed_date")
    checks = {
        "row_count": lit(True),
        "null_keys": key.isNull(),
        "shared_key_rows": key.isNotNull(),
        "undated": F.col("created_date").isNull(),
        "blank_types": coalesce(trim("complaint_type"), lit("")) == "",
        "closed_before_created": closed_date < F.col("created_date"),
        "closed_after_load": closed_date > F.col("loaded_at"),
        "odd_zips": ~F.col("incident_zip").rlike(ZIP5_PATTERN),
    }
    check_counts = requests.groupBy("agency").agg(
        *[count_if(condition).alias(name) for name, condition in checks.items()]
    )
    # shared_key_rows initially counts every non-null key, so subtract the keys that occur once.
    # This takes one aggregation by key and avoids a join back to the log.
    unique_key_adjustments = (
        requests.filter(key.isNotNull())
        .groupBy(key)
        .agg(count("*").alias("rows"), F.max("agency").alias("agency"))
        .filter("rows = 1")
        .groupBy("agency")
        .agg((-count("*")).alias("shared_key_rows"))
    )
    return (
        with_agency_code(
            check_counts.unionByName(unique_key_adjustments, allowMissingColumns=True)
        )
        .groupBy("agency_code")
        .agg(*[F.sum(name).alias(name) for name in checks])
    )


def get_latest_versions(requests: DataFrame) -> DataFrame:
    """Return each request's most recently loaded row, with its row and distinct agency counts.

    Ties are broken by the greatest remaining values, so the result is deterministic.
    """
    latest_per_agency = (
        requests.filter(F.col("unique_key").isNotNull())
        .groupBy("unique_key", "agency")
        .agg(F.max(_version_struct()).alias("version"), count("*").alias("log_rows"))
    )
    return (
        latest_per_agency.groupBy("unique_key")
        .agg(
            F.max("version").alias("version"),
            F.sum("log_rows").alias("log_rows"),
            count("agency").alias("agencies"),
        )
        .select(
            "unique_key",
            "version.created_date",
            "version.closed_date",
            "version.agency",
            "version.complaint_type",
            "version.loaded_at",
            "log_rows",
            "agencies",
        )
    )


def get_current_lifetimes(requests: DataFrame) -> DataFrame:
    """Return the agency and the created and closed times of each request's latest version.

    Selects the same versions as ``get_latest_versions``, in a single shuffle.
    """
    return (
        requests.filter(F.col("unique_key").isNotNull())
        .groupBy("unique_key")
        .agg(F.max(_version_struct().dropFields("complaint_type")).alias("version"))
        .select("version.agency", "version.created_date", "version.closed_date")
    )


def build_spelling_dictionary(requests: DataFrame) -> DataFrame:
    """Return each complaint slug's raw spelling count, most common spelling and date range."""
    spellings = (
        with_agency_code(requests.filter(not_null("agency", "complaint_type")))
        .groupBy("agency_code", "complaint_type")
        .agg(
            count("*").alias("requests"),
            F.min("created_date").alias("first_seen"),
            F.max("created_date").alias("last_seen"),
        )
    )
    most_common = F.max(struct("requests", "complaint_type"))
    slug = expr(complaint_slug("agency_code", "complaint_type"))
    return (
        spellings.withColumn("complaint_type_normalized", slug)
        .groupBy(*COMPLAINT_KEYS)
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("spellings"),
            most_common["complaint_type"].alias("usual_spelling"),
            most_common["requests"].alias("usual_requests"),
            utc_date(F.min("first_seen")).alias("first_date"),
            utc_date(F.max("last_seen")).alias("last_date"),
        )
    )


def compute_point_in_time_counts(requests: DataFrame) -> DataFrame:
    """Compute each agency's daily and trailing counts, both final and as of the next day.

    A late-arriving row is missing from a trailing count from its creation date until it is loaded
    or leaves the window frame. Running sums of these deltas give every count without a range join.
    """
    created = utc_date("created_date")
    missing_cols = [f"missing_{days}" for days in _KNOWN_COUNTS]
    days_late = greatest(datediff(utc_date("loaded_at"), created) - 1, lit(0))
    arrivals = (
        with_agency_code(requests.filter(not_null("agency")))
        .groupBy(
            *AGENCY_KEYS,
            created.alias("created"),
            least(days_late, lit(max(_KNOWN_COUNTS))).alias("days_late"),
        )
        .agg(count("*").alias("rows"))
    )
    # Emit each late row once for its creation date (frame 0) and once per window frame.
    frames = when(F.col("days_late") > 0, lit([0, *_KNOWN_COUNTS])).otherwise(lit([0]))
    late_count_sql = "sum(if(frame = 0 AND days_late > 0, rows, 0))"
    deltas = (
        arrivals.withColumn("frame", explode(frames))
        .groupBy(
            *AGENCY_KEYS,
            expr("date_add(created, least(days_late, frame)) AS asof_date"),
        )
        .agg(
            expr("sum(if(frame = 0, rows, 0)) AS requests"),
            *[
                expr(
                    f"{late_count_sql} - sum(if(frame = {days}, rows, 0)) AS missing_{days}"
                )
                for days in _KNOWN_COUNTS
            ],
        )
    )
    daily = fill_gaps(
        deltas, AGENCY_KEYS, log_span(requests), ["requests", *missing_cols]
    )
    final_cols = [final_col for final_col, _ in _KNOWN_COUNTS.values()]
    running_window = cumulative_window(
        Window.partitionBy(*AGENCY_KEYS).orderBy("asof_date")
    )
    known_counts = [
        (F.col(final_col) - F.sum(f"missing_{days}").over(running_window)).alias(
            known_col
        )
        for days, (final_col, known_col) in _KNOWN_COUNTS.items()
    ]
    daily_measures = with_daily_measures(daily, AGENCY_KEYS, final_cols[1:])
    return daily_measures.select(*AGENCY_KEYS, "asof_date", *final_cols, *known_counts)


def reconcile_months(
    complaint_counts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return monthly totals of log rows, rows missing an agency or type, and each table's requests.

    ``tables`` maps output column names to tables with ``asof_date`` and ``requests``.
    """
    request_count = F.col("requests")
    missing_agency = F.col("agency_code").isNull()
    missing_type = ~missing_agency & F.col("complaint_type_normalized").isNull()
    log_counts = complaint_counts.select(
        "asof_date",
        request_count.alias("log_rows"),
        when(missing_agency, request_count).alias("no_agency"),
        when(missing_type, request_count).alias("no_type"),
    )
    table_counts = [
        df.select("asof_date", request_count.alias(name)) for name, df in tables.items()
    ]
    all_counts = union_by_name([log_counts, *table_counts])
    return all_counts.groupBy(month_start("asof_date").alias("asof_month_date")).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in all_counts.columns[1:]]
    )


def count_late_arrivals(agency_daily: DataFrame, stale_monthly: DataFrame) -> DataFrame:
    """Count, per month, the requests in a rebuilt daily table that a stale monthly table lacks."""
    rebuilt = agency_daily.groupBy(
        month_start("asof_date").alias("asof_month_date")
    ).agg(count("*").alias("rebuilt_rows"), F.sum("requests").alias("rebuilt_requests"))
    stale = stale_monthly.select(
        "asof_month_date", F.col("requests").alias("stale_requests")
    )
    late_count = F.col("rebuilt_requests") - coalesce("stale_requests", lit(0))
    return rebuilt.join(stale, "asof_month_date", "left").withColumn(
        "late_requests", late_count
    )


def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return periods whose ``requests`` or ``trailing`` differ, or that exist on only one side."""
    keys = ["grain", "agency_code", "period_start"]
    value_cols = ("requests", "trailing")
    old = before.select(*keys, struct(*value_cols).alias("before"))
    new = after.select(*keys, struct(*value_cols).alias("after"))
    exprs = [
        f"{side}.{col} AS {col}_{side}"
        for col in value_cols
        for side in ("before", "after")
    ]
    changed = old.join(new, keys, "full").filter("before IS DISTINCT FROM after")
    return changed.selectExpr(*keys, *exprs)


def _version_struct() -> Column:
    """Build a request version struct whose field order determines which version is latest."""
    return struct(
        "loaded_at", "closed_date", "created_date", "agency", "complaint_type"
    )
