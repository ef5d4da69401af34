"""Build gap-free daily series from the request log.

Counting is the only step that shuffles data at the scale of the log. Map-side partial aggregation
prevents a high-volume agency or day from causing skew after the shuffle. Downstream, a series has
one row per date regardless of its request volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from demandcast.functions.cleaning import build_slug, normalize_text
from demandcast.functions.dates import utc_date
from demandcast.operators.calendars import DateSpan
from demandcast.operators.staging import with_agency_code, with_complaint_slug
from demandcast.runtime import repartition_by_keys

AGENCY_KEYS = ("agency_code",)
COMPLAINT_KEYS = ("agency_code", "complaint_type_normalized")
# A dense row has about 80 columns, so this is roughly 300 MB of output per task.
DENSE_ROWS_PER_TASK = 500_000

_TOTALS = ("requests", "complaint_types")
_SAMPLED_SERIES_PER_TASK = 100


def log_span(requests: DataFrame) -> DateSpan:
    """Return the UTC date range from the earliest to the latest request. Scans one column."""
    return DateSpan.of(requests, utc_date("created_date"))


def count_by_agency(requests: DataFrame) -> DataFrame:
    """Count requests per date and agency, including nulls, without reading complaint types."""
    return _count_per_day(with_agency_code(requests), AGENCY_KEYS)


def count_by_complaint(requests: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Count requests per date, agency and complaint slug.

    Nulls are kept in all three grouping keys, so the counts sum to the log's row count.
    """
    # Only text normalization runs per request; the rest of the slug is built after aggregation.
    normalized = with_agency_code(requests).withColumn(
        "words", expr(normalize_text("complaint_type"))
    )
    slug = expr(build_slug("agency_code", "words")).alias("complaint_type_normalized")
    counts = _count_per_day(normalized, ("agency_code", "words", *also_by))
    return counts.select("asof_date", "agency_code", slug, *also_by, "requests")


COUNTERS = {AGENCY_KEYS: count_by_agency, COMPLAINT_KEYS: count_by_complaint}


def count_in_date_range(
    requests: DataFrame, keys: tuple[str, ...], span: DateSpan
) -> DataFrame:
    """Count requests by ``keys`` within ``span``, pushing the date filter down to the scan.

    A separate aggregation on the raw keys adds a zero-count row for each key's first and last date
    when it is out of range. This preserves every series and the date bounds of the log.
    """
    in_range = span.contains_instant("created_date")
    count_fn = COUNTERS[keys]
    min_max_dates = array(F.min("created_date"), F.max("created_date"))
    grouped = requests.groupBy(*("agency", "complaint_type")[: len(keys)])
    bounds = grouped.agg(explode(min_max_dates).alias("created_date"))
    out_of_range = count_fn(
        bounds.filter(~in_range | isnull("created_date"))
    ).withColumn("requests", lit(0))
    return count_fn(requests.filter(in_range)).unionByName(out_of_range)


def count_with_display_name(requests: DataFrame) -> DataFrame:
    """Count like ``count_by_complaint``, adding each group's lexicographically last spelling."""
    # max() on strings needs a sort-based aggregate, so pre-aggregate to avoid sorting the full log.
    spelling_counts = _count_per_day(requests, ("agency", "complaint_type"))
    return (
        with_complaint_slug(spelling_counts)
        .groupBy("asof_date", *COMPLAINT_KEYS)
        .agg(
            F.max("complaint_type").alias("complaint_type"),
            F.sum("requests").alias("requests"),
        )
    )


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    span: DateSpan,
    value_cols: Sequence[str] = ("requests",),
    series_count: int = 0,
) -> DataFrame:
    """Return one row per series and date in ``span``, zero-filling ``value_cols`` on missing dates.

    ``counts`` must have at most one row per series and ``asof_date``. A row with a null or
    out-of-range date contributes no values but still creates its series. Only these sparse rows
    are shuffled; each is then exploded to cover the missing dates after it. ``series_count``,
    which may be an estimate, sizes the partition count for the dense output.
    """
    epoch_day = coalesce(unix_date("asof_date"), lit(span.first - 1))
    window = Window.partitionBy(*keys).orderBy("counted_day")
    day_unless_first = when(
        lag("counted_day").over(window).isNotNull(), col("counted_day")
    )
    fill_bounds = {
        "from_day": greatest(day_unless_first, lit(span.first)),
        "to_day": least(lead("counted_day").over(window) - 1, lit(span.last)),
    }
    days = when(col("from_day") <= col("to_day"), sequence("from_day", "to_day"))
    num_partitions = min(
        series_count, 1 + series_count * span.days // DENSE_ROWS_PER_TASK
    )
    return (
        repartition_by_keys(
            counts.withColumn("counted_day", epoch_day), keys, num_partitions
        )
        .withColumns(fill_bounds)
        .withColumn("day", explode(days))
        .selectExpr(
            *keys,
            "date_from_unix_date(day) AS asof_date",
            *[f"if(day = counted_day, {name}, 0) AS {name}" for name in value_cols],
        )
    )


def compute_daily_totals(complaint_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count daily requests and distinct complaint slugs per agency, or citywide with no keys."""
    # A slug is unique per agency and date, but agencies that differ only in case share slugs.
    count_fn = count if keys else count_distinct
    return complaint_counts.groupBy(*keys, "asof_date").agg(
        F.sum("requests").alias("requests"),
        count_fn("complaint_type_normalized").alias("complaint_types"),
    )


def build_city_series(complaint_counts: DataFrame, span: DateSpan) -> DataFrame:
    """Build citywide daily request and distinct complaint type counts, including null agencies."""
    return fill_gaps(compute_daily_totals(complaint_counts, ()), (), span, _TOTALS)


def build_agency_series(
    complaint_counts: DataFrame, span: DateSpan, series_count: int = 0
) -> DataFrame:
    """Build daily request and distinct complaint type counts for each agency."""
    totals = compute_daily_totals(_drop_null_agencies(complaint_counts), AGENCY_KEYS)
    return fill_gaps(totals, AGENCY_KEYS, span, _TOTALS, series_count)


def build_agency_demand(
    agency_counts: DataFrame, span: DateSpan, series_count: int = 0
) -> DataFrame:
    """Build daily request counts for each agency from the output of ``count_by_agency``."""
    return fill_gaps(
        _drop_null_agencies(agency_counts), AGENCY_KEYS, span, series_count=series_count
    )


def build_complaint_series(
    complaint_counts: DataFrame, span: DateSpan, series_count: int = 0
) -> DataFrame:
    """Build daily request counts per agency and complaint type. Null types get all-zero series."""
    request_count = when(
        col("complaint_type_normalized").isNotNull(), col("requests")
    ).otherwise(0)
    counts = _drop_null_agencies(complaint_counts).withColumn("requests", request_count)
    return fill_gaps(counts, COMPLAINT_KEYS, span, series_count=series_count)


def sort_series(
    daily: DataFrame, counts: DataFrame, keys: Sequence[str], max_partitions: int
) -> DataFrame:
    """Sort gap-free series by ``keys`` and date in one pass, using at most ``max_partitions``.

    ``orderBy`` scans all rows an extra time just to sample partition boundaries. All series have
    the same length, so sampling their keys from the much smaller ``counts`` is sufficient.
    """
    series_keys = _drop_null_agencies(counts).select(*keys).distinct()
    sample = series_keys.orderBy(xxhash64(*keys)).limit(
        max_partitions * _SAMPLED_SERIES_PER_TASK
    )
    sample = sample.orderBy(*keys).collect()
    step = max(math.ceil(len(sample) / max_partitions), 1)
    bounds = [
        f"array({', '.join(map(_string_literal_sql, row))})"
        for row in sample[step::step]
    ]
    partition_id = expr(_partition_id_sql(f"array({', '.join(keys)})", bounds))
    return daily.repartitionById(len(bounds) + 1, partition_id).sortWithinPartitions(
        *keys, "asof_date"
    )


def _partition_id_sql(name: str, bounds: Sequence[str], first: int = 0) -> str:
    """Build SQL that finds the partition ID of the key expression ``name`` by binary search.

    The ID is ``first`` plus the number of ascending ``bounds`` less than or equal to the key.
    """
    if not bounds:
        return str(first)
    mid = len(bounds) // 2
    left_sql = _partition_id_sql(name, bounds[:mid], first)
    right_sql = _partition_id_sql(name, bounds[mid + 1 :], first + mid + 1)
    return f"if({name} < {bounds[mid]}, {left_sql}, {right_sql})"


def _string_literal_sql(text: str | None) -> str:
    """Encode ``text`` as a SQL hex literal, since Spark expands ``${...}`` in quoted strings."""
    return "string(NULL)" if text is None else f"string(X'{text.encode().hex()}')"


def _drop_null_agencies(counts: DataFrame) -> DataFrame:
    return counts.filter(col("agency_code").isNotNull())


def _count_per_day(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    asof_date = utc_date("created_date").alias("asof_date")
    return requests.groupBy(asof_date, *keys).agg(count("*").alias("requests"))
