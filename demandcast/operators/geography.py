"""Request metrics enriched with census data by ZIP code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, row_number, struct, when, year

from demandcast.functions.cleaning import ZIP5_PATTERN, normalize_zip
from demandcast.functions.columns import not_null
from demandcast.functions.dates import utc_date
from demandcast.operators.ranking import quantile, unbounded_window
from demandcast.operators.service import MEDIAN, build_closing_histogram
from demandcast.operators.staging import with_agency_code, with_agency_group
from demandcast.runtime import broadcast_if_small, materialize

# The census has one row per ZIP code, and only five-digit codes can match a request.
MAX_ZIP_CODES = 100_000


def compute_yearly_zip_rates(requests: DataFrame, census: DataFrame) -> DataFrame:
    """Compute requests per 1,000 residents and the top agency for each ZIP code and year.

    Requests with no census match are grouped into one row per year with a null ``zip_code``.
    """
    keys = ["zip_code", "asof_year", "population"]
    raw_counts = (
        requests.filter(not_null("created_date"))
        .groupBy(
            "incident_zip",
            "agency",
            year(utc_date("created_date")).cast("long").alias("asof_year"),
        )
        .agg(count("*").alias("requests"))
    )
    zip_populations = _filter_valid_zip_codes(census).select("zip_code", "population")
    agency_counts = (
        with_agency_code(raw_counts)
        .join(
            broadcast_if_small(zip_populations, MAX_ZIP_CODES),
            _zip_join_condition(),
            "left",
        )
        .groupBy(*keys, "agency_code")
        .agg(F.sum("requests").alias("requests"))
    )
    sort_key = when(
        col("agency_code").isNotNull(), struct(-col("requests"), "agency_code")
    )
    rate = when(col("population") > 0, 1000 * col("requests") / col("population"))
    return (
        agency_counts.groupBy(*keys)
        .agg(F.sum("requests").alias("requests"), F.min(sort_key).alias("busiest"))
        .select(
            "zip_code",
            "asof_year",
            "requests",
            "population",
            rate.alias("requests_per_1000"),
            col("busiest.agency_code").alias("top_agency_code"),
        )
    )


def assign_income_bands(
    requests: DataFrame, census: DataFrame, num_bands: int = 5
) -> DataFrame:
    """Bucket populated ZIP codes that have requests into equal-count bands by median income."""
    raw_zips = requests.select("incident_zip").distinct()
    eligible_zips = (
        _filter_valid_zip_codes(census)
        .filter(col("median_income").isNotNull() & (col("population") > 0))
        .join(raw_zips, _zip_join_condition(), "left_semi")
    )
    # This unpartitioned window covers at most MAX_ZIP_CODES rows.
    window = Window.orderBy("median_income", "zip_code")
    band = ceil(
        num_bands
        * row_number().over(window)
        / count("*").over(unbounded_window(window))
    )
    return eligible_zips.select("zip_code", "population", band.alias("income_band"))


def summarize_service_by_income(requests: DataFrame, census: DataFrame) -> DataFrame:
    """Compute request rates and median time to close per income band and agency group."""
    keys = ["income_band", "agency_group_code"]
    zip_bands = materialize(assign_income_bands(requests, census))
    band_totals = zip_bands.groupBy("income_band").agg(
        count("*").alias("zip_codes"), F.sum("population").alias("population")
    )
    # Use a left join so the ZIP regex is not evaluated again as a filter on the request log.
    banded_requests = with_agency_group(requests.filter(not_null("agency"))).join(
        broadcast_if_small(zip_bands.drop("population"), MAX_ZIP_CODES),
        _zip_join_condition(),
        "left",
    )
    service_metrics = (
        build_closing_histogram(banded_requests.fillna({"income_band": 0}), keys)
        .groupBy(*keys)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("rows").alias("closed"),
            quantile("hours", MEDIAN).alias("median_hours"),
        )
    )
    return service_metrics.join(band_totals, "income_band").select(
        *keys,
        "zip_codes",
        "population",
        "requests",
        (1000 * col("requests") / col("population")).alias("requests_per_1000"),
        "closed",
        "median_hours",
    )


def _filter_valid_zip_codes(census: DataFrame) -> DataFrame:
    return census.filter(col("zip_code").rlike(ZIP5_PATTERN))


def _zip_join_condition() -> Column:
    return normalize_zip(col("incident_zip")) == col("zip_code")
