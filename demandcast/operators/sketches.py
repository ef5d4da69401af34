"""Approximate distinct counts from mergeable daily sketches, and the most frequent addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from demandcast.functions.columns import not_null
from demandcast.functions.dates import month_start, utc_date, week_start
from demandcast.operators.staging import with_agency_code

# 2**13 registers give a standard error of about 1.2%; small sets are counted almost exactly.
_HLL_PRECISION = 13


def build_daily_sketches(requests: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of request keys and addresses per agency and day."""
    # Sketches ignore empty strings, so hash the address first to count those as a value too.
    address_hash = when(
        col("incident_address").isNotNull(), xxhash64("incident_address")
    )
    return (
        with_agency_code(requests.filter(not_null("agency", "created_date")))
        .groupBy("agency_code", utc_date("created_date").alias("asof_date"))
        .agg(
            count("*").alias("log_rows"),
            hll_sketch_agg("unique_key", _HLL_PRECISION).alias("request_sketch"),
            hll_sketch_agg(address_hash, _HLL_PRECISION).alias("address_sketch"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct requests and addresses per agency at week, month and year grain."""
    period_starts = {
        "week": week_start("asof_date"),
        "month": month_start("asof_date"),
        "year": trunc("asof_date", "year"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col))

    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("agency_code", "grain", "period_start")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            estimate_distinct("request_sketch").alias("distinct_requests"),
            estimate_distinct("address_sketch").alias("distinct_addresses"),
        )
    )


def find_frequent_addresses(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find addresses with at least ``min_share`` of a year's requests that have an address.

    Counts are exact: their aggregation parallelizes across all tasks, unlike merging one sketch
    per year. Each task filters its own counts against the yearly totals, so no sort is needed.
    """
    counts = (
        requests.filter(
            col("created_date").isNotNull() & (col("incident_address") != "")
        )
        .groupBy(
            year(utc_date("created_date")).cast("long").alias("asof_year"),
            "incident_address",
        )
        .agg(count("*").alias("estimated_requests"))
    )
    yearly_totals = counts.groupBy("asof_year").agg(
        F.sum("estimated_requests").alias("year_requests")
    )
    # Timestamps span fewer than 600,000 years, which bounds the broadcast size.
    return counts.join(broadcast(yearly_totals), "asof_year").filter(
        col("estimated_requests") / col("year_requests") >= min_share
    )
