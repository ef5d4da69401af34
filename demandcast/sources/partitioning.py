"""Partitioning strategies for stored tables, as SQL expressions mapping rows to partition IDs."""

from __future__ import annotations

import math
from itertools import pairwise
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

BLOCK_DAYS = 128
# Sentinel partition for null dates. It sorts before every valid date block.
UNDATED = -(2**31)

_MIN_ROWS_PER_BUCKET = 10_000
_MAX_BUCKETS = 4_096
_NUM_QUANTILES = 20


def date_block_sql(date_expr: str, days: int = BLOCK_DAYS) -> str:
    """Return SQL that partitions ``date_expr`` into blocks of ``days`` days."""
    return f"coalesce(floor(unix_date({date_expr}) / {days}), {UNDATED})"


def hash_bucket_sql(key: str, num_buckets: int) -> str:
    """Return SQL that hashes ``key`` into a fixed number of buckets."""
    return f"pmod(xxhash64({key}), {num_buckets})"


def range_bucket_sql(key: str, width: int, num_buckets: int) -> str:
    """Return SQL that assigns ranges of ``width`` integer keys to buckets round-robin.

    Keys are sequential and updates mostly affect recent ones, so a merge touches few buckets.
    """
    return f"coalesce(pmod({key} DIV {width}, {num_buckets}), -1)"


def auto_hash_bucket_sql(key: str, df: DataFrame) -> str:
    """Return hash bucketing SQL for ``key``, with the bucket count based on the size of ``df``."""
    return hash_bucket_sql(key, _bucket_count(df.count()))


def auto_range_bucket_sql(key: str, df: DataFrame) -> str:
    """Return range bucketing SQL sized for ``df``, doubling the bucket count for future keys.

    The range width is based on the median gap between quantiles of ``key``, which is robust to
    outliers and hot keys.
    """
    percentiles = [step / _NUM_QUANTILES for step in range(_NUM_QUANTILES + 1)]
    count, quantiles = df.agg(F.count(key), percentile_approx(key, percentiles)).first()
    gaps = [high - low for low, high in pairwise(quantiles or ()) if high > low]
    num_buckets = _bucket_count(count)
    width = median_low(gaps or [0]) * _NUM_QUANTILES // (num_buckets + 1)
    return range_bucket_sql(
        key, min(max(width, _MIN_ROWS_PER_BUCKET), 2**62), 2 * num_buckets
    )


def _bucket_count(row_count: int) -> int:
    """Return a bucket count using square-root scaling, so both count and bucket size grow."""
    return min(1 + math.isqrt(row_count // _MIN_ROWS_PER_BUCKET), _MAX_BUCKETS)
