"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    lit,
    pmod,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / SECONDS_PER_HOUR), lit(24))


def elapsed_hours(start: str, end: str) -> str:
    """Build SQL for the whole hours from ``start`` to ``end``, truncated toward zero."""
    return f"(unix_micros({end}) - unix_micros({start})) DIV {MICROS_PER_HOUR}"


def week_start(date_column: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return date_sub(date_column, dayofweek(date_column) - 1)


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_column, "month")


def in_years(
    date_column: str, first_year: int | None = None, last_year: int | None = None
) -> Column:
    """Check whether a date column is in an inclusive year range; None leaves that end unbounded.

    Uses plain date comparisons so the predicate is pushed down to the Parquet scan.
    """
    predicate = lit(True)
    if first_year is not None:
        predicate &= col(date_column) >= date(first_year, 1, 1)
    if last_year is not None:
        predicate &= col(date_column) <= date(last_year, 12, 31)
    return predicate
