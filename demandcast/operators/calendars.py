"""A gap-free calendar over a log's date range, with holiday windows and numeric time features."""

from __future__ import annotations

from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_date

from demandcast.functions.dates import MICROS_PER_DAY
from demandcast.operators.ranking import first_per_group

NO_HOLIDAY = "none"

_HOLIDAY_COLUMNS = (
    "region",
    "holiday_name",
    "primary_date",
    "preholiday_days",
    "postholiday_days",
)
# 1970-01-01 was a Thursday, four days after a Sunday.
_EPOCH_WEEKDAY = 4
_EPOCH = date(1970, 1, 1)
# Exceeds the number of days between the epoch and any timestamp.
_SENTINEL_DAY = 2**30


class DateSpan(NamedTuple):
    """An inclusive range of dates, as days since 1970-01-01. The default is empty."""

    first: int = 0
    last: int = -1

    @classmethod
    def of(cls, df: DataFrame, date_column: Column | str = "asof_date") -> DateSpan:
        """Return the span from the earliest to the latest date in a column."""
        first, last = df.agg(
            unix_date(F.min(date_column)), unix_date(F.max(date_column))
        ).first()
        return cls() if first is None else cls(first, last)

    @classmethod
    def of_years(
        cls, start_year: int | None = None, end_year: int | None = None
    ) -> DateSpan:
        """Return the span of an inclusive range of years. None leaves that end unbounded."""
        return cls(
            (
                -_SENTINEL_DAY
                if start_year is None
                else (date(start_year, 1, 1) - _EPOCH).days
            ),
            (
                _SENTINEL_DAY
                if end_year is None
                else (date(end_year, 12, 31) - _EPOCH).days
            ),
        )

    @property
    def days(self) -> int:
        """The number of dates in the span."""
        return max(self.last - self.first + 1, 0)

    def dates_per_weekday(self) -> list[int]:
        """Count the dates in the span by day of the week, starting with Sunday."""
        first_weekday = (self.first + _EPOCH_WEEKDAY) % 7
        return [
            len(range((weekday - first_weekday) % 7, self.days, 7))
            for weekday in range(7)
        ]

    def contains(self, date_column: Column | str) -> Column:
        """Return a predicate that matches dates in the span."""
        return unix_date(date_column).between(self.first, self.last)

    def contains_instant(self, timestamp_column: str) -> Column:
        """Match timestamps whose UTC date is in the span, using a range for predicate pushdown."""
        start_micros, end_micros = (
            day * MICROS_PER_DAY for day in (self.first, self.last + 1)
        )
        predicate = col(timestamp_column).isNotNull()
        if start_micros > -(2**63):
            predicate &= col(timestamp_column) >= timestamp_micros(lit(start_micros))
        if end_micros < 2**63:
            predicate &= col(timestamp_column) < timestamp_micros(lit(end_micros))
        return predicate

    def widened(self, days_before: int, days_after: int) -> DateSpan:
        """Return the span extended by the given number of days at each end."""
        return DateSpan(self.first - days_before, self.last + days_after)

    def cover(self, other: DateSpan) -> DateSpan:
        """Return the smallest span that contains both this span and ``other``."""
        if not (self.days and other.days):
            return self if self.days else other
        return DateSpan(min(self.first, other.first), max(self.last, other.last))

    def overlap(self, other: DateSpan) -> DateSpan:
        """Return the intersection of the two spans."""
        return DateSpan(max(self.first, other.first), min(self.last, other.last))


def build_date_spine(spark: SparkSession, span: DateSpan) -> DataFrame:
    """Build a date spine with one ``asof_date`` row per date in the span."""
    days_df = spark.range(
        span.first, span.first + span.days, numPartitions=1 + span.days // 100_000
    )
    return days_df.selectExpr("date_from_unix_date(int(id)) AS asof_date")


def find_nearest_holidays(holidays: DataFrame, span: DateSpan) -> DataFrame:
    """For each date in the span, find the nearest holiday whose window contains it, if any.

    Windows are clipped to the span and exploded into dates, which turns a range join into
    an equi-join. A null window width is treated as 0. Ties go to the earlier holiday.
    """
    # Cast to double so that very large widths cannot overflow before they are clipped.
    window_start = (
        f"greatest(unix_date(primary_date) - double(preholiday_days), {span.first})"
    )
    window_end = (
        f"least(unix_date(primary_date) + double(postholiday_days), {span.last})"
    )
    holiday_dates_df = (
        holidays.fillna(0, ["preholiday_days", "postholiday_days"])
        .filter(f"primary_date IS NOT NULL AND {window_start} <= {window_end}")
        .selectExpr(
            f"explode(sequence(int({window_start}), int({window_end}))) AS day",
            *_HOLIDAY_COLUMNS,
        )
        .selectExpr("date_from_unix_date(day) AS asof_date", *_HOLIDAY_COLUMNS)
    )
    order_by = [expr("abs(datediff(asof_date, primary_date))"), col("primary_date")]
    return first_per_group(holiday_dates_df, ["asof_date"], order_by)


def build_calendar(span: DateSpan, holidays: DataFrame) -> DataFrame:
    """Build one row per date in the span with its holiday window, date parts and time encodings.

    ``holidays`` has one row per date. ``month_number`` and ``day_number`` use 30-day months
    and 360-day years, and the sine and cosine encodings treat those numbers as radians.
    """
    date_parts = ("dayofweek", "day", "month", "year")
    cyclical_encodings = product(("month_number", "day_number"), ("sin", "cos"))
    return (
        build_date_spine(holidays.sparkSession, span)
        .join(find_nearest_holidays(holidays, span), "asof_date", "left")
        .fillna(
            {"holiday_name": NO_HOLIDAY, "preholiday_days": 0, "postholiday_days": 0}
        )
        .selectExpr(
            "*",
            "asof_date <=> primary_date AS is_holiday",
            *[f"bigint({part}(asof_date)) AS asof_{part}" for part in date_parts],
            "coalesce(datediff(asof_date, primary_date), 0L) AS days_since_holiday",
            "primary_date IS NOT NULL AS has_days_since_holiday",
        )
        .selectExpr("*", "12 * asof_year + asof_month AS month_number")
        .selectExpr("*", "30 * month_number + asof_day AS day_number")
        .selectExpr(
            "*",
            *[
                f"{func}({ordinal}) AS {func}_{ordinal}"
                for ordinal, func in cyclical_encodings
            ],
        )
    )


def mark_as_non_holiday(daily: DataFrame) -> DataFrame:
    """Mark every date as a non-holiday, for rollups that only need totals."""
    return daily.withColumn("holiday_name", lit(NO_HOLIDAY))
