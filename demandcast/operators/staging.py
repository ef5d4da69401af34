"""Cleaning of the raw request log and holiday table, as DataFrames or as SQL for views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.cleaning import agency_code, agency_group_code, complaint_slug
from demandcast.functions.columns import literal, quoted
from demandcast.functions.dates import elapsed_hours

DEFAULT_REGION = "US"

_CODE_EXPRESSIONS = {
    "complaint_type_normalized": complaint_slug(
        agency_code("agency"), "complaint_type"
    ),
    "agency_code": agency_code("agency"),
    "agency_group_code": agency_group_code("agency"),
}


def with_agency_code(df: DataFrame) -> DataFrame:
    """Add ``agency_code``, derived from the raw ``agency`` column."""
    return _with_codes(df, "agency_code")


def with_agency_group(df: DataFrame) -> DataFrame:
    """Add ``agency_group_code``, derived from the raw ``agency`` column."""
    return _with_codes(df, "agency_group_code")


def with_complaint_slug(df: DataFrame) -> DataFrame:
    """Add ``agency_code`` and ``complaint_type_normalized`` to rows that hold the raw text."""
    return _with_codes(df, "agency_code", "complaint_type_normalized")


def stage_requests(requests: DataFrame) -> DataFrame:
    """Add the agency codes, complaint slug and hours to close to every request row."""
    return requests.selectExpr(*staged_request_columns(requests.columns))


def staged_request_columns(source_columns: Sequence[str]) -> list[str]:
    """Return the SQL select expressions for ``stage_requests``."""
    return [
        *(f"{expr} AS {name}" for name, expr in _CODE_EXPRESSIONS.items()),
        *(
            quoted(name)
            for name in source_columns
            if name not in (*_CODE_EXPRESSIONS, "hours_to_close")
        ),
        f"{elapsed_hours('created_date', 'closed_date')} AS hours_to_close",
    ]


def stage_holidays(holidays: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Deduplicate the holidays of ``region`` to one per date.

    Prefer the most pre-holiday days, then the most post-holiday days, then the first name in
    sort order.
    """
    return holidays.sparkSession.sql(
        staged_holidays_sql("{holidays}", region), holidays=holidays
    )


def staged_holidays_sql(relation: str, region: str = DEFAULT_REGION) -> str:
    """Return the ``stage_holidays`` query for the given SQL relation."""
    return f"""
        SELECT * EXCEPT (_preference)
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY primary_date
                ORDER BY preholiday_days DESC, postholiday_days DESC, holiday_name NULLS LAST
            ) AS _preference
            FROM {relation}
            WHERE region = {literal(region)}
        )
        WHERE _preference = 1
    """


def _with_codes(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.expr(_CODE_EXPRESSIONS[name]) for name in names})
