"""Feature tables and named feature groups for the forecasting models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandcast.operators.daily import (
    DAILY_FORMULAS,
    DAILY_MEASURES,
    DAY_SPANS,
    LABEL_SPANS,
    CYCLICAL_COLUMNS,
    WEEKDAY_SPANS,
)


def _format_names(template: str, spans: Sequence[int]) -> tuple[str, ...]:
    return tuple(template.format(span) for span in spans)


LABELS = _format_names("requests_next_{}day", LABEL_SPANS)
_DAILY_CHANGES = _format_names("requests_pop_{}day", DAY_SPANS)
_WEEKDAY_CHANGES = _format_names("requests_pop_{}day_dow", WEEKDAY_SPANS)

# Column groups that a model spec can reference by name.
FEATURE_GROUPS: dict[str, tuple[str, ...]] = {
    "datetime": (
        "holiday_name",
        "is_holiday",
        "postholiday_days",
        "preholiday_days",
        "days_since_holiday",
        "has_days_since_holiday",
        "month_number",
        "day_number",
        *CYCLICAL_COLUMNS,
    ),
    "request_counts": ("requests", *LABELS),
    "request_metrics": (
        *_format_names("avg_requests_last_{}day", DAY_SPANS),
        *_format_names("stddev_requests_last_{}day", DAY_SPANS),
        *_format_names("request_days_last_{}day", DAY_SPANS),
        *_format_names("cv_requests_last_{}day", DAY_SPANS),
    ),
    "requests_dayofweek": _format_names("avg_requests_last_{}day_dow", WEEKDAY_SPANS),
    "requests_period_over_period": (*_DAILY_CHANGES, *_WEEKDAY_CHANGES),
}

FEATURE_TABLE_COLUMNS = (
    *FEATURE_GROUPS["datetime"],
    "requests",
    "complaint_types",
    *(f"has_{label}" for label in LABELS),
    *LABELS,
    *FEATURE_GROUPS["request_metrics"],
    *_DAILY_CHANGES,
    *FEATURE_GROUPS["requests_dayofweek"],
    *_WEEKDAY_CHANGES,
)


def is_forward_looking(column: str) -> bool:
    """Return whether a column is computed from future periods and would leak a label."""
    return "requests_next" in column


def build_feature_table(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the feature columns from a daily metric table, filling null measures with 0.

    Missing labels on the last date are also filled with 0; the ``has_`` flags identify them.
    """
    columns = [
        (
            f"coalesce({name}, 0) AS {name}"
            if name in DAILY_MEASURES | DAILY_FORMULAS and not name.startswith("has_")
            else name
        )
        for name in FEATURE_TABLE_COLUMNS
    ]
    return metrics.selectExpr("asof_date", *keys, *columns)
