"""Daily metric tables with shared labels and rolling measures by city, agency and complaint."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from demandcast.operators import rolling, series
from demandcast.operators.calendars import DateSpan
from demandcast.operators.rolling import (
    WEEKLY,
    Measure,
    active_periods,
    ahead,
    relative_change_formulas,
    build_measure_family,
    mean,
    preceding_inclusive,
    ratio_formulas,
    stddev,
    total,
    trailing,
)
from demandcast.runtime import broadcast_if_small

# Window lengths for labels and measures, in days (in weeks for same-weekday means).
LABEL_SPANS = (1, 7)
DAY_SPANS = (3, 7, 14, 28, 90, 180, 365)
WEEKDAY_SPANS = (7, 14, 28)

CYCLICAL_COLUMNS = (
    "sin_month_number",
    "cos_month_number",
    "sin_day_number",
    "cos_day_number",
)

_trailing_weekdays = partial(trailing, stride=WEEKLY)
_preceding_weekdays = partial(preceding_inclusive, stride=WEEKLY)

LABELS = build_measure_family("requests_next_{}day", total, ahead, LABEL_SPANS)
DAILY_MEASURES = {
    **LABELS,
    **build_measure_family("requests_last_{}day", total, trailing, DAY_SPANS),
    **build_measure_family("avg_requests_last_{}day", mean, trailing, DAY_SPANS),
    **build_measure_family(
        "avg_requests_prev_{}day", mean, preceding_inclusive, DAY_SPANS
    ),
    **build_measure_family(
        "avg_requests_last_{}day_dow", mean, _trailing_weekdays, WEEKDAY_SPANS
    ),
    **build_measure_family(
        "avg_requests_prev_{}day_dow", mean, _preceding_weekdays, WEEKDAY_SPANS
    ),
    **build_measure_family("stddev_requests_last_{}day", stddev, trailing, DAY_SPANS),
    **build_measure_family(
        "request_days_last_{}day", active_periods, trailing, DAY_SPANS
    ),
}
# Columns derived from other measures in the same row.
DAILY_FORMULAS = {
    **ratio_formulas(
        "cv_requests_last_{}day",
        "stddev_requests_last_{}day",
        "avg_requests_last_{}day",
        DAY_SPANS,
    ),
    **relative_change_formulas(
        "requests_pop_{}day",
        "avg_requests_last_{}day",
        "avg_requests_prev_{}day",
        DAY_SPANS,
    ),
    **relative_change_formulas(
        "requests_pop_{}day_dow",
        "avg_requests_last_{}day_dow",
        "avg_requests_prev_{}day_dow",
        WEEKDAY_SPANS,
    ),
    **{f"has_{label}": f"{label} IS NOT NULL" for label in LABELS},
}


def get_daily_measures(names: Iterable[str]) -> dict[str, Measure]:
    """Return the definitions of the named daily measures."""
    return {name: DAILY_MEASURES[name] for name in names}


def with_daily_measures(
    daily: DataFrame, keys: Sequence[str], names: Iterable[str]
) -> DataFrame:
    """Add the named measures to gap-free daily series."""
    return rolling.with_measures(daily, keys, "asof_date", get_daily_measures(names))


def with_calendar(
    daily: DataFrame, keys: Sequence[str], calendar: DataFrame, span: DateSpan
) -> DataFrame:
    """Join calendar columns to daily series, placing them between the key and value columns."""
    date_dim = calendar.drop("region", "primary_date")
    value_columns = [name for name in daily.columns if name not in (*keys, "asof_date")]
    joined = daily.join(broadcast_if_small(date_dim, span.days), "asof_date", "left")
    return joined.selectExpr(*keys, *date_dim.columns, *value_columns)


def build_city_metrics(
    complaint_counts: DataFrame, calendar: DataFrame, span: DateSpan
) -> DataFrame:
    """Build the citywide daily series with calendar columns, labels and measures."""
    return _build_metrics(
        series.build_city_series(complaint_counts, span), (), calendar, span
    )


def build_agency_metrics(
    complaint_counts: DataFrame,
    calendar: DataFrame,
    span: DateSpan,
    series_count: int = 0,
) -> DataFrame:
    """Build each agency's daily series with calendar columns, labels and measures."""
    daily = series.build_agency_series(complaint_counts, span, series_count)
    return _build_metrics(daily, series.AGENCY_KEYS, calendar, span)


def build_complaint_metrics(
    complaint_counts: DataFrame,
    calendar: DataFrame,
    span: DateSpan,
    series_count: int = 0,
) -> DataFrame:
    """Build each complaint type's daily series with calendar columns, labels and measures."""
    daily = series.build_complaint_series(complaint_counts, span, series_count)
    return _build_metrics(
        daily, series.COMPLAINT_KEYS, calendar.drop(*CYCLICAL_COLUMNS), span
    )


def select_core_columns(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select daily metrics, excluding calendar columns and coefficients of variation."""
    count_columns = [
        name for name in ("requests", "complaint_types") if name in metrics.columns
    ]
    derived_columns = [name for name in DAILY_FORMULAS if not name.startswith("cv_")]
    return metrics.selectExpr(
        *keys, "asof_date", *count_columns, *DAILY_MEASURES, *derived_columns
    )


def _build_metrics(
    daily: DataFrame, keys: Sequence[str], calendar: DataFrame, span: DateSpan
) -> DataFrame:
    metrics = with_daily_measures(daily, keys, DAILY_MEASURES)
    # Join the calendar last to keep rows narrow during the sort and window operations.
    return with_calendar(
        rolling.with_formulas(metrics, DAILY_FORMULAS), keys, calendar, span
    )
