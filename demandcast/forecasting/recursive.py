"""Recursive multi-step forecasting, which feeds a next-day model's predictions back as inputs.

A forecast path is a single row per agency and origin date, holding the window frame sums for the
origin and the following days. Each step replaces the actual counts in those sums with the
predictions made so far, which avoids copying history per path and shuffling between steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    date_sub,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from demandcast.forecasting.registry import Model
from demandcast.forecasting.regressors import PREDICTION_COLUMN
from demandcast.operators import rolling
from demandcast.operators.daily import DAILY_FORMULAS, DAILY_MEASURES
from demandcast.operators.features import FEATURE_GROUPS, is_forward_looking
from demandcast.operators.series import AGENCY_KEYS
from demandcast.runtime import materialize, repartition_by_keys

_MEASURES = {
    name: measure
    for name, measure in DAILY_MEASURES.items()
    if not is_forward_looking(name)
}
_FORMULAS = {
    name: sql for name, sql in DAILY_FORMULAS.items() if not is_forward_looking(name)
}
_SUMS = rolling.get_required_sums(_MEASURES)
_KNOWN_FUTURE_COLUMNS = ("asof_date", *FEATURE_GROUPS["datetime"])
_PATH_KEYS = (*AGENCY_KEYS, "origin_date")

# Lookback that the measures require before the first origin, rounded up to whole years.
HISTORY_YEARS = math.ceil(rolling.get_lookback_and_lookahead(_MEASURES)[0] / 365)


def forecast_recursive(
    model: Model,
    agency_daily_df: DataFrame,
    is_origin: Callable[[Column], Column],
    horizon: int = 7,
) -> DataFrame:
    """Return predicted and actual requests for ``horizon`` days after each origin, per agency.

    ``agency_daily_df`` must be a gap-free series with calendar columns; it may omit data more than
    ``HISTORY_YEARS`` before the first origin. Origins are the dates that satisfy ``is_origin``
    and have ``horizon`` subsequent days of data. All paths advance together, one day per step,
    and negative predictions are clipped to 0 before they are fed back.
    """
    paths_df = init_forecast_paths(agency_daily_df, is_origin, horizon)
    updated_predictions = array_append("guesses", greatest(PREDICTION_COLUMN, lit(0.0)))
    for _ in range(horizon):
        scored_df = model.predict(
            add_next_step_features(materialize(paths_df), horizon)
        )
        paths_df = scored_df.select(
            *_PATH_KEYS, "days", updated_predictions.alias("guesses")
        )
    target_day = col("days")[col("step") + 1]
    return paths_df.select("*", posexplode("guesses").alias("step", "guess")).select(
        *_PATH_KEYS,
        (col("step") + 1).cast("long").alias("horizon"),
        target_day["asof_date"].alias("target_date"),
        target_day["requests"].alias("actual_requests"),
        col("guess").alias("predicted_requests"),
    )


def init_forecast_paths(
    agency_daily_df: DataFrame, is_origin: Callable[[Column], Column], horizon: int
) -> DataFrame:
    """Build one row per path, with ``days`` starting at the origin and empty ``guesses``."""
    series_df = agency_daily_df.select(
        *AGENCY_KEYS, *_KNOWN_FUTURE_COLUMNS, "requests", "complaint_types"
    )
    frame_sums_df = rolling.with_frame_sums(
        repartition_by_keys(series_df, AGENCY_KEYS), AGENCY_KEYS, "asof_date", _SUMS
    )
    day_struct = struct(*frame_sums_df.drop(*AGENCY_KEYS).columns)
    candidate_origins = sequence(date_sub("asof_date", horizon), "asof_date")
    return (
        frame_sums_df.withColumn(
            "origin_date", explode(F.filter(candidate_origins, is_origin))
        )
        .groupBy(*_PATH_KEYS)
        .agg(sort_array(collect_list(day_struct)).alias("days"))
        .filter(size("days") == horizon + 1)
        .withColumn("guesses", array().cast("array<double>"))
    )


def add_next_step_features(paths_df: DataFrame, horizon: int) -> DataFrame:
    """Add features for each path's latest predicted day, or for its origin on the first step.

    ``complaint_types`` is not predicted, so its value is carried forward from the origin.
    """
    # Predicted minus actual value of each term ``lag`` days ago, or 0 if that day has no prediction.
    delta_exprs = {
        f"_gain_{term}_{lag}": "coalesce({} - {}, 0)".format(
            sql.format(f"get(guesses, size(guesses) - {lag + 1})"),
            sql.format(f"get(days, size(guesses) - {lag}).requests"),
        )
        for term, sql in rolling.TERMS.items()
        for lag in range(horizon - 1)
    }

    def build_adjusted_sum_expr(frame_sum: rolling.FrameSum) -> str:
        lags = [lag for lag in range(horizon - 1) if -lag in frame_sum.frame.offsets]
        parts = [
            f"today.{frame_sum.column}",
            *[f"_gain_{frame_sum.term}_{lag}" for lag in lags],
        ]
        return f"{' + '.join(parts)} AS {frame_sum.column}"

    adjusted_df = rolling.with_formulas(
        paths_df, {"today": "days[size(guesses)]", **delta_exprs}
    ).selectExpr(
        *paths_df.columns,
        *[f"today.{name}" for name in (*_KNOWN_FUTURE_COLUMNS, rolling.POSITION)],
        "coalesce(try_element_at(guesses, -1), today.requests) AS requests",
        "days[0].complaint_types AS complaint_types",
        *map(build_adjusted_sum_expr, _SUMS),
    )
    passthrough_cols = (
        *paths_df.columns,
        *_KNOWN_FUTURE_COLUMNS,
        "requests",
        "complaint_types",
    )
    return rolling.with_formulas(
        rolling.select_measures(adjusted_df, passthrough_cols, _MEASURES), _FORMULAS
    )
