"""Exponential smoothing of gap-free daily series.

Each level depends on the previous one, a recurrence that window functions cannot express. Whole
series are therefore processed in pandas and numpy; their length depends on the calendar, not on
the log's size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct

from demandcast.operators.rolling import WEEKLY

CANDIDATE_WEIGHTS = np.arange(1, 100) / 100
_SERIES_BATCH_SIZE = 256


def compute_smoothed_levels(
    daily: DataFrame, keys: Sequence[str], weight: float = 0.1
) -> DataFrame:
    """Compute each series' smoothed level, per-weekday level and level for tomorrow's weekday."""
    series = daily.select(*keys, "asof_date", "requests")

    def smooth(values: pd.Series) -> pd.Series:
        return values.ewm(alpha=weight, adjust=False).mean()

    def add_levels(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("asof_date", ignore_index=True)
        weekday_level = pdf["requests"].groupby(pdf.index % WEEKLY).transform(smooth)
        return pdf.assign(
            level=smooth(pdf["requests"]),
            weekday_level=weekday_level,
            baseline_tomorrow=weekday_level.shift(WEEKLY - 1),
        )

    added_fields = "level double, weekday_level double, baseline_tomorrow double"
    schema = f"{series.schema.toNullable().toDDL()}, {added_fields}"
    return series.groupBy(*keys).applyInPandas(add_levels, schema)


def fit_smoothing_weights(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the weight that minimizes one-day-ahead squared error for each series with requests.

    All series must cover the same dates. ``forecast`` is the final level under the best weight.
    """
    sorted_counts = sort_array(collect_list(struct("asof_date", "requests")))[
        "requests"
    ]
    series = (
        daily.groupBy(*keys)
        .agg(
            count("*").alias("days"),
            F.sum("requests").alias("requests"),
            sorted_counts.alias("counts"),
        )
        .where("requests > 0 AND days > 1")
    )

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _SERIES_BATCH_SIZE):
                chunk = batch.iloc[start : start + _SERIES_BATCH_SIZE]
                best_fit = _search_weights(
                    np.stack(chunk["counts"].to_list()).astype(float)
                )
                yield chunk.drop(columns="counts").assign(**best_fit)

    added_fields = "weight double, mean_squared_error double, forecast double"
    return series.mapInPandas(
        fit_batches,
        f"{series.drop('counts').schema.toNullable().toDDL()}, {added_fields}",
    )


def _search_weights(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Run a vectorized grid search over the weights and return the best fit per row of ``counts``."""
    levels = np.repeat(counts[:, :1], len(CANDIDATE_WEIGHTS), axis=1)
    squared_errors = np.zeros_like(levels)
    for day_counts in counts.T[1:]:
        errors = day_counts[:, None] - levels
        squared_errors += errors * errors
        levels += CANDIDATE_WEIGHTS * errors
    row_idx = np.arange(len(counts))
    best_idx = squared_errors.argmin(axis=1)
    return {
        "weight": CANDIDATE_WEIGHTS[best_idx],
        "mean_squared_error": squared_errors[row_idx, best_idx] / (counts.shape[1] - 1),
        "forecast": levels[row_idx, best_idx],
    }
