"""Structural models of demand: calendar factors and level shifts.

Spark aggregates the log to a few hundred cells or weeks per agency, and each agency is then fitted
in its own task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from demandcast.operators.series import AGENCY_KEYS

# Maps each calendar column to the name of its fitted factor.
_FACTORS = {
    "asof_year": "year_factor",
    "asof_month": "month_factor",
    "asof_dayofweek": "weekday_factor",
    "is_holiday": "holiday_factor",
}
# Absolute (in requests) and relative convergence tolerances, applied to every margin.
_MARGIN_SLACK, _MARGIN_TOLERANCE = 1e-3, 1e-7
_MAX_ITERATIONS = 200_000
# Iterations between checks that the fit is on track to converge within the limit.
_TRIAL_ITERATIONS = 1_000
_MAX_NEWTON_STEPS, _DAMPING = 5_000, 0.01


def fit_calendar_factors(agency_daily: DataFrame) -> DataFrame:
    """Jointly fit multiplicative year, month, weekday and holiday factors per agency.

    Iterative proportional fitting (Deming and Stephan, 1940) scales each factor in turn until
    expected and actual requests agree for every year, month, weekday and holiday flag.

    A low-volume agency can have margins that are matched only as some cells tend to zero. The
    error then shrinks no faster than 1 / iterations, so the fit falls back to Newton's method.
    """
    cells = agency_daily.groupBy(*AGENCY_KEYS, *_FACTORS).agg(
        count("*").alias("days"), F.sum("requests").alias("requests")
    )
    added_fields = ", ".join(
        f"{name} double" for name in (*_FACTORS.values(), "expected_requests")
    )
    schema = f"{cells.schema.toNullable().toDDL()}, {added_fields}"
    return cells.groupBy(*AGENCY_KEYS).applyInPandas(_fit_margins, schema)


def _fit_margins(cells: pd.DataFrame) -> pd.DataFrame:
    levels = {
        name: pd.factorize(cells[column], sort=True)[0]
        for column, name in _FACTORS.items()
    }
    targets = {
        name: np.bincount(level, cells["requests"]) for name, level in levels.items()
    }
    all_targets = np.concatenate(list(targets.values()))
    factors = {name: np.ones(len(target)) for name, target in targets.items()}
    expected = cells["days"].to_numpy(float)
    for iteration in range(_MAX_ITERATIONS):
        for name, level in levels.items():
            margin = np.bincount(level, expected)
            scale = np.divide(
                targets[name], margin, out=np.zeros_like(margin), where=margin > 0
            )
            factors[name] *= scale
            expected = expected * scale[level]
        margins = np.concatenate(
            [np.bincount(level, expected) for level in levels.values()]
        )
        if np.allclose(margins, all_targets, _MARGIN_TOLERANCE, _MARGIN_SLACK):
            fitted = {name: factors[name][level] for name, level in levels.items()}
            return cells.assign(**fitted, expected_requests=expected)
        if iteration and iteration % _TRIAL_ITERATIONS == 0:
            projected_margins = (
                all_targets + (margins - all_targets) * iteration / _MAX_ITERATIONS
            )
            if not np.allclose(
                projected_margins, all_targets, _MARGIN_TOLERANCE, _MARGIN_SLACK
            ):
                break
    return _fit_by_newton(cells, levels, targets)


def _fit_by_newton(
    cells: pd.DataFrame,
    levels: Mapping[str, np.ndarray],
    targets: Mapping[str, np.ndarray],
) -> pd.DataFrame:
    """Fit the same model as a Poisson regression on the log factors, using Newton's method."""
    # A level with no requests gets a factor of 0, and its cells are excluded from the fit.
    indicators = {
        name: levels[name][:, None] == np.flatnonzero(targets[name]) for name in levels
    }
    target_margins = np.concatenate([target[target > 0] for target in targets.values()])
    design = np.hstack(list(indicators.values())).astype(float)
    days = np.where(design.sum(axis=1) == len(levels), cells["days"], 0)
    design, days = design[days > 0], days[days > 0]
    log_factors = np.full(
        len(target_margins), np.log(cells["requests"].sum() / days.sum()) / len(levels)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        expected = days * np.exp(design @ log_factors)
        margins = expected @ design
        if np.allclose(margins, target_margins, _MARGIN_TOLERANCE, _MARGIN_SLACK):
            split_indices = np.cumsum(
                [one_hot.shape[1] for one_hot in indicators.values()]
            )
            factors = zip(
                indicators.items(), np.split(np.exp(log_factors), split_indices)
            )
            fitted = cells.assign(
                **{name: one_hot @ factor for (name, one_hot), factor in factors}
            )
            return fitted.assign(
                expected_requests=fitted[["days", *levels]].prod(axis=1)
            )
        # The factors are identifiable only up to scale, so the system is singular without damping.
        damping = (
            _DAMPING
            * np.abs(target_margins - margins).max()
            * np.eye(len(target_margins))
        )
        step = np.linalg.solve(
            (design.T * expected) @ design + damping, target_margins - margins
        )
        # A step that changes no cell by more than a factor of e always increases the likelihood.
        log_factors += step / max(1, np.abs(design @ step).max())
    raise ArithmeticError(
        f"no calendar fit converged for {cells['agency_code'].iloc[0]!r}"
    )


def segment_by_level(
    agency_weeks: DataFrame, min_weeks: int = 26, min_gain: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Split each agency's full weeks into segments at persistent level shifts.

    Binary segmentation picks the split that reduces squared error most, provided it removes
    more than ``min_gain`` of the whole series' error and leaves ``min_weeks`` on each side.
    """

    def segment_weeks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("asof_week", ignore_index=True)
        change_points = _find_change_points(
            pdf["requests"].tolist(), min_weeks, min_gain
        )
        return pdf.groupby(np.searchsorted(change_points, pdf.index, side="right")).agg(
            agency_code=("agency_code", "first"),
            first_week=("asof_week", "first"),
            last_week=("asof_week", "last"),
            weeks=("requests", "size"),
            requests=("requests", "sum"),
        )

    schema = (
        "agency_code string, first_week date, last_week date, weeks long, requests long"
    )
    return (
        agency_weeks.where("request_days = 7")
        .select(*AGENCY_KEYS, "asof_week", "requests")
        .groupBy(*AGENCY_KEYS)
        .applyInPandas(segment_weeks, schema)
        .withColumn("avg_requests", col("requests") / col("weeks"))
    )


def _find_change_points(
    values: Sequence[int], min_length: int, min_gain: Fraction
) -> list[int]:
    """Return the indices at which a new segment starts, using exact arithmetic."""
    prefix_sums = [0, *accumulate(values)]

    def explained_sum_sq(start: int, stop: int) -> Fraction:
        return Fraction((prefix_sums[stop] - prefix_sums[start]) ** 2, stop - start)

    gain_threshold = min_gain * (
        sum(value * value for value in values) - explained_sum_sq(0, len(values))
    )

    def split(start: int, stop: int) -> list[int]:
        baseline = explained_sum_sq(start, stop)
        gains = {
            idx: explained_sum_sq(start, idx) + explained_sum_sq(idx, stop) - baseline
            for idx in range(start + min_length, stop - min_length + 1)
        }
        best_idx = max(gains, key=gains.get, default=None)
        if best_idx is None or gains[best_idx] <= gain_threshold:
            return []
        return [*split(start, best_idx), best_idx, *split(best_idx, stop)]

    return split(0, len(values))
