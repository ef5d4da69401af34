"""Feature diagnostics for drift, label correlation and label leakage.

The drift and correlation checks each need several statistics for about fifty columns. In SQL that
takes hundreds of aggregates or fifty times the rows, so they are computed per agency in NumPy.
Group size is bounded: each agency has one row per date, regardless of the request log's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, expr, signum, sqrt, try_divide, when
from pyspark.sql.types import NumericType

from demandcast.operators.features import is_forward_looking
from demandcast.runtime import create_small_df

# Tolerance applied before a value counts as outside the training range.
_RANGE_MARGIN = 1e-6

_DRIFT_SCHEMA = (
    "agency_code string, feature string, train_mean double, train_stddev double, "
    "score_mean double, score_stddev double, outside_share double"
)
# Means of feature x and label y, plus their centered sums of squares and cross products.
_MOMENTS_SCHEMA = (
    "feature string, rows long, x double, y double, xx double, yy double, xy double"
)


def get_numeric_columns(features: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]


def compute_drift(
    features: DataFrame, is_training: Column, is_scoring: Column
) -> DataFrame:
    """Compute drift between training and scoring rows per agency and numeric feature.

    ``shift`` is the change in the mean, in training standard deviations. ``outside_share`` is the
    fraction of scoring values outside the training range, where tree models cannot extrapolate.
    """
    columns = [
        name for name in get_numeric_columns(features) if not is_forward_looking(name)
    ]

    def compute_agency_drift(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf[columns].to_numpy(float)
        training = values[pdf["training"]]
        scoring = values[pdf["scoring"]]
        summary = {"agency_code": key[0], "feature": columns, "outside_share": np.nan}
        summary["train_mean"], summary["train_stddev"] = _mean_and_stddev(training)
        summary["score_mean"], summary["score_stddev"] = _mean_and_stddev(scoring)
        if len(training) and len(scoring):
            low = training.min(axis=0) - _RANGE_MARGIN
            high = training.max(axis=0) + _RANGE_MARGIN
            summary["outside_share"] = ((scoring < low) | (scoring > high)).mean(axis=0)
        return pd.DataFrame(summary)

    return (
        features.withColumns({"training": is_training, "scoring": is_scoring})
        # Keep the unlabeled last day so agencies with no training or scoring rows still appear.
        .where("training OR scoring OR NOT has_requests_next_1day")
        .selectExpr("agency_code", "training", "scoring", *columns)
        .groupBy("agency_code")
        .applyInPandas(compute_agency_drift, _DRIFT_SCHEMA)
        .withColumn("shift", expr("try_divide(score_mean - train_mean, train_stddev)"))
    )


def compute_label_correlations(features: DataFrame, label: str) -> DataFrame:
    """Compute each numeric feature's Pearson correlation with the label.

    The overall correlation mostly reflects differences in agency size. The within-agency
    correlation subtracts each agency's means first. All agencies must cover the same dates.
    """
    columns = [name for name in get_numeric_columns(features) if name != label]

    def compute_moments(pdf: pd.DataFrame) -> pd.DataFrame:
        x_mean, dx = _center_columns(pdf[columns].to_numpy(float))
        y_mean, dy = _center_columns(pdf[label].to_numpy(float))
        sums = {"xx": (dx * dx).sum(axis=0), "yy": dy @ dy, "xy": dy @ dx}
        return pd.DataFrame(
            {"feature": columns, "rows": len(pdf), "x": x_mean, "y": y_mean, **sums}
        )

    # Total sums of squares and cross products are the within-agency plus between-agency sums.
    within = {pair: F.sum(pair) for pair in ("xx", "yy", "xy")}
    between = {pair: F.sum("rows") * covar_pop(*pair) for pair in within}
    overall = {pair: within[pair] + between[pair] for pair in within}
    correlations = (
        features.selectExpr("agency_code", label, *columns)
        .groupBy("agency_code")
        .applyInPandas(compute_moments, _MOMENTS_SCHEMA)
        .groupBy("feature")
        .agg(
            F.sum("rows").alias("row_count"),
            _correlation(**overall).alias("correlation"),
            _correlation(**within).alias("within_agency_correlation"),
        )
    )
    feature_metadata = create_small_df(
        features.sparkSession,
        [(name, is_forward_looking(name)) for name in columns],
        "feature string, forward_looking boolean",
    )
    joined = feature_metadata.join(correlations, "feature", "left").fillna(
        {"row_count": 0}
    )
    return joined.select(*correlations.columns, "forward_looking")


def _center_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and centered values. Constant columns center to exactly 0."""
    shifted = values - values[0]
    offset = shifted.mean(axis=0)
    return values[0] + offset, shifted - offset


def _mean_and_stddev(
    values: np.ndarray,
) -> tuple[np.ndarray | float, np.ndarray | float]:
    """Return each column's mean and sample standard deviation, or NaN given too few rows."""
    if not len(values):
        return np.nan, np.nan
    mean, deviations = _center_columns(values)
    return mean, deviations.std(axis=0, ddof=1) if len(values) > 1 else np.nan


def _correlation(xx: Column, yy: Column, xy: Column) -> Column:
    r = try_divide(xy, sqrt(xx) * sqrt(yy))
    return when(F.abs(r) > 1, signum(r)).otherwise(r)
