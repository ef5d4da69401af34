"""Per-series ridge regression, with the coefficients stored in a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek

INTERCEPT = "intercept"


def weekday_indicators(date_col: str) -> dict[str, Column]:
    """One-hot encode the day of the week as seven indicator features, starting with Sunday."""
    return {
        f"weekday_{weekday}": dayofweek(date_col) == weekday for weekday in range(1, 8)
    }


def fit_per_series(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    features: Mapping[str, Column],
    alpha: float,
) -> DataFrame:
    """Fit each series, returning one row with its intercept and a ``coef_`` column per feature.

    Each fit minimises the squared errors plus ``alpha`` times the squared coefficients; the
    intercept is not penalised. A series has one row per date, so it fits in a single task.
    """
    coef_cols = [f"coef_{name}" for name in features]
    training_df = df.select(
        *keys,
        col(label_col).cast("double").alias("_label"),
        *[
            feature.cast("double").alias(f"coef_{name}")
            for name, feature in features.items()
        ],
    ).dropna(subset=["_label", *coef_cols])

    def fit_ridge(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[coef_cols].to_numpy()
        y = pdf["_label"].to_numpy()
        x_mean = x.mean(axis=0)
        x_augmented = np.vstack([x - x_mean, np.sqrt(alpha) * np.eye(len(coef_cols))])
        y_augmented = np.concatenate([y - y.mean(), np.zeros(len(coef_cols))])
        coefficients = np.linalg.lstsq(x_augmented, y_augmented, rcond=None)[0]
        model_row = [*key, y.mean() - x_mean @ coefficients, *coefficients]
        return pd.DataFrame([model_row], columns=[*keys, INTERCEPT, *coef_cols])

    schema = training_df.withColumnRenamed("_label", INTERCEPT).schema.toNullable()
    return training_df.groupBy(*keys).applyInPandas(fit_ridge, schema)


def predict_per_series(
    df: DataFrame,
    coefficients: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
    output_col: str,
) -> DataFrame:
    """Add each row's prediction as ``output_col``; it is null for a series without coefficients."""
    y_pred = col(INTERCEPT)
    for name, feature in features.items():
        y_pred += feature.cast("double") * col(f"coef_{name}")
    return df.join(coefficients, list(keys), "left").select(
        *df.columns, y_pred.alias(output_col)
    )
