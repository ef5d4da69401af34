"""Per-series seasonal autoregression on recent levels, with weekly and yearly seasonality."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, cos, lit, sin, unix_date, when

from demandcast.forecasting.matrix import HELD_OUT_COLUMN, TrainingMatrix
from demandcast.forecasting.regressors import PREDICTION_COLUMN, IterationLoss
from demandcast.forecasting.specs import ModelSpec, SpecError
from demandcast.operators.ridge import (
    fit_per_series,
    predict_per_series,
    weekday_indicators,
)

_DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class SeasonalTerms:
    """The series key columns and regression terms of a seasonal model."""

    series_columns: Sequence[str]
    time_column: str
    regressors: Sequence[str]
    weekly_seasonality: bool
    yearly_harmonics: int

    def columns(self) -> dict[str, Column]:
        """Return the column expression for each regression term, keyed by name."""
        terms = {
            name: coalesce(col(name).cast("double"), lit(0)) for name in self.regressors
        }
        if self.weekly_seasonality:
            terms.update(weekday_indicators(self.time_column))
        for harmonic in range(1, self.yearly_harmonics + 1):
            angle = unix_date(self.time_column) * (math.tau * harmonic / _DAYS_PER_YEAR)
            terms[f"year_sin_{harmonic}"] = sin(angle)
            terms[f"year_cos_{harmonic}"] = cos(angle)
        return terms


@dataclass(frozen=True)
class SeasonalModel:
    """A fitted seasonal model: regression terms and one row of coefficients per series."""

    terms: SeasonalTerms
    coefficients: DataFrame

    @staticmethod
    def known_settings(spec: ModelSpec) -> set[str]:
        """Return the parameter names supported by this model type."""
        return {"series_columns", "weekly_seasonality", "yearly_harmonics", "l2_reg"}

    @classmethod
    def fit(
        cls, matrix: TrainingMatrix, spec: ModelSpec, folder: str
    ) -> tuple[SeasonalModel, list[IterationLoss]]:
        """Fit each series, write the coefficients to ``folder``, and return the model and loss."""
        series_keys = list(spec.parameters.get("series_columns", ()))
        id_cols = (*series_keys, spec.time_column)
        if not series_keys or not set(id_cols) <= set(matrix.features):
            raise SpecError(
                f"{spec.name}: series_columns and the time column must be features"
            )
        terms = SeasonalTerms(
            series_keys,
            spec.time_column,
            [name for name in matrix.features if name not in id_cols],
            spec.parameters.get("weekly_seasonality", True),
            spec.parameters.get("yearly_harmonics", 2),
        )
        l2_penalty = spec.parameters.get("l2_reg", 1.0)
        coefficients_df = fit_per_series(
            matrix.fitted, series_keys, spec.label, terms.columns(), l2_penalty
        )
        coefficients_df.write.parquet(f"{folder}/coefficients")
        model = cls.load(
            matrix.rows.sparkSession, spec.model_type, folder, asdict(terms)
        )
        squared_error = (col(spec.label) - col(PREDICTION_COLUMN)) ** 2
        is_holdout = col(HELD_OUT_COLUMN)
        losses_df = model.predict(matrix.rows).agg(
            avg(when(~is_holdout, squared_error)), avg(when(is_holdout, squared_error))
        )
        return model, [IterationLoss(1, *losses_df.first(), None)]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null for series with no training rows."""
        series_keys = self.terms.series_columns
        return predict_per_series(
            rows,
            self.coefficients,
            series_keys,
            self.terms.columns(),
            PREDICTION_COLUMN,
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Return the metadata required by ``load``; ``fit`` already wrote the coefficients."""
        return asdict(self.terms)

    @classmethod
    def load(
        cls, spark: SparkSession, model_type: str, folder: str, details: dict
    ) -> SeasonalModel:
        """Load a model from the coefficients written by ``fit``."""
        return cls(
            SeasonalTerms(**details), spark.read.parquet(f"{folder}/coefficients")
        )
