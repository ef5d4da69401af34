"""Hyperparameter grid search and backtesting.

Each fit is a long sequence of short Spark jobs that leaves most cores idle, so fits run concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, expr, lit, trunc

from demandcast.forecasting.fact_log import TRAINING_LOG, VALIDATION_LOG
from demandcast.forecasting.forecaster import Forecaster
from demandcast.forecasting.matrix import build_matrix
from demandcast.forecasting.regressors import (
    PREDICTION_COLUMN,
    EncodedMatrix,
    Regressor,
)
from demandcast.forecasting.specs import SpecError
from demandcast.runtime import (
    new_scratch_dir,
    run_concurrently,
    create_small_df,
    union_by_name,
)

_SQL_TYPES = {bool: "boolean", int: "long", float: "double", str: "string"}


def search_parameters(
    forecaster: Forecaster, param_grid: Mapping[str, Sequence]
) -> DataFrame:
    """Run a grid search over ``param_grid``, comparing the errors of candidates fit on the same data.

    Each candidate is logged as an experiment with version ``<version>.<number>``. The one with the
    lowest holdout error is also saved under that version, alongside the spec's own model.
    """
    spec = forecaster.spec
    warehouse = forecaster.warehouse
    if spec.classifies:
        raise SpecError(f"{spec.name}: a search compares regression models only")
    matrix = forecaster.training_matrix()
    if not (matrix.fitted_rows and matrix.held_out_rows):
        raise SpecError(f"{spec.name}: a search needs both fitted and held-out rows")
    param_maps = [
        dict(zip(param_grid, values, strict=True))
        for values in product(*param_grid.values())
    ]
    candidates = [
        forecaster.for_spec(
            replace(
                spec, version=f"{spec.version}.{number}", lifecycle="experiment"
            ).tuned(params)
        )
        for number, params in enumerate(param_maps, start=1)
    ]

    encoded = EncodedMatrix.of(matrix, spec, new_scratch_dir(warehouse.spark, "search"))
    fit_tasks = [
        partial(Regressor.fit_encoded, encoded, candidate.spec)
        for candidate in candidates
    ]
    models, histories = zip(*run_concurrently(warehouse.spark, fit_tasks), strict=True)
    metrics = encoded.held_out_metrics(models)

    best_index = min(
        range(len(candidates)), key=lambda index: metrics[index].mean_squared_error
    )
    slot = candidates[best_index].slot
    slot.save(models[best_index], histories[best_index], matrix, slot.new_folder())
    TRAINING_LOG.record_rows(
        warehouse, map(Forecaster.training_fact, candidates, histories)
    )
    VALIDATION_LOG.record_rows(
        warehouse, map(Forecaster.validation_fact, candidates, metrics)
    )

    rows = [
        (
            index + 1,
            *param_maps[index].values(),
            len(histories[index]),
            result.row_count,
            result.mean_squared_error,
            result.label_variance
            + (result.label_mean - encoded.encoder.overall_mean) ** 2,
            index == best_index,
        )
        for index, result in enumerate(metrics)
    ]
    param_ddl = ", ".join(
        f"{name} {_SQL_TYPES[type(values[0])]}" for name, values in param_grid.items()
    )
    schema = (
        f"candidate long, {param_ddl}, iteration_count long, held_out_rows long, "
        "mean_squared_error double, constant_error double, is_best boolean"
    )
    return create_small_df(warehouse.spark, rows, schema)


def backtest_quarterly(forecaster: Forecaster, lookback_months: int = 24) -> DataFrame:
    """Score each quarter of the scoring data with a model fit on the prior ``lookback_months``.

    Each training window is drawn from the spec's training data, and quarters with no training rows
    are skipped. The models are neither saved nor logged.
    """
    spec = forecaster.spec
    spark = forecaster.warehouse.spark
    scoring = spec.checked_scoring()
    time_col = col(spec.time_column)
    history_df = forecaster.inputs.read(spec, spec.train)
    test_df = forecaster.scoring_rows().withColumn(
        "fold_start", trunc(time_col, "quarter")
    )

    def select_output(scored_df: DataFrame, train_count: int) -> DataFrame:
        return scored_df.select(
            *scoring.id_fields,
            "fold_start",
            lit(train_count).cast("long").alias("fitted_rows"),
            spec.label,
            expr(scoring.outcome_sql).alias(scoring.outcome_field),
        )

    empty_df = select_output(
        test_df.filter(lit(False)).withColumn(PREDICTION_COLUMN, lit(0.0)), 0
    )

    def run_fold(start: date) -> DataFrame:
        fold_start = lit(start)
        train_df = history_df.filter(
            (time_col >= add_months(fold_start, -lookback_months))
            & (time_col < fold_start)
        )
        matrix = build_matrix(train_df, spec)
        if not matrix.fitted_rows:
            return empty_df
        model, _ = forecaster.model_class.fit(
            matrix, spec, new_scratch_dir(spark, "fold")
        )
        quarter_df = test_df.filter(
            (time_col >= fold_start) & (time_col < add_months(fold_start, 3))
        )
        return select_output(model.predict(quarter_df), matrix.fitted_rows)

    quarters = sorted(
        start for (start,) in test_df.select("fold_start").distinct().collect()
    )
    return union_by_name(
        [
            empty_df,
            *run_concurrently(spark, [partial(run_fold, start) for start in quarters]),
        ]
    )
