"""Model lifecycle on a warehouse: training, saving, validation and scoring."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from demandcast.forecasting.fact_log import TRAINING_LOG, VALIDATION_LOG
from demandcast.forecasting.matrix import (
    SPLIT_SETTINGS,
    ModelInputs,
    SuppliedTables,
    TrainingMatrix,
    build_matrix,
)
from demandcast.forecasting.registry import ModelStore, SavedModel, model_class
from demandcast.forecasting.regressors import PREDICTION_COLUMN, IterationLoss
from demandcast.forecasting.specs import ModelSpec, SpecError
from demandcast.operators.metrics import (
    CLASSIFICATION_METRICS,
    REGRESSION_METRICS,
    classification_metrics,
    regression_metrics,
)
from demandcast.runtime import RunContext, run_concurrently, create_small_df
from demandcast.sources.schemas import MODEL_IDENTITY_COLUMNS
from demandcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STEPS = ("train", "validate", "predict")

_REPORT_SCHEMA = (
    "model_id string, step string, status string, row_count long, mean_squared_error double, "
    "model_run_id string"
)


class Forecaster:
    """Runs the train, validate and predict steps for one model spec against a warehouse.

    All outputs are tagged with ``run``. Each step can run in a separate session and can be
    retried after an interruption.
    """

    def __init__(
        self,
        spec: ModelSpec,
        warehouse: Warehouse,
        run: RunContext | None = None,
        supplied: SuppliedTables | None = None,
    ):
        self.spec = spec
        self.warehouse = warehouse
        self.run = run or RunContext()
        self.inputs = ModelInputs(warehouse, supplied or {})
        self.model_class = model_class(spec)
        self.slot = ModelStore(warehouse, spec)

    def for_spec(self, spec: ModelSpec) -> Forecaster:
        """Return a forecaster for another spec, with the same warehouse, inputs and run."""
        return Forecaster(spec, self.warehouse, self.run, self.inputs.supplied)

    def train(self) -> SavedModel | None:
        """Fit the model, save it as the current version and log it. Return None if disabled."""
        if self._skips("include_in_run", "training"):
            return None
        matrix = self.training_matrix()
        folder = self.slot.new_folder()
        if not matrix.fitted_rows:
            raise SpecError(f"{self.spec.name}: there are no labelled rows to fit")
        if ignored := self.ignored_settings():
            logger.warning(
                "%s: settings not applied: %s", self.spec.model_id, ", ".join(ignored)
            )
        model, history = self.model_class.fit(matrix, self.spec, folder)
        self.slot.save(model, history, matrix, folder)
        TRAINING_LOG.record_rows(self.warehouse, [self.training_fact(history)])
        return self.slot.load()

    def validate(self) -> DataFrame | None:
        """Evaluate the saved model, then log and return its metrics. Return None if disabled.

        Uses the spec's validation input, falling back to the holdout set saved at training time.
        Computes classification or regression metrics depending on the model type.
        """
        if self._skips("include_in_run", "validation"):
            return None
        spec, saved_model = self.spec, self.slot.load()
        validation_df = (
            self.inputs.read(spec, spec.validation)
            if spec.validation
            else saved_model.held_out()
        )
        scored_df = saved_model.model.predict(validation_df)
        eval_df = scored_df.select(
            lit(spec.model_id).alias("model_id"), spec.label, PREDICTION_COLUMN
        )
        evaluate = classification_metrics if spec.classifies else regression_metrics
        metrics_df = evaluate(eval_df, ["model_id"], spec.label, PREDICTION_COLUMN)
        metrics_row = metrics_df.first()
        if metrics_row is None:
            raise SpecError(f"{spec.name}: there are no labelled rows to validate on")
        VALIDATION_LOG.record_rows(self.warehouse, [self.validation_fact(metrics_row)])
        return create_small_df(
            self.warehouse.spark, [metrics_row], metrics_df.schema.toNullable()
        )

    def predict(self) -> DataFrame | None:
        """Overwrite the output table with predictions and return it. Return None if disabled."""
        if self._skips("include_in_forecast", "scoring"):
            return None
        output_table = self.warehouse.table(self.spec.output_table)
        output_table.replace(self.score(self.scoring_rows()))
        return output_table.read()

    def training_matrix(self) -> TrainingMatrix:
        """Read the spec's labelled training input and split it into training and holdout sets."""
        return build_matrix(self.inputs.read(self.spec, self.spec.train), self.spec)

    def scoring_rows(self) -> DataFrame:
        """Read the spec's scoring input."""
        return self.inputs.read(self.spec, self.spec.checked_scoring().rows)

    def score(self, df: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame with the saved model, using the output schema."""
        scoring = self.spec.checked_scoring()
        run_metadata = {**self._identity(), "predicted_at": self.run.time}
        scored_df = self.slot.load().model.predict(df)
        return scored_df.select(
            *scoring.id_fields,
            expr(scoring.outcome_sql).alias(scoring.outcome_field),
            *[expr(sql).alias(name) for name, sql in scoring.more_fields.items()],
            *[lit(value).alias(name) for name, value in run_metadata.items()],
        )

    def ignored_settings(self) -> list[str]:
        """Return the names of spec parameters that the model type does not support."""
        supported = {*self.model_class.known_settings(self.spec), *SPLIT_SETTINGS}
        return [name for name in self.spec.parameters if name not in supported]

    def training_fact(self, history: Sequence[IterationLoss]) -> dict:
        """Build the training log record for this run."""
        spec, ignored = self.spec, self.ignored_settings()
        parameters = {
            **spec.parameters,
            **({"not_applied": ignored} if ignored else {}),
        }
        return {
            **self._identity(),
            "lifecycle": spec.lifecycle,
            "model_interval": spec.interval,
            "label_columns": _to_compact_json([spec.label]),
            "parameters": _to_compact_json(parameters),
            "iteration_count": len(history),
            "training_info": _to_compact_json(
                [iteration._asdict() for iteration in history]
            ),
            "trained_at": self.run.time,
        }

    def validation_fact(self, metrics: Row) -> dict:
        """Build the validation log record for this run."""
        metric_names = (
            CLASSIFICATION_METRICS if self.spec.classifies else REGRESSION_METRICS
        )
        metrics_json = _to_compact_json({name: metrics[name] for name in metric_names})
        return {
            **self._identity(),
            "metrics": metrics_json,
            "evaluated_at": self.run.time,
        }

    def _identity(self) -> dict[str, str]:
        spec = self.spec
        values = (self.run.id, spec.name, spec.version, spec.model_id, spec.model_type)
        return dict(zip(MODEL_IDENTITY_COLUMNS, values, strict=True))

    def _skips(self, flag: str, step: str) -> bool:
        is_disabled = not getattr(self.spec, flag)
        if is_disabled:
            logger.info(
                "%s: %s skipped, as %s is false", self.spec.model_id, step, flag
            )
        return is_disabled


def sort_steps(steps: Collection[str]) -> list[str]:
    """Validate the step names and return them in execution order."""
    if unknown := sorted(set(steps) - set(STEPS)):
        raise SpecError(f"unknown steps: {', '.join(unknown)}")
    return [step for step in STEPS if step in steps]


def run_steps(
    forecasters: Sequence[Forecaster], steps: Sequence[str], parallel: bool = False
) -> DataFrame:
    """Run ``steps`` for each model and return a report with one row per model and step.

    Models run sequentially in the given order unless ``parallel`` is set, which requires that
    they do not depend on each other.
    """

    def run_forecaster(forecaster: Forecaster) -> list[tuple]:
        report = []
        for step in steps:
            row_count, mse = _run_step(forecaster, step)
            status = "skipped" if row_count is None else "done"
            report.append(
                (
                    forecaster.spec.model_id,
                    step,
                    status,
                    row_count,
                    mse,
                    forecaster.run.id,
                )
            )
        return report

    spark = forecasters[0].warehouse.spark
    tasks = [partial(run_forecaster, forecaster) for forecaster in forecasters]
    reports = run_concurrently(spark, tasks) if parallel else [task() for task in tasks]
    return create_small_df(spark, chain.from_iterable(reports), _REPORT_SCHEMA)


def _run_step(forecaster: Forecaster, step: str) -> tuple[int | None, float | None]:
    """Run a step and return its row count (None if skipped) and mean squared error, if any."""
    if step == "train" and (saved_model := forecaster.train()):
        return saved_model.fitted_rows, None
    if step == "validate" and (metrics_df := forecaster.validate()) is not None:
        metrics = metrics_df.first().asDict()
        return metrics["row_count"], metrics.get("mean_squared_error")
    if step == "predict" and (predictions_df := forecaster.predict()) is not None:
        return predictions_df.count(), None
    return None, None


def _to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"))
