"""Jobs for training, validating and scoring the forecasters.

Each model reads its input table from ``target``. If the table is missing, the required years are
computed from ``source``. Likewise, jobs that need a trained model load it from ``target``, or
train one if none has been saved. Steps that are paused in the model's spec are skipped and
return no rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandcast.forecasting import catalog, closure
from demandcast.forecasting.catalog import (
    AGENCY_NEXT_DAY,
    FIRST_SCORING_YEAR,
    TRAINING_YEARS,
)
from demandcast.forecasting.forecaster import STEPS, Forecaster, sort_steps, run_steps
from demandcast.forecasting.matrix import SuppliedTables
from demandcast.forecasting.regressors import PREDICTION_COLUMN
from demandcast.forecasting.specs import (
    ModelSpec,
    InputSpec,
    get_required_date_spans,
    select_specs,
)
from demandcast.operators.calendars import DateSpan
from demandcast.operators.reconciliation import reconcile
from demandcast.operators.series import COMPLAINT_KEYS
from demandcast.plans.build import TABLES, Build
from demandcast.plans.publishing import publish_forecast
from demandcast.runtime import materialize, run_concurrently, create_small_df
from demandcast.sources.inputs import read_requests
from demandcast.sources.schemas import MODEL_IDENTITY_COLUMNS
from demandcast.sources.warehouse import Warehouse


def resolve_missing_inputs(build: Build, specs: Sequence[ModelSpec]) -> SuppliedTables:
    """Return lazy loaders for missing warehouse tables, limited to the years ``specs`` need."""
    compute_lock = Lock()

    @cache
    def compute(name: str, date_span: DateSpan) -> DataFrame:
        return materialize(build.excerpt(name, date_span))

    def compute_once(name: str, date_span: DateSpan) -> DataFrame:
        with compute_lock:
            return compute(name, date_span)

    return {
        name: partial(compute_once, name, date_span)
        for name, date_span in get_required_date_spans(specs).items()
        if name in TABLES and not build.warehouse.has(name)
    }


def prepare_forecasters(
    spark: SparkSession, source: str, target: str | None, specs: Sequence[ModelSpec]
) -> list[Forecaster]:
    """Create one forecaster per spec, with a shared run context and shared input tables."""
    build = Build.at(spark, source, target, reuse_stored=True)
    supplied_tables = resolve_missing_inputs(build, specs)
    return [
        Forecaster(spec, build.warehouse, build.run, supplied_tables) for spec in specs
    ]


def prepared(
    spark: SparkSession,
    source: str,
    target: str | None,
    spec: ModelSpec = AGENCY_NEXT_DAY,
) -> Forecaster:
    """Return a forecaster for ``spec`` with all of its input tables available."""
    return prepare_forecasters(spark, source, target, [spec])[0]


def trained(
    spark: SparkSession,
    source: str,
    target: str | None,
    spec: ModelSpec = AGENCY_NEXT_DAY,
) -> Forecaster:
    """Return a ``prepared`` forecaster, training its model first if none has been saved."""
    forecaster = prepared(spark, source, target, spec)
    if not forecaster.slot.is_filled():
        forecaster.for_spec(spec).train()
    return forecaster


def training_matrix(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the training matrix from named feature groups, holding out the most recent 20%."""
    spec = catalog.AGENCY_BY_GROUPS.unscored()
    return prepared(spark, source, target, spec).training_matrix().rows


def train_forecaster(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = AGENCY_NEXT_DAY.name,
    specs: Sequence[ModelSpec] = catalog.ALL_SPECS,
) -> DataFrame:
    """Train, save and log the named model, and return its predictions on the holdout set."""
    (spec,) = select_specs(specs, name)
    saved_model = prepared(spark, source, target, spec.unscored()).train()
    if not (saved_model and saved_model.held_out_rows):
        return _create_empty_df(spark)
    scored_df = saved_model.model.predict(saved_model.held_out())
    id_cols = spec.scoring.id_fields if spec.scoring else ()
    return scored_df.select(
        *[field for field in id_cols if field in scored_df.columns],
        spec.label,
        col(PREDICTION_COLUMN).alias(f"predicted_{spec.label}"),
        lit(spec.model_id).alias("model_id"),
    )


def validate_forecaster(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = AGENCY_NEXT_DAY.name,
    specs: Sequence[ModelSpec] = catalog.ALL_SPECS,
) -> DataFrame:
    """Evaluate the named model, by default on its holdout set, and log the metrics."""
    (spec,) = select_specs(specs, name)
    metrics = trained(spark, source, target, spec.unscored()).validate()
    return _create_empty_df(spark) if metrics is None else metrics


def validate_on_supplied_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rows: InputSpec = AGENCY_NEXT_DAY.scoring.rows,
) -> DataFrame:
    """Evaluate the next-day agency model on ``rows``, which defaults to the scoring years."""
    spec = replace(AGENCY_NEXT_DAY, validation=rows)
    return validate_forecaster(spark, source, target, spec.name, [spec])


def predict_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = AGENCY_NEXT_DAY.name,
    specs: Sequence[ModelSpec] = catalog.ALL_SPECS,
    predict_min_year: int | None = None,
) -> DataFrame:
    """Run batch scoring for the named model and overwrite its predictions table.

    ``predict_min_year`` overrides the first scoring year in the model's spec.
    """
    (spec,) = select_specs(specs, name)
    factory = trained if spec.include_in_forecast else prepared
    predictions = factory(
        spark, source, target, spec.scoring_from(predict_min_year)
    ).predict()
    return _create_empty_df(spark) if predictions is None else predictions


def run_model_specs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str | None = None,
    lifecycle: str | None = "prod",
    steps: Collection[str] = STEPS,
    specs: Sequence[ModelSpec] = catalog.DAILY_RUN,
    predict_min_year: int | None = None,
) -> DataFrame:
    """Train, validate and score the models that match a name or lifecycle, under one run id."""
    sorted_steps = sort_steps(steps)
    selected_specs = [
        spec.scoring_from(predict_min_year)
        for spec in select_specs(specs, name, lifecycle)
    ]
    return run_steps(
        prepare_forecasters(spark, source, target, selected_specs),
        sorted_steps,
        _are_independent(selected_specs),
    )


def forecast_end_to_end(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild features, train, validate and score, then publish the forecast-vs-actuals view."""
    build = Build.at(spark, source, target)
    build.store(["holiday_calendar", "agency_daily_metrics", "agency_daily_features"])
    forecaster = Forecaster(AGENCY_NEXT_DAY, build.warehouse, build.run)
    forecaster.train()
    forecaster.validate()
    forecaster.predict()
    return publish_forecast(build.warehouse)


def city_next_day_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a model and forecast city-wide requests for the next day."""
    return _train_and_score(prepared(spark, source, target, catalog.CITY_NEXT_DAY))


def agency_next_week_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a model and forecast each agency's requests over the next seven days."""
    return _train_and_score(prepared(spark, source, target, catalog.AGENCY_NEXT_WEEK))


def complaint_next_day_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train one global next-day model on all complaint series and score each series."""
    return _train_and_score(prepared(spark, source, target, catalog.COMPLAINT_NEXT_DAY))


def agency_four_week_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a weekly model and forecast each agency's next four weeks for staff planning."""
    return _train_and_score(prepared(spark, source, target, catalog.AGENCY_FOUR_WEEKS))


def busy_day_classifier(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a classifier and predict whether each agency's next day will be unusually busy."""
    return _train_and_score(
        prepared(spark, source, target, catalog.AGENCY_BUSY_DAY), stamped=True
    )


def validate_classifier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = catalog.AGENCY_BUSY_DAY.name,
    specs: Sequence[ModelSpec] = catalog.ALL_SPECS,
) -> DataFrame:
    """Evaluate the named classifier on its validation set and log the classification metrics."""
    return validate_forecaster(spark, source, target, name, specs)


def coherent_forecasts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast at city, agency and complaint level, then reconcile and store the forecasts."""
    forecasters = prepare_forecasters(
        spark, source, target, list(catalog.HIERARCHY.values())
    )
    level_forecasts = run_concurrently(
        spark, [partial(_train_and_score, f) for f in forecasters]
    )
    label = AGENCY_NEXT_DAY.label
    outcome_col = AGENCY_NEXT_DAY.scoring.outcome_field
    reconciled_df = reconcile(
        *(
            df.withColumnRenamed(outcome_col, "base_prediction")
            for df in level_forecasts
        )
    )
    value_cols = ("leaves", label, "base_prediction", "reconciled_prediction")
    output_table = forecasters[0].warehouse.table("coherent_forecasts")
    output_table.replace(
        reconciled_df.select("level", *COMPLAINT_KEYS, "asof_date", *value_cols)
    )
    return output_table.read()


def custom_model_spec(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    spec: ModelSpec = catalog.AGENCY_SEASONAL,
) -> DataFrame:
    """Train, score and validate any spec, by default a seasonal time-series model per agency.

    Returns the forecasts joined to actuals, with the model's id, type and validation loss.
    """
    forecaster = prepared(spark, source, target, spec)
    forecasts = _train_and_score(forecaster)
    metrics = forecaster.validate()
    loss_col = "log_loss" if spec.classifies else "mean_squared_error"
    summary_cols = {
        "model_id": lit(spec.model_id),
        "model_type": lit(spec.model_type),
        f"validation_{loss_col}": lit(metrics and metrics.first()[loss_col]).cast(
            "double"
        ),
    }
    return forecasts.withColumns(summary_cols)


def closure_time_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a closure-time model and apply it to requests from the scoring years."""
    spec = catalog.CLOSURE_TIME
    requests = read_requests(spark, source)
    supplied_tables = {
        spec.train.table: materialize(
            closure.aggregate_training_data(requests, *TRAINING_YEARS)
        ),
        spec.scoring.rows.table: closure.scoring_rows(requests, FIRST_SCORING_YEAR),
    }
    forecaster = Forecaster(spec, Warehouse(spark, target), supplied=supplied_tables)
    forecaster.train()
    return forecaster.predict().select(
        *spec.scoring.id_fields, spec.scoring.outcome_field
    )


def _are_independent(specs: Sequence[ModelSpec]) -> bool:
    """Return True if no model can read or overwrite another model's predictions."""
    outputs = [
        spec.scoring.output_table or spec.model_id for spec in specs if spec.scoring
    ]
    reads_only_build_tables = all(
        not input_spec.sql and input_spec.table in TABLES
        for s in specs
        for input_spec in s.inputs
    )
    return reads_only_build_tables and len(outputs) == len(set(outputs))


def _train_and_score(forecaster: Forecaster, stamped: bool = False) -> DataFrame:
    """Train a model, overwrite its predictions table, and return predictions joined to labels."""
    spec = forecaster.spec
    join_keys = list(spec.checked_scoring().id_fields)
    forecaster.train()
    predictions = forecaster.predict()
    if predictions is None:
        return _create_empty_df(forecaster.warehouse.spark)
    if not stamped:
        predictions = predictions.drop(*MODEL_IDENTITY_COLUMNS, "predicted_at")
    # Use a sort-merge join: millions of predictions take a few MB on disk and would be broadcast.
    return (
        forecaster.scoring_rows()
        .select(*join_keys, spec.label)
        .join(predictions.hint("merge"), join_keys)
    )


def _create_empty_df(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, [], "model_id string")
