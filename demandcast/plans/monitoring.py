"""Jobs for monitoring the accuracy, inputs and logs of production models.

Predictions, series, features and logs are read from ``target``, falling back to ``source`` for
anything that is not stored there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demandcast.forecasting.catalog import (
    AGENCY_NEXT_DAY,
    FIRST_SCORING_YEAR,
    TRAINING_YEARS,
)
from demandcast.forecasting.fact_log import TRAINING_LOG, VALIDATION_LOG
from demandcast.functions.dates import in_years
from demandcast.operators import accuracy, comparison, diagnostics, model_facts
from demandcast.operators.calendars import DateSpan
from demandcast.operators.daily import get_daily_measures, with_daily_measures
from demandcast.operators.rolling import WEEKLY, get_lookback_and_lookahead
from demandcast.operators.series import AGENCY_KEYS, COMPLAINT_KEYS
from demandcast.plans.build import Build
from demandcast.runtime import RunContext
from demandcast.sources.inputs import Sources
from demandcast.sources.warehouse import Warehouse

# Maps the source tables that this library also writes to their warehouse table names.
_WAREHOUSE_TABLES = {
    "agency_predictions": AGENCY_NEXT_DAY.output_table,
    "training_facts": TRAINING_LOG.name,
    "validation_facts": VALIDATION_LOG.name,
}


def prediction_run_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute the six regression metrics for each stored scoring run against actual requests."""
    return accuracy.compute_run_metrics(
        *_load_predictions_and_actuals(_create_monitoring_build(spark, source, target))
    )


def forecast_accuracy_monthly(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute next-day forecast accuracy and bias per agency and month."""
    predictions, actuals = _load_predictions_and_actuals(
        _create_monitoring_build(spark, source, target)
    )
    return accuracy.compute_monthly_accuracy(
        comparison.compare_with_actuals(predictions, actuals)
    )


def city_forecast_weekly(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate agency forecasts to weekly city totals, with the share of demand they cover."""
    predictions, actuals = _load_predictions_and_actuals(
        _create_monitoring_build(spark, source, target)
    )
    comparison_df = comparison.compare_with_actuals(predictions, actuals)
    return accuracy.compute_weekly_city_forecast(comparison_df, actuals)


def forecast_skill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare each agency's forecasts against a baseline available at forecast time."""
    predictions, actuals = _load_predictions_and_actuals(
        _create_monitoring_build(spark, source, target)
    )
    return accuracy.compare_with_baselines(predictions, actuals)


def forecast_intervals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute 80% prediction intervals for stored forecasts from each agency's recent errors."""
    predictions, actuals = _load_predictions_and_actuals(
        _create_monitoring_build(spark, source, target)
    )
    return accuracy.compute_prediction_intervals(
        comparison.compare_with_actuals(predictions, actuals)
    )


def prediction_gaps(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find the date ranges for which an agency has no usable forecast."""
    build = _create_monitoring_build(spark, source, target)
    demand = build.agency_requests(DateSpan.of_years(FIRST_SCORING_YEAR))
    return accuracy.find_forecast_gaps(build.sources.read("agency_predictions"), demand)


def complaint_forecast_allocation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Allocate each agency's forecast to its complaint types by their recent share of requests."""
    build = _create_monitoring_build(spark, source, target)
    predictions = build.sources.read("agency_predictions")
    measures = ("requests_last_28day", "requests_next_1day")
    demand = build.complaint_requests(_get_required_span(predictions, measures))
    complaint_metrics = with_daily_measures(demand, COMPLAINT_KEYS, measures)
    return accuracy.allocate_to_complaints(predictions, complaint_metrics)


def feature_drift(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Measure feature drift per agency between the training and scoring years."""
    return diagnostics.compute_drift(
        Build.at(spark, source, target, reuse_stored=True).table(
            "agency_daily_features"
        ),
        is_training=in_years("asof_date", *TRAINING_YEARS),
        is_scoring=in_years("asof_date", FIRST_SCORING_YEAR),
    )


def feature_label_correlation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Correlate each numeric feature with next-day requests over the training years."""
    build = Build.at(spark, source, target, reuse_stored=True)
    training_df = build.excerpt(
        "agency_daily_features", DateSpan.of_years(*TRAINING_YEARS)
    )
    labelled_df = training_df.filter("has_requests_next_1day")
    return diagnostics.compute_label_correlations(labelled_df, "requests_next_1day")


def training_history_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each training run in one row, with its final loss and best iteration."""
    return model_facts.summarize_history(
        Sources(spark, source).read("training_iterations")
    )


def training_facts_iterations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Explode the training log's JSON histories into loss curves."""
    sources = _create_monitoring_build(spark, source, target).sources
    return model_facts.explode_histories(sources.read("training_facts"))


def model_leaderboard(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rank comparable models by their logged error."""
    sources = _create_monitoring_build(spark, source, target).sources
    return model_facts.build_leaderboard(
        sources.read("training_facts"), sources.read("validation_facts")
    )


def training_facts_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert completed runs into the training log by model and return the full log."""
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    facts = model_facts.training_facts(
        sources.read("training_runs"), sources.read("training_iterations")
    )
    TRAINING_LOG.adopt(warehouse, sources.read("training_facts"))
    TRAINING_LOG.record(warehouse, facts)
    return TRAINING_LOG.read(warehouse)


def validation_facts_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run: RunContext | None = None,
) -> DataFrame:
    """Upsert metrics for each model's latest predictions under ``run``; return the full log."""
    sources = _create_monitoring_build(spark, source, target).sources
    warehouse = Warehouse(spark, target)
    VALIDATION_LOG.adopt(warehouse, sources.read("validation_facts"))
    return log_validations(sources, warehouse, run or RunContext())


def log_validations(
    sources: Sources, warehouse: Warehouse, run: RunContext
) -> DataFrame:
    """Upsert a validation fact for each model with stored predictions; return the full log."""
    predictions, actuals = _load_predictions_and_actuals(
        Build(sources, warehouse, reuse_stored=True)
    )
    metrics = accuracy.compute_run_metrics(predictions, actuals)
    VALIDATION_LOG.record(
        warehouse, model_facts.validation_facts(metrics, predictions, run)
    )
    return VALIDATION_LOG.read(warehouse)


def _create_monitoring_build(
    spark: SparkSession, source: str, target: str | None
) -> Build:
    warehouse = Warehouse(spark, target)
    stored_tables = {
        name: table for name, table in _WAREHOUSE_TABLES.items() if warehouse.has(table)
    }
    overrides = {
        name: warehouse.table(table).read() for name, table in stored_tables.items()
    }
    return Build(Sources(spark, source, overrides), warehouse, reuse_stored=True)


def _load_predictions_and_actuals(build: Build) -> tuple[DataFrame, DataFrame]:
    predictions = build.sources.read("agency_predictions")
    measures = comparison.REQUIRED_MEASURES
    demand = build.agency_requests(_get_required_span(predictions, measures))
    return predictions, with_daily_measures(demand, AGENCY_KEYS, measures)


def _get_required_span(predictions: DataFrame, measures: Sequence[str]) -> DateSpan:
    """Return the span ``measures`` need for the prediction dates plus a week on either side."""
    date_span = DateSpan.of(predictions).widened(WEEKLY, WEEKLY)
    return date_span.widened(*get_lookback_and_lookahead(get_daily_measures(measures)))
