"""Model explainability and experiment jobs, using the next-day agency model by default."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek, year

from demandcast.forecasting import catalog, experiments, explain
from demandcast.forecasting.catalog import (
    AGENCY_NEXT_DAY,
    FIRST_SCORING_YEAR,
    TRAINING_YEARS,
)
from demandcast.forecasting.recursive import HISTORY_YEARS, forecast_recursive
from demandcast.forecasting.regressors import PREDICTION_COLUMN
from demandcast.forecasting.specs import ModelSpec, select_specs
from demandcast.functions.dates import in_years
from demandcast.operators import ridge
from demandcast.operators.accuracy import AGENCY_DAY_KEYS, PREDICTED
from demandcast.operators.calendars import DateSpan
from demandcast.operators.daily import get_daily_measures, with_daily_measures
from demandcast.operators.rolling import get_lookback_and_lookahead
from demandcast.operators.series import AGENCY_KEYS
from demandcast.plans.demand import Demand
from demandcast.plans.models import prepare_forecasters, prepared, trained
from demandcast.runtime import materialize, run_concurrently, union_by_name
from demandcast.sources.warehouse import Warehouse

SEARCH_GRID = {"max_tree_depth": (3, 6), "learn_rate": (0.05, 0.1, 0.3)}
_SATURDAY = 7


def training_curve(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = AGENCY_NEXT_DAY.name,
    specs: Sequence[ModelSpec] = catalog.ALL_SPECS,
) -> DataFrame:
    """Return the named model's training and holdout loss after each boosting iteration."""
    (spec,) = select_specs(specs, name)
    return explain.get_loss_curve(trained(spark, source, target, spec.unscored()))


def feature_importance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = AGENCY_NEXT_DAY.name,
    specs: Sequence[ModelSpec] = catalog.ALL_SPECS,
) -> DataFrame:
    """Rank the named tree model's features by importance."""
    (spec,) = select_specs(specs, name)
    return explain.get_feature_importances(
        trained(spark, source, target, spec.unscored())
    )


def saved_model_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    names: Collection[str] | None = None,
    specs: Sequence[ModelSpec] = (*catalog.REPORT_SPECS, *catalog.ALL_SPECS),
) -> DataFrame:
    """Report loss curves and feature importances from the named tree models' saved artifacts."""
    names = dict.fromkeys(names or (spec.name for spec in catalog.REPORT_SPECS))
    selected_specs = [select_specs(specs, name)[0].unscored() for name in names]
    forecasters = prepare_forecasters(spark, source, target, selected_specs)
    run_concurrently(spark, [f.train for f in forecasters if not f.slot.is_filled()])
    return union_by_name(map(explain.model_report, forecasters))


def prediction_explanations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Decompose each forecast into a base value and contributions from six feature groups."""
    forecaster = trained(spark, source, target)
    attributions = explain.attribute_predictions(
        forecaster.slot.load(), forecaster.scoring_rows()
    )
    contribution_cols = [f"from_{group}" for group in explain.THEMES]
    return attributions.select(
        *AGENCY_DAY_KEYS,
        col(PREDICTION_COLUMN).alias(PREDICTED),
        "base_value",
        *contribution_cols,
    )


def recursive_week_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast seven days from each Saturday by recursively feeding back next-day predictions."""

    def is_forecast_origin(date_col: Column) -> Column:
        return (year(date_col) >= FIRST_SCORING_YEAR) & (
            dayofweek(date_col) == _SATURDAY
        )

    spec_with_history = AGENCY_NEXT_DAY.scoring_from(FIRST_SCORING_YEAR - HISTORY_YEARS)
    forecaster = trained(spark, source, target, spec_with_history)
    return forecast_recursive(
        forecaster.slot.load().model, forecaster.scoring_rows(), is_forecast_origin
    )


def rolling_origin_backtest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    years: int = 2,
    name: str = AGENCY_NEXT_DAY.name,
    specs: Sequence[ModelSpec] = catalog.ALL_SPECS,
) -> DataFrame:
    """Return backtest forecasts, retraining each quarter on the preceding ``years`` of data."""
    (spec,) = select_specs(specs, name)
    first_scoring_year = spec.checked_scoring().rows.first_year
    training_input = replace(
        spec.train,
        first_year=first_scoring_year and first_scoring_year - years,
        last_year=None,
    )
    forecaster = prepared(spark, source, target, replace(spec, train=training_input))
    return experiments.backtest_quarterly(forecaster, 12 * years)


def parameter_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = AGENCY_NEXT_DAY.name,
    specs: Sequence[ModelSpec] = catalog.ALL_SPECS,
) -> DataFrame:
    """Grid search tree depth and learning rate, log every candidate and save the best model."""
    (spec,) = select_specs(specs, name)
    forecaster = prepared(spark, source, target, spec.unscored())
    return experiments.search_parameters(forecaster, SEARCH_GRID)


def per_agency_linear_models(
    spark: SparkSession, source: str, target: str | None = None, penalty: float = 0.1
) -> DataFrame:
    """Fit and store a small ridge model per agency, as a challenger to the global model."""
    label = AGENCY_NEXT_DAY.label
    mean_cols = ("avg_requests_last_7day", "avg_requests_last_28day")
    input_cols = ("requests", *mean_cols, "is_holiday")
    features = {
        **{name: col(name) for name in input_cols},
        **ridge.weekday_indicators("asof_date"),
    }
    date_span = DateSpan.of_years(TRAINING_YEARS[0]).widened(
        *get_lookback_and_lookahead(get_daily_measures(mean_cols))
    )
    demand = Demand.at(spark, source).within(date_span).by_agency_with_calendar()
    daily_df = materialize(
        with_daily_measures(demand, AGENCY_KEYS, (label, *mean_cols))
        .filter(in_years("asof_date", TRAINING_YEARS[0]))
        .select(*AGENCY_DAY_KEYS, label, *input_cols)
    )
    training_df = daily_df.filter(in_years("asof_date", *TRAINING_YEARS))
    coefficients_table = Warehouse(spark, target).table("agency_linear_coefficients")
    coefficients_table.replace(
        ridge.fit_per_series(training_df, AGENCY_KEYS, label, features, penalty)
    )
    scoring_df = daily_df.filter(in_years("asof_date", FIRST_SCORING_YEAR))
    predictions = ridge.predict_per_series(
        scoring_df, coefficients_table.read(), AGENCY_KEYS, features, PREDICTED
    )
    return predictions.select(*AGENCY_DAY_KEYS, label, PREDICTED).filter(
        col(PREDICTED).isNotNull()
    )
