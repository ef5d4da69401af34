"""Tests for the additional models, the daily run, hyperparameter search and backtesting."""

import json
import random
from dataclasses import replace
from datetime import date
from functools import partial

import numpy as np
import pytest

from demandcast.forecasting import catalog, specs
from demandcast.forecasting.fact_log import TRAINING_LOG, VALIDATION_LOG
from demandcast.forecasting.forecaster import Forecaster
from demandcast.forecasting.specs import ModelSpec, InputSpec, ScoringSpec, SpecError
from demandcast.jobs import JOBS
from demandcast.operators.metrics import CLASSIFICATION_METRICS
from demandcast.runtime import run_concurrently, create_small_df
from demandcast.sources.versions import NotStoredError
from demandcast.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows

# Maps each forecast job to the reference table that defines its expected rows and labels.
LABELLED_ROWS = {
    "city_next_day_forecast": "city_next_day_labels",
    "agency_next_week_forecast": "agency_next_week_labels",
    "complaint_next_day_forecast": "complaint_next_day_labels",
    "agency_four_week_forecast": "agency_four_week_labels",
    "custom_model_spec": "agency_next_day_labels",
}
EXPERIMENT_JOBS = (
    "busy_day_classifier",
    "rolling_origin_backtest",
    "parameter_search",
    "run_model_specs",
    "closure_time_model",
)


@pytest.fixture(scope="module")
def runs(spark, larger_source):
    """Run all jobs concurrently and return their (result, warehouse) pairs by job name."""

    def run_job(name):
        warehouse = Warehouse(spark.newSession())
        return name, (
            JOBS[name](warehouse.spark, larger_source, warehouse.root),
            warehouse,
        )

    return dict(
        run_concurrently(
            spark,
            [partial(run_job, name) for name in (*EXPERIMENT_JOBS, *LABELLED_ROWS)],
        )
    )


@pytest.fixture
def sql(checker, larger_source):
    return checker(larger_source)


@pytest.fixture(scope="module")
def planted(spark):
    """Generate synthetic data for five agencies: y = 20 * agency_id + 15 * is_weekday + noise."""
    rng = random.Random(4)
    days = [date.fromordinal(737_000 + n) for n in range(300)]
    rows = [
        (
            f"agency {agency_id}",
            day,
            is_weekday,
            20 * agency_id + 15 * is_weekday + rng.gauss(0, 1),
        )
        for agency_id in range(5)
        for day in days
        for is_weekday in [day.weekday() < 5]
    ]
    schema = "agency string, asof_date date, working boolean, y double"
    return {"days": create_small_df(spark, rows, schema)}


def get_logged_model_ids(log, warehouse):
    return sorted(row.model_id for row in log.read(warehouse).collect())


@pytest.mark.parametrize("name", LABELLED_ROWS)
def test_model_scores_all_rows_and_beats_mean_baseline(name, runs, sql):
    forecasts_df, warehouse = runs[name]
    *key_columns, label = sql.table(LABELLED_ROWS[name]).column_names
    year_filter_sql = f"{LABELLED_ROWS[name]} WHERE year({key_columns[-1]})"
    assert_same_rows(
        forecasts_df.select(*key_columns, label),
        sql.query(f"SELECT * FROM {year_filter_sql} >= 2021"),
    )
    train_mean = sql.value(
        f"SELECT avg({label}) FROM {year_filter_sql} IN (2019, 2020)"
    )
    mse_ratio_expr = (
        f"avg(({label} - predicted_{label}) ** 2) / avg(({label} - {train_mean}) ** 2)"
    )
    assert sql.value(f"SELECT {mse_ratio_expr} FROM found", found=forecasts_df) < 1
    assert sql.value(
        f"SELECT count_if(isfinite(predicted_{label})) = count(*) FROM found"
    )
    assert len(get_logged_model_ids(TRAINING_LOG, warehouse)) == 1


def test_daily_run_respects_model_flags(runs):
    report_df, warehouse = runs["run_model_specs"]
    completed_steps = {
        (row.model_id, row.step) for row in report_df.where("status = 'done'").collect()
    }
    main_id = "agency_next_day_requests_v1_0"
    shallow_id = "agency_shallow_v1_0"
    training_steps = {
        (model_id, step)
        for model_id in (main_id, shallow_id)
        for step in ("train", "validate")
    }
    assert (report_df.count(), completed_steps) == (
        9,
        {*training_steps, (main_id, "predict")},
    )
    assert report_df.select("model_run_id").distinct().count() == 1
    assert (
        get_logged_model_ids(TRAINING_LOG, warehouse)
        == get_logged_model_ids(VALIDATION_LOG, warehouse)
        == [main_id, shallow_id]
    )


def test_parameter_search_logs_all_candidates_and_saves_best_model(runs, sql):
    search_df, warehouse = runs["parameter_search"]
    rows = sorted(search_df.collect())
    best_row = min(rows, key=lambda row: row.mean_squared_error)
    assert [row[1:3] for row in rows] == [
        (d, rate) for d in (3, 6) for rate in (0.05, 0.1, 0.3)
    ]
    assert [row for row in rows if row.is_best] == [best_row]
    baseline_mse = sql.value(
        "SELECT avg((requests_next_1day - (SELECT avg(requests_next_1day) FROM training_matrix "
        "WHERE NOT held_out)) ** 2) FROM training_matrix WHERE held_out"
    )
    assert (
        best_row.mean_squared_error
        < best_row.constant_error
        == pytest.approx(baseline_mse)
    )
    assert (
        len(get_logged_model_ids(TRAINING_LOG, warehouse))
        == len(get_logged_model_ids(VALIDATION_LOG, warehouse))
        == 6
    )
    best_spec = replace(catalog.AGENCY_NEXT_DAY, version=f"v1.0.{best_row.candidate}")
    forecaster = Forecaster(best_spec, warehouse)
    assert forecaster.validate().first().mean_squared_error == pytest.approx(
        best_row.mean_squared_error
    )


def test_each_backtest_fold_trains_on_preceding_two_years(runs, sql):
    backtest_df, _ = runs["rolling_origin_backtest"]
    expected = sql.table("backtest_rows").drop_columns("fitted_mean")
    assert_same_rows(backtest_df.drop("predicted_requests_next_1day"), expected)
    format_mse_query = "SELECT avg((requests_next_1day - {}) ** 2) FROM {}".format
    model_mse = sql.value(
        format_mse_query("predicted_requests_next_1day", "found"), found=backtest_df
    )
    assert model_mse < sql.value(format_mse_query("fitted_mean", "backtest_rows"))


def test_closure_time_model_beats_mean_baseline(runs, sql):
    predictions_df, _ = runs["closure_time_model"]
    expected = sql.query("FROM dated_requests WHERE year(created_on) >= 2021")
    assert_same_rows(
        predictions_df.drop("predicted_hours"),
        expected.select(predictions_df.columns[:-1]),
    )
    mean_log_hours = sql.value(
        "SELECT avg(ln(1 + valid_hours)) FROM dated_requests "
        "WHERE year(created_on) >= 2019 AND year(closed_date) <= 2020"
    )
    msle_ratio = sql.value(
        "SELECT avg((ln(1 + predicted_hours) - ln(1 + hours_to_close)) ** 2) "
        f"/ avg(({mean_log_hours} - ln(1 + hours_to_close)) ** 2) "
        "FROM found WHERE closed_date >= created_date",
        found=predictions_df,
    )
    assert msle_ratio < 0.8
    assert sql.value("SELECT count_if(predicted_hours >= 0) = count(*) FROM found")


@pytest.mark.parametrize(
    ("model_type", "parameters"),
    [
        (specs.BOOSTED_TREES, {"max_iterations": 3}),
        (specs.RANDOM_FOREST, {"num_parallel_tree": 3, "colsample_bynode": 1.0}),
        (specs.LINEAR, {"l2_reg": 0.001}),
        (specs.SEASONAL, {"series_columns": ["agency"], "yearly_harmonics": 0}),
    ],
)
def test_each_regressor_learns_synthetic_signal(
    model_type, parameters, planted, warehouse
):
    spec = ModelSpec(
        "planted", "y", InputSpec("days"), model_type=model_type, parameters=parameters
    )
    Forecaster(spec, warehouse, supplied=planted).train()
    assert Forecaster(spec, warehouse).validate().first().r2_score > 0.99


@pytest.mark.parametrize("model_type", specs.CLASSIFIERS)
def test_each_classifier_learns_synthetic_signal(model_type, planted, warehouse):
    spec = ModelSpec(
        "planted",
        "high",
        InputSpec("days"),
        model_type=model_type,
        derived_columns={"high": "y > 47"},
        feature_columns=["agency", "working"],
        parameters={"max_iterations": 5},
    )
    saved_model = Forecaster(spec, warehouse, supplied=planted).train()
    metrics = Forecaster(spec, warehouse).validate().first()
    assert metrics.roc_auc > 0.99 and metrics.accuracy > 0.9
    assert metrics.log_loss == pytest.approx(saved_model.history[-1].eval_loss)


def test_busy_day_classifier_meets_auc_threshold_and_logs_classification_metrics(
    runs, sql, larger_source
):
    scored_df, warehouse = runs["busy_day_classifier"]
    labels = sql.query("FROM agency_busy_day_labels WHERE year(asof_date) >= 2021")
    assert_same_rows(scored_df.select(labels.column_names), labels)
    metrics = JOBS["validate_classifier"](
        warehouse.spark, larger_source, warehouse.root
    ).first()
    counts_sql = "SELECT [count(busy_tomorrow), count_if(busy_tomorrow AND predicted_busy_tomorrow)]"
    assert [metrics.row_count, metrics.true_positives] == sql.value(
        f"{counts_sql} FROM s", s=scored_df
    )
    assert metrics.roc_auc >= 0.6
    (log_entry,) = VALIDATION_LOG.read(warehouse).collect()
    assert json.loads(log_entry.metrics) == {
        name: metrics[name] for name in CLASSIFICATION_METRICS
    }


@pytest.mark.parametrize(
    ("job", "spec", "features"),
    [
        ("city_next_day_forecast", catalog.CITY_NEXT_DAY, 56),
        ("agency_four_week_forecast", catalog.AGENCY_FOUR_WEEKS, 22),
        ("complaint_next_day_forecast", catalog.COMPLAINT_NEXT_DAY, 74),
    ],
)
def test_diagnostics_load_saved_model_by_name_without_refitting(
    job, spec, features, runs
):
    _, warehouse = runs[job]
    job_args = (warehouse.spark, "never read", warehouse.root)
    (log_entry,) = TRAINING_LOG.read(warehouse).collect()
    losses = [step["loss"] for step in json.loads(log_entry.training_info)]
    curve = JOBS["training_curve"](*job_args, spec.name).collect()
    ranking = JOBS["feature_importance"](*job_args, spec.name).collect()
    report = sorted(JOBS["saved_model_report"](*job_args, [spec.name]).collect())
    assert (
        [step.loss for step in curve]
        == [row.loss for row in report[:-features]]
        == losses
    )
    assert [row.feature for row in ranking] == [
        row.feature for row in report[-features:]
    ]
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_coherent_forecasts_match_weighted_least_squares_solution(spark, odd_source):
    forecasts_pdf = JOBS["coherent_forecasts"](spark, odd_source).toPandas()
    for _, day_pdf in list(forecasts_pdf.groupby("asof_date"))[::20]:
        level = day_pdf["level"].to_numpy()
        agency = day_pdf["agency_code"].to_numpy()
        is_leaf_agency = (level == "agency") & ~np.isin(
            agency, agency[level == "complaint"]
        )
        leaf_indices = np.flatnonzero((level == "complaint") | is_leaf_agency)
        summing_matrix = (
            np.eye(len(day_pdf), dtype=bool)[:, leaf_indices]
            | (level == "city")[:, None]
        )
        summing_matrix |= (level == "agency")[:, None] & (
            agency[:, None] == agency[leaf_indices]
        )
        assert (summing_matrix.sum(axis=1) == day_pdf["leaves"]).all()
        sqrt_weights = summing_matrix.sum(axis=1) ** -0.5
        leaf_forecasts, *_ = np.linalg.lstsq(
            summing_matrix * sqrt_weights[:, None],
            day_pdf["base_prediction"] * sqrt_weights,
        )
        np.testing.assert_allclose(
            day_pdf["reconciled_prediction"], summing_matrix @ leaf_forecasts, atol=1e-9
        )


def test_paused_custom_spec_returns_no_rows(spark, warehouse):
    paused_spec = replace(
        catalog.AGENCY_SEASONAL, include_in_run=False, include_in_forecast=False
    )
    assert JOBS["custom_model_spec"](
        spark, "never read", warehouse.root, paused_spec
    ).isEmpty()


def test_scoring_respects_first_year_from_spec(spark, planted, warehouse):
    warehouse.table("days").replace(planted["days"])
    scoring_spec = ScoringSpec(
        InputSpec("days", first_year=2019), "guess", ["asof_date"]
    )
    spec = ModelSpec(
        "early", "y", InputSpec("days"), model_type=specs.LINEAR, scoring=scoring_spec
    )
    scored_df = JOBS["predict_requests"](
        spark, "never read", warehouse.root, spec.name, [spec]
    )
    assert min(row.asof_date for row in scored_df.collect()) == date(2019, 1, 1)


def test_missing_model_or_training_rows_raise_clear_errors(planted, warehouse):
    spec = ModelSpec("planted", "y", InputSpec("days", first_year=2100))
    with pytest.raises(NotStoredError, match="no model has been trained"):
        Forecaster(spec, warehouse).validate()
    with pytest.raises(SpecError, match="no labelled rows to fit"):
        Forecaster(spec, warehouse, supplied=planted).train()


@pytest.mark.parametrize(
    "name", ["train_forecaster", "validate_forecaster", "predict_requests"]
)
def test_paused_model_is_skipped_and_unknown_model_raises(name, spark, warehouse):
    assert JOBS[name](spark, "never read", warehouse.root, "agency_paused").isEmpty()
    assert warehouse.table_names() == []
    with pytest.raises(SpecError, match="no model has"):
        JOBS[name](spark, "never read", warehouse.root, "nonsense")
