"""Tests for the next-day agency forecaster, trained once per module from the raw request log."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    dayofmonth,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from demandcast.forecasting import recursive
from demandcast.forecasting.catalog import AGENCY_NEXT_DAY
from demandcast.forecasting.fact_log import TRAINING_LOG, VALIDATION_LOG
from demandcast.forecasting.forecaster import Forecaster
from demandcast.operators.metrics import REGRESSION_METRICS
from demandcast.plans import models, monitoring, publishing, studies
from demandcast.sources.warehouse import Warehouse
from demandcast.streaming import records
from tests.comparing import assert_same_rows
from tests.made_up import delete_last_commit

LABEL = "requests_next_1day"
GUESS = "predicted_requests_next_1day"
FORECAST_COLUMNS = ["agency_code", "asof_date", GUESS]


@pytest.fixture(scope="module")
def trained(spark, larger_source):
    """Run the pipeline end to end and return the trained forecaster and its forecast."""
    warehouse = Warehouse(spark)
    forecast_df = models.forecast_end_to_end(spark, larger_source, warehouse.root)
    return Forecaster(AGENCY_NEXT_DAY, warehouse), forecast_df


@pytest.fixture
def run(spark, larger_source, trained):
    """Return a function that runs a job against the trained forecaster's warehouse."""
    return lambda job, **options: job(
        spark, larger_source, trained[0].warehouse.root, **options
    )


@pytest.fixture
def sql(checker, larger_source):
    return checker(larger_source)


def read_saved_trees(forecaster):
    """Return the saved model's debug string lines, skipping the header with its random UID."""
    return forecaster.slot.load().model.model.toDebugString.splitlines()[1:]


def test_forecast_covers_every_day_and_beats_mean_baseline(trained, sql):
    _, forecast_df = trained
    days_query = (
        "SELECT agency_code, asof_date FROM agency_days WHERE year(asof_date) >= 2021"
    )
    assert_same_rows(
        forecast_df.select("agency_code", "asof_date"), sql.query(days_query)
    )
    train_mean = sql.value(
        f"SELECT avg({LABEL}) FROM training_matrix WHERE NOT held_out"
    )
    mse_ratio_query = f"SELECT avg(error_tomorrow ** 2) / avg((requests_tomorrow - {train_mean}) ** 2) FROM found"
    assert sql.value(mse_ratio_query, found=forecast_df) < 0.8


def test_training_log_and_predictions_share_run_id(trained):
    forecaster, forecast_df = trained
    (log_entry,) = TRAINING_LOG.read(forecaster.warehouse).collect()
    assert forecast_df.select("model_run_id").distinct().collect() == [
        (log_entry.model_run_id,)
    ]
    assert (log_entry.model_id, log_entry.lifecycle) == (
        "agency_next_day_requests_v1_0",
        "prod",
    )
    assert log_entry.iteration_count == len(json.loads(log_entry.training_info))
    assert json.loads(log_entry.label_columns) == [LABEL]
    assert json.loads(log_entry.parameters)["not_applied"] == ["l1_reg", "l2_reg"]


def test_training_is_independent_of_parallelism_and_holds_out_latest_rows(
    spark, larger_source, trained, sql, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    retrain_warehouse = Warehouse(spark.newSession())
    retrain_warehouse.spark.conf.set("spark.sql.shuffle.partitions", "2")
    retrained_df = models.train_forecaster(
        retrain_warehouse.spark, larger_source, retrain_warehouse.root
    )
    holdout_query = (
        f"SELECT agency_code, asof_date, {LABEL} FROM training_matrix WHERE held_out"
    )
    assert_same_rows(
        retrained_df.select("agency_code", "asof_date", LABEL), sql.query(holdout_query)
    )
    forecaster, _ = trained
    original_df = forecaster.score(forecaster.slot.load().held_out())
    assert_same_rows(
        retrained_df.select(FORECAST_COLUMNS), original_df.select(FORECAST_COLUMNS)
    )
    assert read_saved_trees(
        Forecaster(AGENCY_NEXT_DAY, retrain_warehouse)
    ) == read_saved_trees(forecaster)


def test_validation_metrics_match_training_curve_and_validation_log(trained, run):
    curve = sorted(run(studies.training_curve).collect())
    (metrics,) = run(models.validate_forecaster).collect()
    (log_entry,) = VALIDATION_LOG.read(trained[0].warehouse).collect()
    assert [step.iteration for step in curve] == list(range(1, len(curve) + 1))
    assert metrics.row_count == curve[-1].held_out_rows
    assert metrics.mean_squared_error == pytest.approx(curve[-1].eval_loss)
    assert 0 < metrics.r2_score <= metrics.explained_variance
    assert json.loads(log_entry.metrics) == {
        name: metrics[name] for name in REGRESSION_METRICS
    }


def test_validation_on_scoring_years_matches_forecast_errors(trained, run, sql):
    (metrics,) = run(models.validate_on_supplied_rows).collect()
    expected = sql.value(
        "SELECT [count(error_tomorrow), avg(error_tomorrow ** 2), median(abs_error_tomorrow)] "
        "FROM found",
        found=trained[1],
    )
    actual = [
        metrics.row_count,
        metrics.mean_squared_error,
        metrics.median_absolute_error,
    ]
    assert actual == pytest.approx(expected)


def test_scoring_from_later_year_overwrites_predictions_table(trained, run):
    forecaster, forecast_df = trained
    expected = (
        forecast_df.where("year(asof_date) >= 2022").select(FORECAST_COLUMNS).toArrow()
    )
    run(models.predict_requests, predict_min_year=2022)
    stored_df = forecaster.warehouse.table("ml_agency_daily_predictions").read()
    assert_same_rows(stored_df.select(FORECAST_COLUMNS), expected)


def test_monitoring_reads_predictions_and_logs_from_warehouse(run):
    for job in (monitoring.prediction_run_metrics, monitoring.model_leaderboard):
        (row,) = run(job).collect()
        assert (row.model_id, row.r2_score > 0) == (AGENCY_NEXT_DAY.model_id, True)


def test_unseen_and_null_categories_are_scored(trained):
    forecaster, _ = trained
    overrides = {"agency_code": lit("UNSEEN"), "holiday_name": lit(None).cast("string")}
    scored_df = forecaster.score(forecaster.scoring_rows().withColumns(overrides))
    assert np.isfinite(scored_df.toArrow()[GUESS].to_numpy()).all()


def test_features_exclude_labels_and_importances_sum_to_one(run):
    ranking = run(studies.feature_importance).collect()
    assert len(ranking) == 57 and not any(
        "requests_next" in row.feature for row in ranking
    )
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    sorted_rows = sorted(ranking, key=lambda row: (-row.importance, row.feature))
    assert [row.importance_rank for row in sorted_rows] == list(range(1, 58))


def test_contributions_sum_to_prediction(run):
    explanations_pdf = run(studies.prediction_explanations).toArrow().to_pandas()
    contributions_pdf = explanations_pdf.filter(regex="^(base_value|from_)")
    assert (
        len(contributions_pdf.columns) == 7
        and contributions_pdf["base_value"].nunique() == 1
    )
    np.testing.assert_allclose(
        contributions_pdf.sum(axis=1), explanations_pdf[GUESS], atol=1e-9
    )


def test_recursive_week_forecast_starts_with_next_day_forecast(trained, run, sql):
    week_df = run(studies.recursive_week_forecast)
    assert_same_rows(
        week_df.drop("predicted_requests"), sql.table("week_ahead_actuals")
    )
    max_abs_diff = sql.value(
        f"SELECT max(abs(week.predicted_requests - greatest({GUESS}, 0))) FROM week JOIN day "
        "ON week.agency_code = day.agency_code AND origin_date = asof_date AND horizon = 1",
        week=week_df,
        day=trained[1],
    )
    assert max_abs_diff < 1e-9
    mse_expr = "avg((actual_requests - predicted_requests) ** 2)"
    assert sql.value(f"SELECT {mse_expr} < var_pop(actual_requests) FROM week")


def test_recursive_features_match_features_built_from_actuals(trained):
    """Corrupt the counts after the origin to detect leakage, and use the actuals as predictions."""
    features_df = trained[0].inputs.table("agency_daily_features")
    origin = date(2021, 7, 3)
    date_col = col("asof_date")
    future_df = features_df.where(datediff(date_col, lit(origin)).between(1, 6))
    ordered_counts = sort_array(collect_list(struct(date_col, "requests")))["requests"]
    true_counts_df = future_df.groupBy("agency_code").agg(
        ordered_counts.cast("array<double>").alias("guesses")
    )
    corrupted_counts = when(date_col > origin, 999).otherwise(col("requests"))
    corrupted_df = features_df.withColumn("requests", corrupted_counts)
    paths_df = recursive.init_forecast_paths(
        corrupted_df, lambda day: day == origin, 7
    ).drop("guesses")
    actual_df = recursive.add_next_step_features(
        paths_df.join(true_counts_df, "agency_code"), 7
    ).fillna(0)
    feature_columns = AGENCY_NEXT_DAY.features(
        features_df.drop("complaint_types").columns
    )
    expected_df = future_df.where(date_col == date(2021, 7, 9)).withColumn(
        "requests", expr("double(requests)")
    )
    assert_same_rows(
        actual_df.select(feature_columns), expected_df.select(feature_columns)
    )


def test_stream_scoring_appends_predictions_exactly_once_after_restart(
    spark, trained, tmp_path
):
    forecaster, _ = trained
    warehouse = forecaster.warehouse
    output_table = AGENCY_NEXT_DAY.output_table
    scoring_df = forecaster.scoring_rows()
    input_path = tmp_path / f"{records.FEATURE_INBOX}.parquet"
    batch_col = dayofmonth("asof_date") % 3
    reader_warehouse = Warehouse(spark.newSession(), warehouse.root)
    warehouse.table(output_table).replace(
        forecaster.score(scoring_df.where(batch_col == 0))
    )
    publishing.publish_forecast(reader_warehouse)
    for batch_id in (1, 2):
        scoring_df.where(batch_col == batch_id).write.mode("append").parquet(
            str(input_path)
        )
        streamed_df = records.stream_scoring(spark, str(tmp_path), warehouse.root)
        delete_last_commit(warehouse, output_table)
    for actual_df in (
        streamed_df,
        reader_warehouse.spark.table("agency_daily_forecast"),
    ):
        assert_same_rows(
            actual_df.select(FORECAST_COLUMNS),
            forecaster.score(scoring_df).select(FORECAST_COLUMNS),
        )
