"""Tests for regression and classification metrics, exact ranks and the forecast comparison."""

import random
import statistics
from datetime import date

import numpy as np
import pytest

from demandcast.operators.metrics import classification_metrics, regression_metrics
from demandcast.operators.ranking import compute_value_distribution
from demandcast.plans import tables
from demandcast.runtime import create_small_df
from tests.made_up import at, deliver, make_request, write_tables

PREDICTION_SCHEMA = "model string, label long, guess double"


def compute_metrics_by_model(spark, rows):
    metrics_df = regression_metrics(
        create_small_df(spark, rows, PREDICTION_SCHEMA), ["model"], "label", "guess"
    )
    return {row.model: row for row in metrics_df.collect()}


def test_regression_metrics_match_known_values(spark):
    rows = [
        ("m", 1, 2.0),
        ("m", 2, 2.0),
        ("m", 3, 5.0),
        ("m", 6, 5.0),
        ("m", None, 1.0),
    ]
    metrics = compute_metrics_by_model(
        spark, [*rows, ("flat", 3, -1.0), ("flat", 3, 2.0), ("flat", 3, None)]
    )
    expected = (4, 3, 3.5, 1, 1.5, 0.088142, 1, 4 / 7, 9 / 14)
    assert metrics["m"][1:] == pytest.approx(expected, abs=1e-6)
    assert (metrics["flat"].r2_score, metrics["flat"].explained_variance) == (
        None,
        None,
    )


def test_median_is_exact_for_any_group_size(spark):
    rng = random.Random(1)
    sizes = (1, 2, 500, 60_000, 60_001)
    groups = {str(size): [rng.expovariate(1) for _ in range(size)] for size in sizes}
    groups["tied"] = [1.0] * 5_000 + [3.0] * 5_000
    metrics = compute_metrics_by_model(
        spark, [(key, 0, x) for key, errors in groups.items() for x in errors]
    )
    for key, errors in groups.items():
        assert metrics[key].median_absolute_error == statistics.median(errors)


def test_ranks_are_exact_when_group_spans_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [(rng.choice("aaab"), 0, float(rng.randrange(90))) for _ in range(600)]
    ranked_rows = compute_value_distribution(
        create_small_df(session, rows, PREDICTION_SCHEMA), ["model"], "guess"
    ).collect()
    assert len(ranked_rows) == len(set(rows))
    for row in ranked_rows:
        group = [prediction for model, _, prediction in rows if model == row.model]
        assert (row.rows_before, row.group_rows) == (
            sum(x < row.guess for x in group),
            len(group),
        )


def test_forecast_view_reflects_newly_stored_predictions(spark, tmp_path):
    def make_prediction(day, value, run_id):
        return (
            "PARKS",
            date(2021, 1, day),
            value,
            run_id,
            "m",
            "v1",
            "m_v1",
            "T",
            at(f"{run_id}-01-01"),
        )

    requests = [
        make_request(1, "2021-01-01"),
        make_request(2, "2021-01-01"),
        make_request(3, "2021-01-04"),
    ]
    source = write_tables(tmp_path, {"service_requests": requests})
    deliver(source, "agency_predictions", [make_prediction(1, 5.0, "2030")])
    assert tables.agency_daily_forecast(spark, source).count() == 1

    new_predictions = [
        make_prediction(day, value, "2031")
        for day, value in ((1, 1.0), (2, 0.5), (4, 2.0), (9, 9.0))
    ]
    deliver(source, "agency_predictions", new_predictions)
    columns = ("predicted_requests_today", "pct_error_today", "error_tomorrow")
    assert spark.table("agency_daily_forecast").select(*columns).collect() == [
        (None, None, 1.0),
        (1.0, None, 0.5),
        (0.5, -0.5, None),
    ]


def test_classification_metrics_match_brute_force_reference(spark):
    rng = np.random.default_rng(2)
    probabilities = rng.integers(0, 41, 500) / 40
    labels = rng.uniform(-0.3, 1.3, 500) < probabilities
    rows = [("mixed", *pair) for pair in zip(labels.tolist(), probabilities.tolist())]
    rows += [("mixed", None, 0.9), ("one class", False, 0.25)]
    scored_df = create_small_df(
        spark, rows, "model string, actual boolean, chance double"
    )
    metrics_df = classification_metrics(scored_df, ["model"], "actual", "chance")
    mixed, one_class = sorted(metrics_df.collect())

    predictions = probabilities > 0.5
    true_positives = (labels & (probabilities > 0.5)).sum()
    true_class_probs = np.maximum(
        np.where(labels, probabilities, 1 - probabilities), 1e-15
    )
    concordance = (
        1 + np.sign(probabilities[labels, None] - probabilities[~labels])
    ) / 2
    assert mixed[1:4] == (500, labels.sum(), true_positives) and sum(mixed[3:7]) == 500
    precision_recall_accuracy = [
        true_positives / predictions.sum(),
        true_positives / labels.sum(),
        (predictions == labels).mean(),
    ]
    f1_score = 2 * true_positives / (predictions.sum() + labels.sum())
    assert mixed[7:] == pytest.approx(
        [
            *precision_recall_accuracy,
            f1_score,
            -np.log(true_class_probs).mean(),
            concordance.mean(),
        ]
    )
    assert one_class[7:] == (None, None, 1, None, pytest.approx(-np.log(0.75)), None)
