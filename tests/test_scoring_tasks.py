"""Tests that scoring does not load all of a model's predictions into a single task."""

from dataclasses import replace

from demandcast.forecasting.catalog import COMPLAINT_NEXT_DAY
from demandcast.forecasting.forecaster import Forecaster
from demandcast.plans import models


def test_predictions_are_joined_to_labels_without_broadcast(spark, warehouse, capsys):
    spec = replace(COMPLAINT_NEXT_DAY, parameters={"max_iterations": 1})
    daily_df = spark.range(60).selectExpr(
        "'PARKS' AS agency_code",
        "'parks-noise' AS complaint_type_normalized",
        "date_add(DATE '2020-12-01', int(id)) AS asof_date",
        f"id AS {spec.label}",
    )
    forecaster = Forecaster(spec, warehouse, supplied={spec.train.table: daily_df})
    scored_df = models._train_and_score(forecaster)
    scored_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [row[spec.label] for row in sorted(scored_df.collect())] == [
        *range(31, 59),
        None,
    ]
