"""Tests for model specs: feature selection, model selection and train/holdout splits."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from demandcast.forecasting import catalog
from demandcast.forecasting.forecaster import Forecaster, sort_steps
from demandcast.forecasting.matrix import ModelInputs, build_matrix
from demandcast.forecasting.specs import (
    ModelSpec,
    InputSpec,
    ScoringSpec,
    SpecError,
    load_specs,
    select_specs,
)
from demandcast.runtime import create_small_df

SPEC = ModelSpec("m", "requests_next_1day", InputSpec("days"), version="v2.0.1")
COLUMNS = ["asof_date", "requests", "requests_next_1day", "requests_next_7day"]


@pytest.fixture
def days(spark):
    """Return a DataFrame with two rows for each of the first ten days of 2020."""
    rows = [(date(2020, 1, 1 + n // 2), n, 1, n % 4 == 0) for n in range(20)]
    schema = "asof_date date, requests long, requests_next_1day long, marked boolean"
    return create_small_df(spark, rows, schema)


def test_model_id_and_output_table_name():
    spec = replace(SPEC, scoring=ScoringSpec(InputSpec("days"), "guess", ["asof_date"]))
    assert (spec.model_id, spec.output_table) == ("m_v2_0_1", "predictions_m_v2_0_1")
    with pytest.raises(SpecError, match="scoring needs rows, outcome_field, id_fields"):
        SPEC.checked_scoring()


def test_forward_looking_features_are_excluded_unless_allowed():
    assert SPEC.features(COLUMNS) == ["asof_date", "requests"]
    assert "requests_next_7day" in replace(SPEC, allow_forward_looking=True).features(
        COLUMNS
    )


def test_explicit_features_are_deduplicated_in_declared_order():
    columns = ["requests", "asof_date"]
    spec = replace(SPEC, feature_columns=columns, feature_groups=["request_counts"])
    assert spec.features(COLUMNS) == ["requests", "asof_date"]


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"feature_groups": ["nonsense"]}, "unknown feature group"),
        ({"feature_columns": []}, "feature list is empty"),
        ({"feature_columns": ["absent"]}, "rows lack absent"),
    ],
)
def test_invalid_feature_lists_are_rejected(changes, message):
    with pytest.raises(SpecError, match=message):
        replace(SPEC, **changes).features(COLUMNS)


def test_model_and_step_selection(warehouse):
    (trial_spec,) = select_specs(catalog.DAILY_RUN, lifecycle="dev")
    assert trial_spec.name == "agency_trial"
    assert sort_steps({"predict", "train"}) == ["train", "predict"]
    with pytest.raises(SpecError, match="no model has"):
        select_specs(catalog.ALL_SPECS, "agency_trial", "prod")
    with pytest.raises(SpecError, match="must be unique"):
        select_specs([SPEC, SPEC])
    with pytest.raises(SpecError, match="unknown steps: deploy"):
        sort_steps(["deploy"])
    with pytest.raises(SpecError, match="model_type must be"):
        Forecaster(replace(SPEC, model_type="NONSENSE"), warehouse)


def test_specs_load_from_toml_and_unknown_keys_are_rejected(tmp_path):
    tree_spec, linear_spec = load_specs(
        Path(__file__).parents[1] / "examples" / "models.toml"
    )
    assert (tree_spec.model_id, tree_spec.train.last_year) == (
        "agency_small_trees_v2_1",
        2020,
    )
    assert linear_spec.output_table == "city_week_ahead"
    (tmp_path / "typo.toml").write_text('[[models]]\nname = "m"\nlable = "y"\n')
    with pytest.raises(SpecError, match="lable"):
        load_specs(tmp_path / "typo.toml")


@pytest.mark.parametrize(
    ("parameters", "held_out"),
    [
        ({}, [16, 17, 18, 19]),
        ({"data_split_eval_fraction": 0.25}, [14, 15, 16, 17, 18, 19]),
        (
            {"data_split_method": "CUSTOM", "data_split_col": "marked"},
            [0, 4, 8, 12, 16],
        ),
        (
            {"data_split_method": "RANDOM", "data_split_eval_fraction": 1},
            list(range(20)),
        ),
        ({"data_split_method": "NO_SPLIT"}, []),
    ],
)
def test_split_methods_select_expected_holdout_rows(days, parameters, held_out):
    matrix = build_matrix(days, SPEC.tuned(parameters))
    assert sorted(row.requests for row in matrix.held_out.collect()) == held_out
    assert (matrix.fitted_rows, matrix.held_out_rows) == (
        20 - len(held_out),
        len(held_out),
    )


def test_sql_input_binds_variables_and_masks_incomplete_labels(days, warehouse):
    spec = replace(SPEC, horizon_days=7, variables={"least": 2})
    input_spec = InputSpec(
        sql="SELECT * FROM days WHERE requests >= :least", where="requests % 2 = 0"
    )
    df = (
        ModelInputs(warehouse, {"days": days})
        .read(spec, input_spec)
        .orderBy("asof_date")
    )
    assert [row.requests_next_1day for row in df.collect()] == [1, 1] + [None] * 7


@pytest.mark.parametrize(
    "wanted",
    [
        InputSpec("days", last_year=2019),
        InputSpec("days", where="year(asof_date) <= 2019"),
        InputSpec(sql="SELECT * FROM days WHERE year(asof_date) <= 2019"),
    ],
)
def test_label_masking_is_consistent_across_year_filters(wanted, days, warehouse):
    year_boundary_df = days.withColumn("asof_date", days["asof_date"] - 8)
    inputs = ModelInputs(warehouse, {"days": year_boundary_df})
    df = inputs.read(replace(SPEC, horizon_days=3), wanted).orderBy("asof_date")
    assert [row.requests_next_1day for row in df.collect()] == [1] * 14 + [None] * 2
