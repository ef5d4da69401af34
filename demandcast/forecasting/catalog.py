"""Built-in model specs."""

from __future__ import annotations

from dataclasses import replace

from demandcast.forecasting.specs import (
    BOOSTED_CLASSIFIER,
    LINEAR,
    SEASONAL,
    ModelSpec,
    InputSpec,
    ScoringSpec,
)

TRAINING_YEARS = (2019, 2020)
FIRST_SCORING_YEAR = 2021

# Production hyperparameters for the boosted-tree forecasters.
BOOSTING_PARAMS = {
    "booster_type": "GBTREE",
    "num_parallel_tree": 1,
    "max_iterations": 50,
    "learn_rate": 0.1,
    "max_tree_depth": 6,
    "min_tree_child_weight": 1,
    "min_split_loss": 0.0,
    "subsample": 0.8,
    "colsample_bytree": 0.8,
    "colsample_bylevel": 0.8,
    "colsample_bynode": 0.8,
    "l1_reg": 0.1,
    "l2_reg": 0.1,
    "early_stop": True,
    "min_rel_progress": 0.001,
    "data_split_method": "SEQ",
    "data_split_eval_fraction": 0.2,
}


def _build_boosted_spec(
    name: str,
    table: str,
    label: str,
    horizon_days: int,
    ids: tuple[str, ...],
    where: str | None = None,
    output_table: str | None = None,
) -> ModelSpec:
    """Build a boosted-tree spec that trains and scores on one table. ``ids[-1]`` is the time column."""
    scoring_input = InputSpec(table, FIRST_SCORING_YEAR, where=where)
    return ModelSpec(
        name=name,
        label=label,
        train=InputSpec(table, *TRAINING_YEARS, where=where),
        time_column=ids[-1],
        horizon_days=horizon_days,
        parameters=BOOSTING_PARAMS,
        scoring=ScoringSpec(scoring_input, f"predicted_{label}", ids, output_table),
    )


_AGENCY_DAY_KEYS = ("agency_code", "asof_date")

AGENCY_NEXT_DAY = _build_boosted_spec(
    "agency_next_day_requests",
    "agency_daily_features",
    "requests_next_1day",
    horizon_days=1,
    ids=_AGENCY_DAY_KEYS,
    output_table="ml_agency_daily_predictions",
)
AGENCY_NEXT_WEEK = _build_boosted_spec(
    "agency_next_week_requests",
    "agency_daily_features",
    "requests_next_7day",
    7,
    _AGENCY_DAY_KEYS,
)
CITY_NEXT_DAY = _build_boosted_spec(
    "city_next_day_requests",
    "city_daily_features",
    "requests_next_1day",
    1,
    ("asof_date",),
)
COMPLAINT_NEXT_DAY = _build_boosted_spec(
    "complaint_next_day_requests",
    "complaint_daily_metrics",
    "requests_next_1day",
    horizon_days=1,
    ids=("agency_code", "complaint_type_normalized", "asof_date"),
    where="complaint_type_normalized IS NOT NULL",
)
AGENCY_FOUR_WEEKS = replace(
    _build_boosted_spec(
        "agency_four_week_requests",
        "agency_weekly_metrics",
        "requests_next_4week",
        horizon_days=28,
        ids=("agency_code", "asof_week"),
        where="request_days = 7",
    ),
    interval="week",
    whole_periods="request_days = 7",
)


def _build_variant_spec(name: str, **overrides: object) -> ModelSpec:
    """Build a variant of the next-day agency spec with its own name and predictions table."""
    scoring = replace(AGENCY_NEXT_DAY.scoring, output_table=None)
    return replace(AGENCY_NEXT_DAY, name=name, scoring=scoring, **overrides)


# The next-day agency model, restricted to selected feature groups.
AGENCY_BY_GROUPS = _build_variant_spec(
    "agency_by_feature_groups",
    lifecycle="dev",
    feature_columns=_AGENCY_DAY_KEYS,
    feature_groups=(
        "datetime",
        "request_counts",
        "request_metrics",
        "requests_period_over_period",
    ),
)

# Model specs for the daily run.
DAILY_RUN = (
    AGENCY_NEXT_DAY,
    _build_variant_spec("agency_shallow", include_in_forecast=False).tuned(
        {"max_tree_depth": 3}
    ),
    _build_variant_spec(
        "agency_paused", include_in_run=False, include_in_forecast=False
    ),
    _build_variant_spec("agency_trial", lifecycle="dev"),
)

# Predicts the probability that next-day requests exceed 1.5x the agency's 28-day daily mean.
AGENCY_BUSY_DAY = replace(
    AGENCY_NEXT_DAY,
    name="agency_busy_day",
    model_type=BOOSTED_CLASSIFIER,
    label="busy_tomorrow",
    derived_columns={
        # Each side is a ratio of integers rounded once, so equal ratios compare equal as floats.
        "busy_tomorrow": "2 * requests_next_1day / 3 > avg_requests_last_28day",
        "asof_dayofweek": "dayofweek(asof_date)",
    },
    validation=AGENCY_NEXT_DAY.scoring.rows,
    scoring=ScoringSpec(
        AGENCY_NEXT_DAY.scoring.rows,
        "busy_probability",
        _AGENCY_DAY_KEYS,
        more_fields={"predicted_busy_tomorrow": "prediction > 0.5"},
    ),
)

# Models used in hierarchical forecast reconciliation, keyed by level.
HIERARCHY = {
    "city": CITY_NEXT_DAY,
    "agency": AGENCY_NEXT_DAY,
    "complaint": COMPLAINT_NEXT_DAY,
}

# Default specs for the model report.
REPORT_SPECS = (
    replace(CITY_NEXT_DAY, name="city"),
    replace(AGENCY_FOUR_WEEKS, name="weekly"),
    replace(COMPLAINT_NEXT_DAY, name="complaint"),
    _build_variant_spec(
        "weekday",
        feature_columns=("agency_code",),
        feature_groups=("requests_dayofweek",),
    ),
)

# Per-agency time-series model with a longer training history and a separate validation year.
AGENCY_SEASONAL = ModelSpec(
    name="agency_seasonal_requests",
    label="requests_next_1day",
    model_type=SEASONAL,
    lifecycle="experiment",
    horizon_days=1,
    train=InputSpec("agency_daily_metrics", 2017, 2020),
    validation=InputSpec("agency_daily_metrics", 2021, 2021),
    feature_columns=(
        *_AGENCY_DAY_KEYS,
        "requests",
        "avg_requests_last_7day",
        "avg_requests_last_28day",
        "avg_requests_last_90day",
        "is_holiday",
    ),
    parameters={
        "series_columns": ["agency_code"],
        "weekly_seasonality": True,
        "yearly_harmonics": 2,
        "l2_reg": 1.0,
        "data_split_method": "NO_SPLIT",
    },
    scoring=ScoringSpec(
        InputSpec("agency_daily_metrics", FIRST_SCORING_YEAR),
        "predicted_requests_next_1day",
        _AGENCY_DAY_KEYS,
    ),
)

# Predicts hours to close. Trained on a log scale, on requests aggregated by feature values.
CLOSURE_TIME = ModelSpec(
    name="request_closure_hours",
    label="log_hours",
    model_type=LINEAR,
    weight_column="requests",
    train=InputSpec("closure_training_cells"),
    feature_columns=(
        "agency_code",
        "complaint_type_normalized",
        "borough",
        "channel",
        "weekday",
    ),
    parameters={"l2_reg": 1e-4, "data_split_method": "NO_SPLIT"},
    scoring=ScoringSpec(
        InputSpec("closure_scoring_rows"),
        "predicted_hours",
        (
            "unique_key",
            "created_date",
            "closed_date",
            "agency_code",
            "complaint_type_normalized",
            "borough",
            "channel",
            "hours_to_close",
        ),
        outcome_sql="expm1(greatest(prediction, 0))",
    ),
)

# All specs that can be run by name against the warehouse tables.
ALL_SPECS = (
    *DAILY_RUN,
    AGENCY_BY_GROUPS,
    AGENCY_NEXT_WEEK,
    AGENCY_FOUR_WEEKS,
    AGENCY_BUSY_DAY,
    AGENCY_SEASONAL,
    CITY_NEXT_DAY,
    COMPLAINT_NEXT_DAY,
)
