"""Build and report on the model training and validation fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    element_at,
    explode,
    lit,
    sort_array,
    struct,
    to_json,
    translate,
    when,
)

from demandcast.functions.json_text import (
    parse_object,
    parse_objects,
    to_json_with_nulls,
)
from demandcast.operators.metrics import REGRESSION_METRICS
from demandcast.operators.ranking import first_per_group, compute_value_distribution
from demandcast.runtime import RunContext, materialize, ensure_parallelism
from demandcast.sources.schemas import (
    TRAINING_FACTS,
    TRAINING_ITERATIONS,
    VALIDATION_FACTS,
)

TRAINING_KEYS = ["model_run_id", "model_id"]
_ITERATION_FIELDS = [
    field for field in TRAINING_ITERATIONS if field.name not in TRAINING_KEYS
]


def summarize_history(iterations: DataFrame) -> DataFrame:
    """Summarize each training run with its final and best losses, duration and JSON history."""
    step = struct(*[field.name for field in _ITERATION_FIELDS])
    loss_sort_key = when(col("eval_loss").isNotNull(), struct("eval_loss", "iteration"))
    run_summaries = iterations.groupBy(*TRAINING_KEYS).agg(
        count("*").alias("iteration_count"),
        sort_array(collect_list(step)).alias("steps"),
        F.min(loss_sort_key).alias("best"),
        F.sum("duration_ms").alias("duration_ms"),
    )
    final_step = element_at("steps", -1)
    return run_summaries.select(
        *TRAINING_KEYS,
        "iteration_count",
        final_step["loss"].alias("final_loss"),
        final_step["eval_loss"].alias("final_eval_loss"),
        col("best.eval_loss").alias("best_eval_loss"),
        col("best.iteration").alias("best_iteration"),
        "duration_ms",
        to_json_with_nulls(col("steps")).alias("training_info"),
    )


def training_facts(runs: DataFrame, iterations: DataFrame) -> DataFrame:
    """Build one training fact per model from its latest completed training run."""
    model_id = concat_ws("_", "model_name", translate("model_version", ".", "_"))
    latest_first = [desc("trained_at"), desc("model_run_id"), desc("model_name")]
    latest_runs = first_per_group(
        runs.withColumn("model_id", model_id), ["model_id"], latest_first
    )
    json_columns = {
        "label_columns": to_json("label_columns"),
        "parameters": to_json("parameters", {"ignoreNullFields": "true"}),
    }
    defaults = {
        "lifecycle": "",
        "model_interval": "day",
        "label_columns": "[]",
        "parameters": "{}",
        "iteration_count": 0,
    }
    return (
        latest_runs.withColumns(json_columns)
        .join(summarize_history(iterations), TRAINING_KEYS, "left")
        .fillna(defaults)
        .select(*TRAINING_FACTS.names)
    )


def validation_facts(
    run_metrics: DataFrame, predictions: DataFrame, run: RunContext
) -> DataFrame:
    """Build one validation fact per model from the metrics of its latest scoring run."""
    latest_first = [desc("predicted_at"), desc("model_run_id")]
    model_metadata = predictions.groupBy("model_id").agg(
        *[
            F.max(name).alias(name)
            for name in ("model_name", "model_version", "model_type")
        ]
    )
    fact_columns = {
        "model_run_id": lit(run.id),
        "metrics": to_json_with_nulls(struct(*REGRESSION_METRICS)),
        "evaluated_at": lit(run.time),
    }
    return (
        first_per_group(run_metrics, ["model_id"], latest_first)
        .join(model_metadata, "model_id")
        .withColumns(fact_columns)
        .select(*VALIDATION_FACTS.names)
    )


def explode_histories(facts: DataFrame) -> DataFrame:
    """Explode each JSON training history into one row per object. Unparseable values are null."""
    step_schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in _ITERATION_FIELDS
    )
    parameters = parse_object(col("parameters"), "max_iterations bigint")
    steps = parse_objects(col("training_info"), step_schema)
    fact_columns = [*TRAINING_KEYS, "trained_at", "max_iterations"]
    return (
        ensure_parallelism(facts)
        .withColumn("max_iterations", parameters["max_iterations"])
        .select(*fact_columns, explode(steps).alias("step"))
        .select(*fact_columns, *[f"step.{field.name}" for field in _ITERATION_FIELDS])
    )


def build_leaderboard(
    training_facts: DataFrame, validation_facts: DataFrame
) -> DataFrame:
    """Rank models with the same labels by mean absolute error, using each model's latest facts."""
    latest_training = first_per_group(
        training_facts.select("model_id", "lifecycle", "label_columns", "trained_at"),
        ["model_id"],
        [desc("trained_at"), desc("lifecycle"), desc("label_columns")],
    )
    metrics = parse_object(
        col("metrics"), "mean_absolute_error double, r2_score double"
    )
    latest_validation = (
        first_per_group(
            validation_facts,
            ["model_id"],
            [desc("evaluated_at"), desc_nulls_last("metrics")],
        )
        .withColumn("metrics", metrics)
        .select(
            "model_id",
            "evaluated_at",
            "metrics.mean_absolute_error",
            "metrics.r2_score",
        )
    )
    models = materialize(latest_training.join(latest_validation, "model_id", "left"))
    # Most models share a few labels, so a window partitioned by label would bottleneck on one task.
    join_keys = ["label_columns", "mean_absolute_error"]
    ranks = compute_value_distribution(
        models, ["label_columns"], "mean_absolute_error"
    ).select(*join_keys, (col("rows_before") + 1).alias("error_rank"))
    return models.join(ranks, join_keys, "left").select(*models.columns, "error_rank")
