"""Tree model explainability: loss curves, feature importances and per-row attributions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pandas_udf

from demandcast.forecasting.encoding import VALUES_COLUMN, VECTOR_COLUMN
from demandcast.forecasting.forecaster import Forecaster
from demandcast.forecasting.registry import SavedModel
from demandcast.forecasting.specs import SpecError
from demandcast.runtime import create_small_df, union_by_name

THEMES = ("agency", "calendar", "counts", "metrics", "weekday", "change")


def feature_theme(feature: str) -> str:
    """Map a column of the agency feature table to its group in ``THEMES``."""
    if feature == "agency_code":
        return "agency"
    if feature in ("requests", "complaint_types"):
        return "counts"
    if feature.startswith("requests_pop_"):
        return "change"
    if feature.startswith(("avg_", "stddev_", "request_days_", "cv_")):
        return "weekday" if feature.endswith("_dow") else "metrics"
    return "calendar"


def get_loss_curve(forecaster: Forecaster) -> DataFrame:
    """Return the saved model's training and holdout loss for each iteration."""
    saved_model = forecaster.slot.load()
    rows = [
        (
            iteration,
            forecaster.spec.model_id,
            *metrics,
            saved_model.fitted_rows,
            saved_model.held_out_rows,
        )
        for iteration, *metrics in saved_model.history
    ]
    schema = (
        "iteration long, model_id string, loss double, eval_loss double, learning_rate double, "
        "fitted_rows long, held_out_rows long"
    )
    return create_small_df(forecaster.warehouse.spark, rows, schema)


def get_feature_importances(forecaster: Forecaster) -> DataFrame:
    """Rank features by their share of the variance reduction across the saved model's splits."""
    regressor = forecaster.slot.load().model
    if not hasattr(getattr(regressor, "model", None), "featureImportances"):
        raise SpecError(f"{forecaster.spec.name}: only tree models rank their features")
    importances = zip(
        regressor.encoder.features,
        regressor.model.featureImportances.toArray().tolist(),
    )
    ranked = enumerate(
        sorted(importances, key=lambda pair: (-pair[1], pair[0])), start=1
    )
    rows = [
        (name, forecaster.spec.model_id, importance, rank)
        for rank, (name, importance) in ranked
    ]
    schema = "feature string, model_id string, importance double, importance_rank long"
    return create_small_df(forecaster.warehouse.spark, rows, schema)


def model_report(forecaster: Forecaster) -> DataFrame:
    """Union a saved model's loss curve and feature importances, labeled by a ``section`` column."""
    saved_model = forecaster.slot.load()
    loss_df = get_loss_curve(forecaster).selectExpr(
        "'curve' AS section", "iteration AS position", "loss", "eval_loss"
    )
    importances_df = get_feature_importances(forecaster).selectExpr(
        "'importance' AS section",
        "importance_rank AS position",
        "feature",
        "importance",
    )
    return union_by_name([loss_df, importances_df]).select(
        lit(forecaster.spec.name).alias("model_name"),
        "*",
        lit(saved_model.fitted_rows).cast("long").alias("fitted_rows"),
        lit(saved_model.held_out_rows).cast("long").alias("held_out_rows"),
    )


class _Tree(NamedTuple):
    """A tree as node-indexed arrays. Leaves point to themselves; values are scaled by tree weight."""

    value: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray


def attribute_predictions(
    saved_model: SavedModel,
    df: DataFrame,
    groups: Sequence[str] = THEMES,
    feature_to_group: Callable[[str], str] = feature_theme,
) -> DataFrame:
    """Add a boosted model's ``prediction``, its ``base_value`` and a ``from_`` column per group.

    At each split on a row's decision path, the change in expected value is attributed to the split
    feature. The contributions and the base value sum to the prediction.
    """
    encoder = saved_model.model.encoder
    model = saved_model.model.model
    trees = _read_trees(df.sparkSession, saved_model)
    group_indices = np.array(
        [groups.index(feature_to_group(name)) for name in encoder.features]
    )
    num_groups = len(groups)

    @pandas_udf("array<double>")
    def compute_contributions(values: pd.Series) -> pd.Series:
        features = np.stack(values.to_list())
        contributions = np.zeros((len(features), num_groups))
        row_indices = np.arange(len(features))
        for tree in trees:
            node = np.zeros(len(features), dtype=int)
            while (tree.left[node] != node).any():
                feature = tree.feature[node]
                goes_left = features[row_indices, feature] <= tree.threshold[node]
                child = np.where(goes_left, tree.left[node], tree.right[node])
                contributions[row_indices, group_indices[feature]] += (
                    tree.value[child] - tree.value[node]
                )
                node = child
        return pd.Series(list(contributions))

    attribution_cols = {
        "base_value": lit(float(sum(tree.value[0] for tree in trees))),
        **{
            f"from_{group}": col("_credits")[index]
            for index, group in enumerate(groups)
        },
    }
    scored_df = model.transform(encoder.transform(df)).withColumn(
        "_credits", compute_contributions(VALUES_COLUMN)
    )
    return scored_df.withColumns(attribution_cols).drop(
        VALUES_COLUMN, VECTOR_COLUMN, "_credits"
    )


def _read_trees(spark: SparkSession, saved_model: SavedModel) -> list[_Tree]:
    """Collect the saved trees to the driver. Their size is bounded by the tree count and depth."""
    nodes_pdf = (
        spark.read.parquet(f"{saved_model.folder}/regressor/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID AS tree",
            "id",
            "prediction AS value",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "if(leftChild < 0, id, leftChild) AS left",
            "if(rightChild < 0, id, rightChild) AS right",
        )
        .toPandas()
        .sort_values(["tree", "id"])
    )
    nodes_pdf["value"] *= np.array(saved_model.model.model.treeWeights)[
        nodes_pdf["tree"]
    ]
    return [
        _Tree(*(tree_pdf[name].to_numpy() for name in _Tree._fields))
        for _, tree_pdf in nodes_pdf.groupby("tree")
    ]
