"""Distributed training of boosted trees, random forests and linear models with MLlib.

All models predict the label's expected value; for classifiers, the positive class probability.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import PredictionModel, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from demandcast.forecasting import specs
from demandcast.forecasting.encoding import VALUES_COLUMN, VECTOR_COLUMN, FeatureEncoder
from demandcast.forecasting.matrix import HELD_OUT_COLUMN, TrainingMatrix
from demandcast.forecasting.specs import ModelSpec, SpecError
from demandcast.operators.metrics import log_loss, regression_metrics
from demandcast.runtime import materialize, run_concurrently, union_by_name

PREDICTION_COLUMN = "prediction"

_LABEL, _WEIGHT = "_label", "_weight"
# Every level of every tree is a Spark job, so small inputs are kept in few partitions.
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 500_000
_MOST_SMALL_TASKS = 8
# A boosting iteration reads a task's rows about twice, so wide vectors need more tasks.
_MAX_VECTOR_BYTES_PER_TASK = 128 << 20
_COLUMN_SAMPLING = ("colsample_bytree", "colsample_bylevel", "colsample_bynode")


class IterationLoss(NamedTuple):
    """Training and holdout loss (mean squared error or log loss) after one iteration."""

    iteration: int
    loss: float
    eval_loss: float | None
    learning_rate: float | None


class _ModelFamily(NamedTuple):
    """MLlib estimator and model classes, spec-to-MLlib parameter mapping, and fixed settings."""

    estimator: type
    model: type
    names: Mapping[str, str]
    fixed: Mapping[str, object]


_TREE_PARAM_NAMES = {
    "max_tree_depth": "maxDepth",
    "min_tree_child_weight": "minInstancesPerNode",
    "min_split_loss": "minInfoGain",
    "subsample": "subsamplingRate",
    "max_bins": "maxBins",
    "seed": "seed",
    **dict.fromkeys(_COLUMN_SAMPLING, "featureSubsetStrategy"),
}
_BOOSTING = _ModelFamily(
    regression.GBTRegressor,
    regression.GBTRegressionModel,
    {
        **_TREE_PARAM_NAMES,
        "max_iterations": "maxIter",
        "learn_rate": "stepSize",
        "min_rel_progress": "validationTol",
        "early_stop": "validationIndicatorCol",
    },
    {"booster_type": "GBTREE", "num_parallel_tree": 1},
)
_FOREST = _ModelFamily(
    regression.RandomForestRegressor,
    regression.RandomForestRegressionModel,
    {**_TREE_PARAM_NAMES, "num_parallel_tree": "numTrees"},
    {},
)
_LINEAR = _ModelFamily(
    regression.LinearRegression,
    regression.LinearRegressionModel,
    {
        "max_iterations": "maxIter",
        "fit_intercept": "fitIntercept",
        "l1_reg": "regParam",
        "l2_reg": "regParam",
    },
    {},
)
MODEL_FAMILIES = {
    specs.BOOSTED_TREES: _BOOSTING,
    specs.RANDOM_FOREST: _FOREST,
    specs.LINEAR: _LINEAR,
    specs.BOOSTED_CLASSIFIER: _BOOSTING._replace(
        estimator=classification.GBTClassifier,
        model=classification.GBTClassificationModel,
    ),
    specs.FOREST_CLASSIFIER: _FOREST._replace(
        estimator=classification.RandomForestClassifier,
        model=classification.RandomForestClassificationModel,
    ),
    specs.LOGISTIC: _LINEAR._replace(
        estimator=classification.LogisticRegression,
        model=classification.LogisticRegressionModel,
    ),
}
_BOOSTED_MODEL_CLASSES = (
    regression.GBTRegressionModel,
    classification.GBTClassificationModel,
)


@dataclass(frozen=True)
class EncodedMatrix:
    """A training matrix materialized as feature vectors for reuse across fits."""

    encoder: FeatureEncoder
    rows: DataFrame
    has_held_out: bool

    @classmethod
    def of(cls, matrix: TrainingMatrix, spec: ModelSpec, folder: str) -> EncodedMatrix:
        """Encode ``matrix``, storing the encoder's category means in ``folder``."""
        weight = (
            col(spec.weight_column).cast("double") if spec.weight_column else lit(1.0)
        )
        encoder = FeatureEncoder.fit(
            matrix.fitted,
            matrix.features,
            spec.label,
            weight,
            f"{folder}/category_means",
        )
        # MLlib sampling depends on partitioning and row order. Derive both from a content hash so
        # that the same data produces the same model on any number of cores.
        vectors_df = (
            encoder.transform(matrix.rows)
            .select(
                xxhash64(VALUES_COLUMN, spec.label).alias("content"),
                VECTOR_COLUMN,
                col(spec.label).cast("double").alias(_LABEL),
                weight.alias(_WEIGHT),
                HELD_OUT_COLUMN,
            )
            .repartition(_estimate_num_partitions(matrix), "content")
            .sortWithinPartitions("content")
        )
        return cls(encoder, materialize(vectors_df), matrix.held_out_rows > 0)

    @property
    def fitted(self) -> DataFrame:
        """The encoded training set."""
        return self.rows.filter(~col(HELD_OUT_COLUMN))

    @property
    def held_out(self) -> DataFrame:
        """The encoded holdout set used for evaluation."""
        return self.rows.filter(col(HELD_OUT_COLUMN))

    def held_out_metrics(self, regressors: Sequence[Regressor]) -> list[Row]:
        """Compute holdout regression metrics for models fitted on this matrix, in one job."""
        scored_dfs = [
            _add_predictions(regressor.model, self.held_out).select(
                lit(index).alias("number"), _LABEL, PREDICTION_COLUMN
            )
            for index, regressor in enumerate(regressors)
        ]
        return sorted(
            regression_metrics(
                union_by_name(scored_dfs), ["number"], _LABEL, PREDICTION_COLUMN
            ).collect()
        )


@dataclass(frozen=True)
class Regressor:
    """A global model shared by all series, combining a feature encoder and an MLlib model."""

    encoder: FeatureEncoder
    model: PredictionModel

    @staticmethod
    def known_settings(spec: ModelSpec) -> set[str]:
        """Return the parameter names supported by the spec's model type."""
        family = MODEL_FAMILIES[spec.model_type]
        return {*family.names, *family.fixed}

    @classmethod
    def fit(
        cls, matrix: TrainingMatrix, spec: ModelSpec, folder: str
    ) -> tuple[Regressor, list[IterationLoss]]:
        """Fit the model defined by ``spec`` and return it with its loss history."""
        return cls.fit_encoded(EncodedMatrix.of(matrix, spec, folder), spec)

    @classmethod
    def fit_encoded(
        cls, matrix: EncodedMatrix, spec: ModelSpec
    ) -> tuple[Regressor, list[IterationLoss]]:
        """Fit the model on an already encoded matrix and return it with its loss history."""
        mllib_params = _to_mllib_params(spec, matrix.has_held_out)
        estimator = MODEL_FAMILIES[spec.model_type].estimator(**mllib_params)
        model = estimator.fit(
            matrix.rows if "validationIndicatorCol" in mllib_params else matrix.fitted
        )
        if matrix.has_held_out:
            loss_tasks = [
                partial(_compute_losses, model, df)
                for df in (matrix.fitted, matrix.held_out)
            ]
            train_losses, eval_losses = run_concurrently(
                matrix.rows.sparkSession, loss_tasks
            )
        else:
            train_losses = _compute_losses(model, matrix.fitted)
            eval_losses = [None] * len(train_losses)
        learning_rates = (
            model.treeWeights if isinstance(model, _BOOSTED_MODEL_CLASSES) else [None]
        )
        iterations = enumerate(
            zip(train_losses, eval_losses, learning_rates, strict=True), start=1
        )
        return cls(matrix.encoder, model), [
            IterationLoss(iteration, *stats) for iteration, stats in iterations
        ]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""
        encoded_df = self.encoder.transform(rows)
        if isinstance(self.model, regression.LinearRegressionModel):
            # Column arithmetic is several times faster than building a vector per row.
            weights = enumerate(self.model.coefficients.toArray().tolist())
            terms = [col(VALUES_COLUMN)[index] * weight for index, weight in weights]
            scored_df = encoded_df.withColumn(
                PREDICTION_COLUMN, sum(terms, lit(self.model.intercept))
            )
        else:
            scored_df = _add_predictions(self.model, encoded_df)
        return scored_df.drop(VALUES_COLUMN, VECTOR_COLUMN)

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write the model to ``folder`` and return the encoder metadata required by ``load``."""
        self.model.write().session(spark).save(f"{folder}/regressor")
        self.encoder.keep_means_at(spark, f"{folder}/category_means")
        return asdict(self.encoder)

    @classmethod
    def load(
        cls, spark: SparkSession, model_type: str, folder: str, details: dict
    ) -> Regressor:
        """Load a model written by ``save``."""
        model = (
            MODEL_FAMILIES[model_type]
            .model.read()
            .session(spark)
            .load(f"{folder}/regressor")
        )
        encoder = FeatureEncoder(
            **{**details, "means_path": f"{folder}/category_means"}
        )
        return cls(encoder, model)


def _estimate_num_partitions(matrix: TrainingMatrix) -> int:
    """Return a partition count that bounds rows and bytes per partition, including holdout bytes."""
    train_count = matrix.fitted_rows
    min_partitions = min(1 + train_count // _FEWEST_ROWS_PER_TASK, _MOST_SMALL_TASKS)
    vector_bytes = 8 * len(matrix.features) * (train_count + matrix.held_out_rows)
    partitions_by_size = math.ceil(vector_bytes / _MAX_VECTOR_BYTES_PER_TASK)
    return max(min_partitions, train_count // _MOST_ROWS_PER_TASK, partitions_by_size)


def _to_mllib_params(spec: ModelSpec, has_held_out: bool) -> dict[str, object]:
    """Convert the spec's parameters to MLlib estimator parameters."""
    family = MODEL_FAMILIES[spec.model_type]
    spec_params = spec.parameters
    for name, required_value in family.fixed.items():
        if spec_params.get(name, required_value) != required_value:
            raise SpecError(
                f"{spec.name}: {name} must be {required_value!r} for {spec.model_type}"
            )
    mllib_params = {
        family.names[name]: spec_params[name]
        for name in family.names
        if name in spec_params
    }
    mllib_params.update(featuresCol=VECTOR_COLUMN, labelCol=_LABEL, weightCol=_WEIGHT)
    if "seed" in family.names:
        mllib_params.setdefault("seed", 0)
    if "featureSubsetStrategy" in mllib_params:
        # MLlib only samples columns per node, so multiply the three rates into a single fraction.
        feature_fraction = math.prod(
            spec_params.get(name, 1.0) for name in _COLUMN_SAMPLING
        )
        mllib_params["featureSubsetStrategy"] = f"{feature_fraction:.6f}"
    if mllib_params.pop("validationIndicatorCol", False) and has_held_out:
        mllib_params["validationIndicatorCol"] = HELD_OUT_COLUMN
    if "regParam" in mllib_params:
        l1 = spec_params.get("l1_reg", 0.0)
        l2 = spec_params.get("l2_reg", 0.0)
        mllib_params.update(
            regParam=l1 + l2, elasticNetParam=l1 / (l1 + l2) if l1 else 0.0
        )
    return mllib_params


def _add_predictions(model: PredictionModel, vectors_df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column, using the positive class probability for classifiers."""
    if not isinstance(model, classification.ClassificationModel):
        return model.transform(vectors_df)
    param_map = {
        model.probabilityCol: PREDICTION_COLUMN,
        model.predictionCol: "",
        model.rawPredictionCol: "",
    }
    return model.transform(vectors_df, param_map).withColumn(
        PREDICTION_COLUMN, vector_to_array(PREDICTION_COLUMN)[1]
    )


def _compute_losses(model: PredictionModel, rows: DataFrame) -> list[float]:
    """Return the mean loss per boosting iteration, or a single loss for other models."""
    if isinstance(model, regression.GBTRegressionModel):
        return list(model.evaluateEachIteration(rows, "squared"))
    if isinstance(model, classification.GBTClassificationModel):
        # MLlib returns the deviance, which is twice the log loss.
        return [deviance / 2 for deviance in model.evaluateEachIteration(rows)]
    label = col(_LABEL)
    prediction = col(PREDICTION_COLUMN)
    is_classifier = isinstance(model, classification.ClassificationModel)
    loss = (
        log_loss(label == 1, prediction) if is_classifier else (label - prediction) ** 2
    )
    return list(
        _add_predictions(model, rows)
        .agg(F.sum(col(_WEIGHT) * loss) / F.sum(_WEIGHT))
        .first()
    )
