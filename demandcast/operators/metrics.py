"""Evaluation metrics for models and scoring runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    try_divide,
    var_pop,
    when,
)

from demandcast.operators.ranking import (
    with_cumulative_counts,
    median,
    compute_value_distribution,
)
from demandcast.runtime import materialize

REGRESSION_METRICS = (
    "mean_absolute_error",
    "mean_squared_error",
    "mean_squared_log_error",
    "median_absolute_error",
    "r2_score",
    "explained_variance",
)
CLASSIFICATION_METRICS = (
    "precision",
    "recall",
    "accuracy",
    "f1_score",
    "log_loss",
    "roc_auc",
)
MIN_PROBABILITY = 1e-15

# These quantiles always bracket the median: each is ten times the sketch's rank error from it.
_SKETCH_ACCURACY = 10_000
_MEDIAN_BRACKET_QUANTILES = [0.499, 0.501]


def regression_metrics(
    scored: DataFrame,
    keys: Sequence[str],
    label: str,
    prediction: str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute regression metrics, label count, mean and variance, and ``extra`` aggregates by group.

    ``scored`` should contain only the required columns. Variances are population variances and
    the median is exact. R-squared and explained variance are null when all labels are equal.
    """
    actual = col(label).cast("double")
    predicted = col(prediction)
    error = actual - predicted
    residuals = (
        materialize(scored).filter(error.isNotNull()).withColumn("miss", F.abs(error))
    )
    log_error = log1p(actual) - log1p(greatest(predicted, lit(0.0)))
    mse = avg(error * error)
    # Guard against rounding: constant labels have zero variance, and error variance is at most MSE.
    label_variance = when(F.min(actual) < F.max(actual), var_pop(actual)).otherwise(0.0)
    error_variance = least(var_pop(error), mse)
    metrics = residuals.groupBy(*keys).agg(
        *extra,
        count("*").alias("row_count"),
        avg(actual).alias("label_mean"),
        label_variance.alias("label_variance"),
        avg("miss").alias("mean_absolute_error"),
        mse.alias("mean_squared_error"),
        avg(log_error * log_error).alias("mean_squared_log_error"),
        (1 - try_divide(mse, label_variance)).alias("r2_score"),
        (1 - try_divide(error_variance, label_variance)).alias("explained_variance"),
    )
    leading_columns = [
        name for name in metrics.columns if name not in REGRESSION_METRICS
    ]
    medians = _compute_median_errors(residuals, keys)
    return metrics.join(medians, list(keys)).select(
        *leading_columns, *REGRESSION_METRICS
    )


def log_loss(actual: Column, probability: Column) -> Column:
    """Return the negative log of the probability assigned to the actual class."""
    likelihood = when(actual, probability).otherwise(1 - probability)
    return -log(greatest(likelihood, lit(MIN_PROBABILITY)))


def classification_metrics(
    scored: DataFrame, keys: Sequence[str], label: str, probability: str
) -> DataFrame:
    """Compute the confusion matrix (positive above 0.5) and classification metrics by group.

    Unlabeled rows are excluded, and division by zero returns null. ROC AUC is exact: it is
    computed from the mean rank of the positive rows, using average ranks for ties.
    """
    labeled = scored.filter(col(label).isNotNull())
    positive_count = count_if(col(label).cast("boolean")).alias("true_rows")
    distribution = compute_value_distribution(
        labeled, keys, probability, [positive_count]
    )
    n_pos = col("true_rows")
    n_neg = col("rows") - col("true_rows")
    score = col(probability)
    prediction = (score > 0.5).cast("long")
    losses = n_pos * log_loss(lit(True), score) + n_neg * log_loss(lit(False), score)
    totals = distribution.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum(n_pos).alias("positive_rows"),
        F.sum(n_pos * prediction).alias("true_positives"),
        F.sum(n_neg * prediction).alias("false_positives"),
        F.sum(n_pos * (1 - prediction)).alias("false_negatives"),
        F.sum(n_neg * (1 - prediction)).alias("true_negatives"),
        F.sum(losses).alias("losses"),
        F.sum(n_pos * (col("rows_before") + col("rows") / 2)).alias("ranks"),
    )
    predicted_positives = "true_positives + false_positives"
    negatives = "row_count - positive_rows"
    return totals.selectExpr(
        "* EXCEPT (losses, ranks)",
        f"try_divide(true_positives, {predicted_positives}) AS precision",
        "try_divide(true_positives, positive_rows) AS recall",
        "(true_positives + true_negatives) / row_count AS accuracy",
        f"try_divide(2 * true_positives, positive_rows + {predicted_positives}) AS f1_score",
        "losses / row_count AS log_loss",
        f"try_divide(try_divide(ranks, positive_rows) - positive_rows / 2, {negatives}) AS roc_auc",
    )


def _compute_median_errors(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact median absolute error without shuffling all its rows to one task.

    Approximate percentiles bracket the median. Clamping values to those bounds preserves the
    median and leaves only about 1/500 of the group as distinct values to sort.
    """
    bounds = residuals.groupBy(*keys).agg(
        percentile_approx("miss", _MEDIAN_BRACKET_QUANTILES, _SKETCH_ACCURACY).alias(
            "bounds"
        )
    )
    clamped = least(greatest("miss", col("bounds")[0]), col("bounds")[1])
    histogram = (
        residuals.join(bounds, list(keys))
        .groupBy(*keys, clamped.alias("miss"))
        .agg(count("*").alias("rows"))
    )
    return (
        with_cumulative_counts(histogram, keys, "miss")
        .groupBy(*keys)
        .agg(median("miss").alias("median_absolute_error"))
    )
