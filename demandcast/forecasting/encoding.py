"""Encode string, boolean, date and numeric columns as a single feature vector.

String columns are target-encoded: each category is replaced by its mean label in the training data
(Micci-Barreca, 2001). The means are joined from a lookup table, so the cardinality of agencies or
complaint types is not limited by the trees' bin count or by a single machine's memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from demandcast.functions.columns import quoted

VALUES_COLUMN = "_feature_values"
VECTOR_COLUMN = "_feature_vector"

_TO_NUMERIC_SQL = {"date": "unix_date({})", "timestamp": "unix_seconds({})"}


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted encoder holding the feature names in vector order and the path to the category means."""

    features: Sequence[str]
    categorical: Sequence[str]
    overall_mean: float
    means_path: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        weight: Column,
        means_path: str,
    ) -> FeatureEncoder:
        """Compute the category means from ``df`` and write them to ``means_path``."""
        dtypes = dict(df.dtypes)
        categorical = [name for name in features if dtypes[name] == "string"]
        weighted_sum = _exact_sum(weight * col(label).cast("double"))
        total_weight = _exact_sum(weight)
        (overall_mean,) = df.agg(weighted_sum / total_weight).first()
        if categorical:
            categories = posexplode(array(*map(quoted, categorical)))
            # Smooth with one pseudo-observation at the overall mean so that rare categories
            # do not get extreme values.
            smoothed_mean = (weighted_sum + overall_mean) / (total_weight + 1)
            means_df = (
                df.select("*", categories.alias("_feature", "_category"))
                .groupBy(
                    col("_feature").alias("feature"), col("_category").alias("category")
                )
                .agg(smoothed_mean.alias("mean_label"))
            )
            # Partition by feature so Spark picks each join strategy from that feature's lookup size.
            means_df.write.partitionBy("feature").parquet(means_path)
        return cls(list(features), categorical, overall_mean, means_path)

    def keep_means_at(self, spark: SparkSession, path: str) -> None:
        """Copy the category means to ``path`` unless they are already stored there."""
        if self.categorical and path != self.means_path:
            spark.read.parquet(self.means_path).write.partitionBy("feature").parquet(
                path
            )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature array and vector columns to a batch or streaming DataFrame.

        Unseen categories fall back to the overall mean, and null numeric values are filled with 0.
        """
        dtypes, lookup_cols = dict(df.dtypes), []
        feature_exprs = {
            name: f"coalesce(double({_TO_NUMERIC_SQL.get(dtypes[name], '{}').format(quoted(name))}), 0D)"
            for name in self.features
        }
        for index, name in enumerate(self.categorical):
            category_col = f"_category_{index}"
            mean_col = f"_mean_{index}"
            reader = df.sparkSession.read.schema("category string, mean_label double")
            means_df = reader.parquet(f"{self.means_path}/feature={index}").toDF(
                category_col, mean_col
            )
            df = df.join(
                means_df, col(quoted(name)).eqNullSafe(col(category_col)), "left"
            )
            feature_exprs[name] = f"coalesce({mean_col}, {self.overall_mean!r}D)"
            lookup_cols += [category_col, mean_col]
        assembled_df = df.selectExpr(
            "*", f"array({', '.join(feature_exprs.values())}) AS {VALUES_COLUMN}"
        )
        return assembled_df.drop(*lookup_cols).withColumn(
            VECTOR_COLUMN, array_to_vector(col(VALUES_COLUMN))
        )


def _exact_sum(column: Column) -> Column:
    """Sum as decimal(38, 12) so that, unlike a sum of doubles, row order cannot affect the result."""
    return F.sum(column.cast("decimal(38, 12)")).cast("double")
