"""Clustering of complaint series by their weekday and seasonal demand profiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    dayofweek,
    element_at,
    expr,
    lit,
    month,
    sqrt,
    transform,
    zip_with,
)

from demandcast.functions.columns import not_null
from demandcast.functions.dates import utc_date
from demandcast.operators.series import COMPLAINT_KEYS
from demandcast.operators.staging import with_complaint_slug
from demandcast.runtime import materialize

Points = Sequence[Sequence[float]]

# Once every centroid is within this distance of its cluster mean, no profile can be closer to
# another cluster's mean than to its own by more than twice the tolerance.
_CONVERGENCE_TOLERANCE = 4e-4
_NUM_INITIALIZATIONS = 20


def build_demand_profiles(requests: DataFrame, min_requests: int = 28) -> DataFrame:
    """Build a profile per complaint series: request shares by weekday (7), then by month (12)."""
    request_date = utc_date("created_date")
    date_parts = [
        dayofweek(request_date).alias("weekday"),
        month(request_date).alias("month"),
    ]
    counts_df = (
        requests.filter(not_null("created_date", "agency", "complaint_type"))
        .groupBy("agency", "complaint_type", *date_parts)
        .agg(F.count("*").alias("rows"))
    )
    shares = [
        expr(f"sum(if({part} = {value}, rows, 0)) / sum(rows)")
        for part, count in (("weekday", 7), ("month", 12))
        for value in range(1, count + 1)
    ]
    return (
        with_complaint_slug(counts_df)
        .groupBy(*COMPLAINT_KEYS)
        .agg(F.sum("rows").alias("requests"), array(*shares).alias("profile"))
        .filter(col("requests") >= min_requests)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each ``profile``'s 1-based k-means ``cluster`` and ``distance`` to the cluster mean."""
    profiles = materialize(profiles)
    centroids, means = _fit_kmeans(profiles, num_clusters)
    return profiles.withColumn("cluster", _nearest_centroid(centroids)).withColumn(
        "distance", element_at(_distances(means), col("cluster").cast("int"))
    )


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> tuple[Points, Points]:
    """Fit k-means and return the centroids and means of converged, non-empty clusters."""
    sample_rows = profiles.select("profile").distinct().take(num_clusters + 1)
    distinct_profiles = sorted(row.profile for row in sample_rows)
    if len(distinct_profiles) <= num_clusters:
        return distinct_profiles, distinct_profiles
    features_df = profiles.select(array_to_vector("profile").alias("features"))
    mean_profile = array(
        *[expr(f"avg(profile[{i}])") for i in range(len(distinct_profiles[0]))]
    )
    for seed in range(_NUM_INITIALIZATIONS):
        model = KMeans(
            k=num_clusters, seed=seed, tol=_CONVERGENCE_TOLERANCE / 4, maxIter=1_000
        ).fit(features_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        cluster_rows = (
            profiles.groupBy(_nearest_centroid(centroids)).agg(mean_profile).collect()
        )
        means = [point for _, point in sorted(cluster_rows)]
        if (
            len(means) == num_clusters
            and max(map(math.dist, centroids, means)) <= _CONVERGENCE_TOLERANCE
        ):
            return centroids, means
    raise ArithmeticError(
        f"k-means found no {num_clusters} settled clusters in {_NUM_INITIALIZATIONS} starts"
    )


def _distances(points: Points) -> Column:
    """Compute the Euclidean distance from ``profile`` to each of ``points``."""

    def distance(point: Column) -> Column:
        squared_diffs = zip_with("profile", point, lambda a, b: (a - b) * (a - b))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(lit(points).cast("array<array<double>>"), distance)


def _nearest_centroid(centroids: Points) -> Column:
    distances = _distances(centroids)
    return array_position(distances, array_min(distances))
