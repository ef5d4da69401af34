"""Hierarchical forecast reconciliation across the city, agency and complaint type levels.

Uses weighted least squares with structural scaling (Athanasopoulos et al., 2017): a forecast's
variance is taken to be its number of leaves. On a tree this has a closed-form solution. The
bottom-up pass blends each node's base forecast with the sum of its children's. The top-down pass
distributes each node's adjustment among its children in proportion to their variances. Both
passes use only aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from demandcast.operators.accuracy import AGENCY_DAY_KEYS
from demandcast.runtime import materialize, union_by_name


def reconcile(city: DataFrame, agencies: DataFrame, complaints: DataFrame) -> DataFrame:
    """Reconcile and union the levels, adding ``level``, ``leaves`` and ``reconciled_prediction``.

    Each input needs its keys, ``asof_date`` and ``base_prediction``. Other columns pass through.
    """
    complaint_totals = complaints.groupBy(*AGENCY_DAY_KEYS).agg(
        count("*").alias("children"), F.sum("base_prediction").alias("below")
    )
    # An agency's forecast and the sum of its children's have equal variance, hence equal weights.
    blended = materialize(
        agencies.join(complaint_totals, AGENCY_DAY_KEYS, "left").selectExpr(
            "*",
            "coalesce(children, 1) AS leaves",
            "coalesce((base_prediction + below) / 2, base_prediction) AS blend",
            "coalesce(children / 2, 1) AS variance",
        )
    )
    blended_totals = blended.groupBy("asof_date").agg(
        *[F.sum(name).alias(name) for name in ("leaves", "blend", "variance")]
    )
    top = city.join(blended_totals, "asof_date", "left").selectExpr(
        *city.columns,
        "coalesce(leaves, 1) AS leaves",
        "coalesce((base_prediction - blend) / (leaves + variance), 0) AS gain",
        "coalesce(blend + variance * gain, base_prediction) AS reconciled_prediction",
    )
    middle = blended.join(top.select("asof_date", "gain"), "asof_date").selectExpr(
        *agencies.columns,
        "leaves",
        "blend + variance * gain AS reconciled_prediction",
        "(reconciled_prediction - below) / children AS gain",
    )
    bottom = complaints.join(
        middle.select(*AGENCY_DAY_KEYS, "gain"), AGENCY_DAY_KEYS
    ).selectExpr(
        *complaints.columns,
        "1L AS leaves",
        "base_prediction + gain AS reconciled_prediction",
    )
    levels = {"complaint": bottom, "agency": middle, "city": top}
    level_dfs = (df.withColumn("level", lit(level)) for level, df in levels.items())
    return union_by_name(level_dfs).drop("gain")
