"""Propagate corrections from the feed to the stored agency tables.

A correction can move a request to another agency or date, so counts cannot simply be incremented.
Instead, they are maintained per key range of the stored log. Each run recounts the ranges that its
merge rewrote and rebuilds the tables from the counts, without scanning the rest of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from demandcast.operators.quality import diff_counts
from demandcast.operators.series import AGENCY_KEYS, COMPLAINT_KEYS, count_by_complaint
from demandcast.plans import loading
from demandcast.plans.build import TABLES, Build
from demandcast.runtime import repartition_by_keys, union_by_name
from demandcast.sources.inputs import Sources
from demandcast.sources.warehouse import StoredTable, Warehouse

LOG_COUNTS_TABLE = "request_log_counts"
COUNTS_PER_TASK = 500_000
# Maps each grain to its table and the trailing-sum column reported with its request count.
GRAINS = {
    "day": ("agency_daily_metrics", "requests_last_28day"),
    "week": ("agency_weekly_metrics", "requests_last_4week"),
    "month": ("agency_monthly_metrics", "requests_last_3month"),
}


def feed_restatement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply new feed files to the agency tables and return the counts that changed."""
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    previous_counts = restate(sources, warehouse)
    loading.merge_new_messages(sources, warehouse)
    return diff_counts(previous_counts, restate(sources, warehouse))


def restate(
    sources: Sources, warehouse: Warehouse, messages: DataFrame | None = None
) -> DataFrame:
    """Merge an optional batch of ``messages`` and refresh the three agency tables.

    Returns the counts from the refreshed tables. Each table records the log version it was built
    from, so an interrupted run is completed by the next one.
    """
    log_table = loading.open_request_log(sources, warehouse)
    if messages is not None:
        loading.merge_messages(warehouse, messages)
    input_versions = [
        log_table.version,
        loading.hash_holidays(sources.read("holiday_events")),
    ]
    tables = [warehouse.table(name) for name, _ in GRAINS.values()]
    if stale_tables := [
        table.name for table in tables if table.notes.get("restated") != input_versions
    ]:
        build = Build(sources, warehouse, reuse_stored=True)
        build.demand.use_counts(
            _refresh_counts(log_table, warehouse.table(LOG_COUNTS_TABLE))
        )
        build.store(stale_tables, {"restated": input_versions})
    return union_by_name(
        table.read().selectExpr(
            f"'{grain}' AS grain",
            "agency_code",
            f"{TABLES[name].time} AS period_start",
            "requests",
            f"{trailing_col} AS trailing",
        )
        for table, (grain, (name, trailing_col)) in zip(tables, GRAINS.items())
    )


def _refresh_counts(log_table: StoredTable, counts_table: StoredTable) -> DataFrame:
    """Refresh and return counts per date and complaint series, reading only changed log ranges."""
    log_version = log_table.version
    changed_ranges = log_table.changed_since(counts_table.notes.get("log_version", 0))
    changed_df = log_table.read(changed_ranges).withColumn(
        "key_range", expr(log_table.partition_by)
    )
    updated_counts = count_by_complaint(changed_df, also_by=["key_range"])
    # The counts are small and always read in full, so skip the shuffle to partition them by range.
    counts_table.ensure(updated_counts.schema)
    unchanged_counts = counts_table.read().filter(
        col("key_range").isin(log_table.changed_since(0) - changed_ranges)
    )
    current_counts = union_by_name([unchanged_counts, updated_counts])
    counts_table.replace_partitions(
        current_counts, counts_table.changed_since(0), {"log_version": log_version}
    )
    return _sum_range_counts(counts_table.read())


def _sum_range_counts(counts: DataFrame) -> DataFrame:
    """Sum the stored counts across key ranges, sizing partitions by row count.

    Counts compress so well that aggregating in the scan stage would put millions of rows in a task,
    so they are first repartitioned by agency and date. Each agency-day has at most one row per
    range and complaint type, so there are no hot keys, and its total is later shuffled as one row.
    """
    repartitioned_df = repartition_by_keys(
        counts, ["asof_date", *AGENCY_KEYS], 1 + counts.count() // COUNTS_PER_TASK
    )
    return repartitioned_df.groupBy("asof_date", *COMPLAINT_KEYS).agg(
        F.sum("requests").alias("requests")
    )
