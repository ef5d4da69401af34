"""Streaming jobs that maintain running request counts and the tables derived from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnull, try_divide, unix_date

from demandcast.functions.columns import not_null
from demandcast.operators import patterns, rolling
from demandcast.operators.accuracy import PREDICTED
from demandcast.operators.calendars import DateSpan
from demandcast.operators.comparison import get_latest_predictions
from demandcast.operators.daily import DAILY_FORMULAS, get_daily_measures
from demandcast.operators.series import (
    AGENCY_KEYS,
    COMPLAINT_KEYS,
    COUNTERS,
    build_agency_demand,
    compute_daily_totals,
)
from demandcast.runtime import materialize
from demandcast.sources.incremental import DerivedTable, RunningCounts
from demandcast.sources.inputs import Sources
from demandcast.sources.warehouse import Warehouse
from demandcast.streaming import runner
from demandcast.streaming.runner import TriggerConfig

LIVE_MEASURES = get_daily_measures(
    (
        "requests_next_1day",
        "requests_last_7day",
        "avg_requests_last_7day",
        "avg_requests_last_28day",
        "stddev_requests_last_28day",
        "avg_requests_prev_7day",
    )
)
LIVE_FORMULAS = {"requests_pop_7day": DAILY_FORMULAS["requests_pop_7day"]}


def stream_agency_daily_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily counts of requests and distinct complaint types per agency."""

    def compute_totals(counts_df: DataFrame, _: DateSpan) -> DataFrame:
        return compute_daily_totals(
            counts_df.filter(not_null("agency_code", "asof_date")), AGENCY_KEYS
        )

    warehouse = Warehouse(spark, target)
    derived = DerivedTable(warehouse.table("live_agency_daily_counts"), compute_totals)
    return _run_incremental_counts(
        source, warehouse, COMPLAINT_KEYS, derived, derived.refresh, pacing
    )


def stream_rolling_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each agency's gap-filled daily series and short-window rolling metrics."""

    def compute_metrics(counts_df: DataFrame, span: DateSpan) -> DataFrame:
        series_df = build_agency_demand(
            counts_df, span, counts_df.filter(isnull("asof_date")).count()
        )
        metrics_df = rolling.with_measures(
            series_df, AGENCY_KEYS, "asof_date", LIVE_MEASURES
        )
        return rolling.with_formulas(metrics_df, LIVE_FORMULAS)

    def refresh(counts: RunningCounts) -> None:
        # A new agency must be backfilled with a row for every date.
        derived.refresh(counts, basis=counts.distinct_values("agency_code"))

    warehouse = Warehouse(spark, target)
    table = warehouse.table("live_rolling_metrics")
    derived = DerivedTable(
        table, compute_metrics, *rolling.get_lookback_and_lookahead(LIVE_MEASURES)
    )
    return _run_incremental_counts(
        source, warehouse, AGENCY_KEYS, derived, refresh, pacing
    )


def stream_surge_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain surge alerts by complaint type, retracting those invalidated by late data."""
    warehouse = Warehouse(spark, target)
    derived = DerivedTable(
        warehouse.table("live_surge_alerts"),
        lambda counts_df, _: patterns.detect_surges(counts_df),
        days_back=patterns.SURGE_HISTORY_DAYS,
    )
    return _run_incremental_counts(
        source, warehouse, COMPLAINT_KEYS, derived, derived.refresh, pacing
    )


def stream_forecast_errors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain errors for stored forecasts whose target date has been reached.

    Errors are updated as requests arrive. Forecasts are read once at job start; if they have
    changed since the last run, all errors are recomputed.
    """
    forecasts_df = materialize(
        get_latest_predictions(Sources(spark, source).read("agency_predictions"))
        .select(
            "agency_code",
            date_add("asof_date", 1).alias("target_date"),
            "model_id",
            col(PREDICTED).alias("predicted_requests"),
        )
        .dropna()
    )
    earliest_day, checksum = forecasts_df.agg(
        unix_date(F.min("target_date")), F.sum(F.hash("*"))
    ).first()

    def compute_errors(counts_df: DataFrame, span: DateSpan) -> DataFrame:
        actuals_df = counts_df.selectExpr(
            "agency_code", "asof_date AS target_date", "requests AS actual_requests"
        )
        error = col("predicted_requests") - col("actual_requests")
        error_columns = {
            "error": error,
            "abs_pct_error": try_divide(F.abs(error), "actual_requests"),
        }
        return (
            forecasts_df.filter(span.contains("target_date"))
            .join(actuals_df, ["agency_code", "target_date"], "left")
            .fillna({"actual_requests": 0})
            .withColumns(error_columns)
        )

    def refresh(counts: RunningCounts) -> None:
        derived.refresh(counts, basis=checksum, earliest=earliest_day)

    warehouse = Warehouse(spark, target)
    derived = DerivedTable(
        warehouse.table("live_forecast_errors"), compute_errors, time="target_date"
    )
    return _run_incremental_counts(
        source, warehouse, AGENCY_KEYS, derived, refresh, pacing
    )


def _run_incremental_counts(
    source: str,
    warehouse: Warehouse,
    keys: tuple[str, ...],
    derived: DerivedTable,
    refresh: Callable[[RunningCounts], None],
    pacing: TriggerConfig,
) -> DataFrame:
    """Update counts by ``keys`` and refresh ``derived`` per micro-batch, then return its rows."""
    name = derived.table.name
    counts = RunningCounts(warehouse.table(f"{name}_state"), keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not runner.is_batch_applied(counts.table, batch_id):
            counts.add(COUNTERS[keys](batch_df), runner.build_batch_metadata(batch_id))
        refresh(counts)

    requests_df = Sources(warehouse.spark, source).stream(
        "service_requests", pacing.files_per_batch
    )
    runner.for_each_batch(requests_df, warehouse, name, process_batch, pacing)
    # No batch runs without new files, but the table must still exist and reflect its dependencies.
    refresh(counts)
    return derived.table.read()
