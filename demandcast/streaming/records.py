"""Streaming jobs that clean, score or track the latest state of individual records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, isnull, when

from demandcast.forecasting.catalog import AGENCY_NEXT_DAY
from demandcast.forecasting.forecaster import Forecaster
from demandcast.forecasting.specs import ModelSpec
from demandcast.functions.dates import month_start, utc_date
from demandcast.operators import feed
from demandcast.operators.comparison import get_latest_predictions
from demandcast.operators.staging import stage_requests
from demandcast.plans.loading import validate_feed
from demandcast.plans.publishing import STREAMED_REQUESTS
from demandcast.sources.inputs import Sources
from demandcast.sources.partitioning import date_block_sql, range_bucket_sql
from demandcast.sources.schemas import CORE_REQUEST_COLUMNS
from demandcast.sources.warehouse import Warehouse
from demandcast.streaming import runner
from demandcast.streaming.runner import TriggerConfig

FEATURE_INBOX = "features_to_score"

# Above this limit, key ranges share partitions, which bounds table metadata size for sparse keys.
_MAX_RANGES = 65_536


def stream_staged_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
    source_columns: Sequence[str] = CORE_REQUEST_COLUMNS,
) -> DataFrame:
    """Append cleaned requests to a table partitioned by month and return all rows written so far.

    Rows with a null key or date go to a quarantine table with a ``reject_reason``. Both tables
    contain the unmodified ``source_columns`` plus the columns added during staging.
    """
    warehouse = Warehouse(spark, target)
    requests_df = Sources(spark, source).stream(
        "service_requests", pacing.files_per_batch
    )
    reject_reason = when(isnull("unique_key"), "no_key").when(
        isnull("created_date"), "no_date"
    )
    staged_df = stage_requests(requests_df).select(
        *source_columns,
        "agency_code",
        "agency_group_code",
        "complaint_type_normalized",
        "hours_to_close",
        month_start(utc_date("created_date")).alias("created_month"),
        reject_reason.alias("reject_reason"),
    )
    # Write both tables as partitions of one sink to read the source once and commit atomically.
    routed_df = staged_df.withColumn(
        "outcome", expr("nvl2(reject_reason, 'rejected', 'cleaned')")
    )
    partition_columns = ["outcome", "created_month"]
    output_df = runner.append_to_partitioned_parquet(
        routed_df, warehouse, STREAMED_REQUESTS, pacing, partition_columns
    )
    return output_df.drop("outcome")


def stream_request_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
    keys_per_range: int = 100_000,
) -> DataFrame:
    """Maintain each request's current state from the change feed, handling out-of-order messages.

    The state table is range-partitioned by key. The first run fixes the range width, and the
    partition count grows with the keys. Each micro-batch rewrites the affected partitions and
    recomputes state only for its own keys.
    """
    warehouse = Warehouse(spark, target)
    messages_df = Sources(spark, source).stream("request_feed", pacing.files_per_batch)
    state_table = warehouse.table("live_request_states")
    state_schema = feed.as_request_states(
        feed.get_accepted_messages(feed.parse_messages(messages_df))
    ).schema
    state_table.ensure(
        state_schema, range_bucket_sql("unique_key", keys_per_range, _MAX_RANGES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not runner.is_batch_applied(state_table, batch_id):
            updates_df = feed.as_request_states(validate_feed(warehouse, batch_df))
            state_table.merge(
                updates_df, feed.fold_into, runner.build_batch_metadata(batch_id)
            )

    runner.for_each_batch(
        messages_df, warehouse, state_table.name, process_batch, pacing
    )
    return stage_requests(state_table.read()).select(
        "unique_key",
        "message_id",
        "sent_at",
        *feed.TIME_FIELDS,
        "agency_code",
        "complaint_type_normalized",
        "hours_to_close",
        "messages",
        "reopened",
    )


def stream_latest_predictions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a serving table with the latest prediction per agency and day."""
    warehouse = Warehouse(spark, target)
    predictions_df = Sources(spark, source).stream(
        "agency_predictions", pacing.files_per_batch
    )
    serving_table = warehouse.table("live_predictions")
    serving_table.ensure(predictions_df.schema, date_block_sql("asof_date"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Selecting the latest row is idempotent, so no replay check is needed.
        serving_table.merge(
            batch_df,
            lambda existing_df, new_df: get_latest_predictions(
                existing_df.unionByName(new_df)
            ),
        )

    runner.for_each_batch(
        predictions_df, warehouse, serving_table.name, process_batch, pacing
    )
    return serving_table.read()


def stream_scoring(
    spark: SparkSession,
    source: str,
    target: str,
    pacing: TriggerConfig = TriggerConfig(),
    spec: ModelSpec = AGENCY_NEXT_DAY,
) -> DataFrame:
    """Score incoming feature rows with the model saved in ``target``.

    Features are read from ``features_to_score.parquet`` in ``source`` using the model's training
    schema. Predictions are appended to the same table that batch scoring overwrites, so they are
    visible to the forecast view and monitoring. Returns that table.
    """
    warehouse = Warehouse(spark, target)
    forecaster = Forecaster(spec, warehouse)
    features_df = Sources(spark, source).stream(
        FEATURE_INBOX, pacing.files_per_batch, forecaster.slot.load().feature_schema
    )
    predictions_df = forecaster.score(features_df).withColumn(
        "predicted_at", current_timestamp()
    )
    return runner.append_to_table(predictions_df, warehouse, spec.output_table, pacing)
