"""Ingestion jobs for the change feed and for incremental batches of requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

from demandcast.operators import daily, feed, rolling
from demandcast.operators.calendars import DateSpan, build_calendar
from demandcast.operators.series import AGENCY_KEYS, COMPLAINT_KEYS, count_by_complaint
from demandcast.operators.staging import stage_holidays
from demandcast.runtime import materialize, run_concurrently, union_by_name
from demandcast.sources.incremental import DerivedTable, RunningCounts
from demandcast.sources.inputs import Sources
from demandcast.sources.partitioning import date_block_sql, auto_range_bucket_sql
from demandcast.sources.warehouse import StoredTable, Warehouse
from demandcast.streaming import runner
from demandcast.streaming.runner import TriggerConfig

ACCEPTED_TABLE = "feed_messages"
QUARANTINE_TABLE = "feed_quarantine"
REQUEST_LOG_TABLE = "request_log"
LOADED_COUNTS_TABLE = "loaded_request_counts"

_SENT_WEEK_PARTITION = date_block_sql(
    "date_from_unix_date(int(unix_seconds(sent_at) DIV 86400))", days=7
)


def store_messages(warehouse: Warehouse, name: str, messages: DataFrame) -> DataFrame:
    """Idempotently upsert messages into the named table by ``message_id`` and return the table."""
    table = warehouse.table(name)
    table.ensure(messages.schema, _SENT_WEEK_PARTITION)
    table.replace_by_key(messages, ["message_id"])
    return table.read()


def validate_feed(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Quarantine the invalid messages, and return the valid ones with their typed state."""
    parsed = materialize(feed.parse_messages(messages))
    store_messages(warehouse, QUARANTINE_TABLE, feed.get_rejected_messages(parsed))
    return feed.get_accepted_messages(parsed)


def feed_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store valid feed messages, quarantine the rest, and return all with validation results."""
    warehouse = Warehouse(spark, target)
    parsed = materialize(
        feed.parse_messages(Sources(spark, source).read("request_feed"))
    )
    outputs = {
        ACCEPTED_TABLE: feed.get_accepted_messages(parsed),
        QUARANTINE_TABLE: feed.get_rejected_messages(parsed),
    }
    writes = [
        partial(store_messages, warehouse, name, df) for name, df in outputs.items()
    ]
    return union_by_name(run_concurrently(spark, writes)).drop("payload")


def feed_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each request's latest valid message into the stored log, and return that log.

    The first run initializes the target table from the source's request log. Each run reads only
    the feed files that have not been processed yet.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    log_table = open_request_log(sources, warehouse)
    merge_new_messages(sources, warehouse)
    return log_table.read().drop(*feed.MESSAGE_ORDER)


def open_request_log(sources: Sources, warehouse: Warehouse) -> StoredTable:
    """Return the request log table, initializing it from the source if it does not exist."""
    log_table = warehouse.table(REQUEST_LOG_TABLE)
    if not log_table.exists():
        requests = feed.as_request_log(sources.read("service_requests"))
        log_table.replace(requests, auto_range_bucket_sql("unique_key", requests))
    return log_table


def merge_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Merge one feed batch into the stored log. Batches may be replayed or arrive out of order."""
    states = feed.merge_request_states(
        feed.as_request_states(validate_feed(warehouse, messages))
    )
    warehouse.table(REQUEST_LOG_TABLE).merge(states, feed.apply_states)


def merge_new_messages(sources: Sources, warehouse: Warehouse) -> None:
    """Merge the source's unprocessed feed files into the stored log."""

    def process_batch(messages: DataFrame, _: int) -> None:
        merge_messages(warehouse, messages)

    feed_stream = sources.new_files("request_feed")
    runner.for_each_batch(
        feed_stream, warehouse, REQUEST_LOG_TABLE, process_batch, TriggerConfig()
    )


def incremental_daily_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the agency daily metrics with the files added to the log since the last run.

    The first run processes the whole log. Every row of a new file is counted, regardless of its
    timestamps. Files must not be modified or moved once they have been processed.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    requests = sources.new_files("service_requests")
    holidays = sources.read("holiday_events")
    counts = RunningCounts(warehouse.table(LOADED_COUNTS_TABLE), COMPLAINT_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not runner.is_batch_applied(counts.table, batch_id):
            counts.add(
                count_by_complaint(batch_df), runner.build_batch_metadata(batch_id)
            )

    runner.for_each_batch(
        requests, warehouse, LOADED_COUNTS_TABLE, process_batch, TriggerConfig()
    )
    return daily.select_core_columns(
        _refresh_metrics(warehouse, counts, holidays), AGENCY_KEYS
    )


def load_requests(
    warehouse: Warehouse, requests: DataFrame, holidays: DataFrame, batch_id: int
) -> DataFrame:
    """Load a batch of requests, then refresh and return the stored agency daily metrics.

    Batch IDs start at 0, which is the historical load. Later batches may contain new agencies and
    requests of any age. Earlier requests are never reread, replaying a batch ID adds nothing,
    and skipping an ID raises an error.
    """
    counts = RunningCounts(warehouse.table(LOADED_COUNTS_TABLE), COMPLAINT_KEYS)
    next_batch_id = runner.get_last_batch_id(counts.table) + 1
    if batch_id > next_batch_id:
        raise ValueError(
            f"batch {next_batch_id} must be loaded before batch {batch_id}"
        )
    if batch_id == next_batch_id:
        counts.add(count_by_complaint(requests), runner.build_batch_metadata(batch_id))
    return _refresh_metrics(warehouse, counts, holidays)


def hash_holidays(holidays: DataFrame) -> int | None:
    """Return a checksum of the holiday table, used to detect stale calendars."""
    return holidays.agg(F.sum(F.hash(to_json(struct("*"))))).first()[0]


def _refresh_metrics(
    warehouse: Warehouse, counts: RunningCounts, holidays: DataFrame
) -> DataFrame:
    agencies = counts.distinct_values("agency_code")

    def build_metrics(counts_df: DataFrame, span: DateSpan) -> DataFrame:
        calendar = build_calendar(span, stage_holidays(holidays))
        return daily.build_agency_metrics(counts_df, calendar, span, agencies)

    metrics = DerivedTable(
        warehouse.table("agency_daily_metrics"),
        build_metrics,
        *rolling.get_lookback_and_lookahead(daily.DAILY_MEASURES),
    )
    metrics.refresh(counts, basis=[agencies, hash_holidays(holidays)])
    return metrics.table.read()
