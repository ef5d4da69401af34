"""Validate change feed messages and upsert them into stored requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when, xxhash64

from demandcast.functions.json_text import parse_object
from demandcast.runtime import (
    join_skewed,
    materialize,
    union_by_name,
    ensure_parallelism,
)

TIME_FIELDS = ("created_date", "closed_date")
STATE_FIELDS = (*TIME_FIELDS, "agency", "complaint_type")
ENVELOPE_COLUMNS = ("message_id", "unique_key", "sent_at")
# Sort key that orders messages from oldest to newest.
MESSAGE_ORDER = ("sent_at", "message_id")

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each message into a typed request state, or a ``reject_reason`` and its raw payload.

    The first matching reason is used: ``no_key``, ``malformed`` (the payload is not a single JSON
    object) or ``bad_time`` (a timestamp is invalid or not formatted like 2022-06-23T04:10:00Z).
    """

    def parse_time(text: Column) -> Column:
        return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))

    body_schema = ", ".join(f"{name} string" for name in STATE_FIELDS)
    body = col("body")
    parsed = ensure_parallelism(feed).withColumn(
        "body", parse_object(col("payload"), body_schema)
    )
    typed = parsed.withColumns(
        {
            name: parse_time(body[name]) if name in TIME_FIELDS else body[name]
            for name in STATE_FIELDS
        }
    )
    invalid_created_date, invalid_closed_date = (
        body[name].isNotNull() & col(name).isNull() for name in TIME_FIELDS
    )
    reject_reason = (
        when(col("unique_key").isNull(), "no_key")
        .when(body.isNull(), "malformed")
        .when(invalid_created_date | invalid_closed_date, "bad_time")
    )
    is_valid = col("reject_reason").isNull()
    return typed.withColumn("reject_reason", reject_reason).select(
        *ENVELOPE_COLUMNS,
        *[when(is_valid, col(name)).alias(name) for name in STATE_FIELDS],
        "reject_reason",
        when(~is_valid, col("payload")).alias("payload"),
    )


def get_accepted_messages(parsed: DataFrame) -> DataFrame:
    """Return valid messages with their typed state."""
    return parsed.filter(col("reject_reason").isNull()).select(
        *ENVELOPE_COLUMNS, *STATE_FIELDS
    )


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and reject reason."""
    rejected = parsed.filter(col("reject_reason").isNotNull())
    return rejected.select(*ENVELOPE_COLUMNS, "payload", "reject_reason")


def as_request_states(accepted: DataFrame) -> DataFrame:
    """Convert each accepted message to a request state with a message count of 1."""
    return accepted.withColumns(
        {"messages": lit(1).cast("long"), "reopened": lit(False)}
    )


def merge_request_states(states: DataFrame) -> DataFrame:
    """Return the latest state and total message count for each request.

    ``reopened`` marks a request that is open now but was closed in another message. The merge is
    associative and commutative, so its output can be merged with further states in any order.
    """
    ever_closed = col("reopened") | col("closed_date").isNotNull()
    merged = states.groupBy("unique_key").agg(
        F.max(struct(*MESSAGE_ORDER, *STATE_FIELDS)).alias("newest"),
        F.sum("messages").alias("messages"),
        bool_or(ever_closed).alias("ever_closed"),
    )
    is_reopened = col("ever_closed") & col("newest.closed_date").isNull()
    return merged.select(
        "unique_key", "newest.*", "messages", is_reopened.alias("reopened")
    )


def fold_into(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into already merged ``stored`` states, reaggregating only changed keys."""
    keys = changes.select("unique_key").distinct()
    merged = merge_request_states(
        stored.join(keys, "unique_key", "left_semi").unionByName(changes)
    )
    return stored.join(keys, "unique_key", "left_anti").unionByName(merged)


def as_request_log(requests: DataFrame) -> DataFrame:
    """Convert requests to an initial request log with no messages applied."""
    null_metadata = ("timestamp(NULL) AS sent_at", "bigint(NULL) AS message_id")
    return requests.selectExpr(
        "unique_key", *STATE_FIELDS, "'kept' AS origin", *null_metadata
    )


def apply_states(log: DataFrame, states: DataFrame) -> DataFrame:
    """Upsert states into the log, replacing all rows for existing keys and inserting new keys.

    Each row stores the timestamp and ID of its source message and is only overwritten by a newer
    one, so the upsert is idempotent and order-independent. ``origin`` records the change type;
    a request inserted by the feed stays ``inserted`` after later updates.
    """
    key = col("unique_key")
    version = struct(*MESSAGE_ORDER)
    keyed = log.filter(key.isNotNull())
    # Aggregate only the keys in `states`. Joining on their hash gives the aggregation its own
    # shuffle, without which Spark would not split a skewed key in the join. The hash is not stored
    # as a column because it does not compress and would be shuffled with every row.
    matched = _filter_by_changed_keys(
        keyed, states, xxhash64(key) == xxhash64("changed_key"), "left_semi"
    )
    stored = matched.groupBy(key).agg(
        F.max("sent_at").alias("sent_at"),
        F.max("message_id").alias("message_id"),
        bool_or(col("origin") != "inserted").alias("known"),
    )
    upserts = materialize(
        states.join(
            stored.select(key, "known", version.alias("stored")), "unique_key", "left"
        )
        .filter(isnull("stored") | (version > col("stored")))
        .withColumn("origin", when(col("known"), "updated").otherwise("inserted"))
    )
    unchanged = _filter_by_changed_keys(
        keyed, upserts, key == col("changed_key"), "left_anti"
    )
    # Rows with null keys bypass the join, which would shuffle them all to one partition.
    return union_by_name(
        [unchanged, log.filter(key.isNull()), upserts.select(*log.columns)]
    )


def _filter_by_changed_keys(
    log: DataFrame, states: DataFrame, match: Column, how: str
) -> DataFrame:
    """Semi or anti join the log to the keys of ``states``, exposed to ``match`` as ``changed_key``.

    A shuffle hash join builds on those keys and streams the log. A sort-merge join would sort the
    log, which compresses so well that a single task gets millions of rows.
    """
    changed_keys = states.selectExpr("unique_key AS changed_key")
    return join_skewed(log, changed_keys.hint("shuffle_hash"), match, how)
