"""Monthly summaries at the city and agency level."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from demandcast.insights.generation import TextService, generate_text
from demandcast.insights.prompts import month_id
from demandcast.runtime import materialize
from demandcast.sources.partitioning import hash_bucket_sql
from demandcast.sources.warehouse import StoredTable


def summarize_city(
    prompts_df: DataFrame, service: TextService, generated_at: datetime
) -> DataFrame:
    """Generate one summary per city prompt, recording call errors in ``full_response``."""
    return generate_text(
        prompts_df.select("asof_month_date", "prompt_text"), service
    ).select(
        month_id("asof_month_date").alias("insight_id"),
        "asof_month_date",
        lit(generated_at).alias("generated_at"),
        "insight_summary",
        "full_response",
    )


def generate_missing_responses(
    prompts_df: DataFrame,
    table: StoredTable,
    service: TextService,
    calls_per_save: int = 20_000,
) -> None:
    """Generate and upsert a response for each prompt that has no successful one in ``table``.

    When a month's metrics change, its prompt changes and the response is regenerated. A new table
    gets one hash bucket per ``calls_per_save`` prompts. Buckets are processed and written one at a
    time, so an interrupted job loses at most one bucket of billed responses.
    """
    prompts_df = materialize(prompts_df)
    bucket_sql = hash_bucket_sql("insight_id", 1 + prompts_df.count() // calls_per_save)
    table.ensure(generate_text(prompts_df, service).schema, bucket_sql)
    succeeded_df = table.read().filter(col("error").isNull())
    pending_df = materialize(
        prompts_df.join(succeeded_df, ["insight_id", "prompt_text"], "left_anti")
    )
    for bucket in table.partitions_of(pending_df):
        bucket_df = pending_df.filter(f"{table.partition_by} = {bucket}")
        table.replace_by_key(
            materialize(generate_text(bucket_df, service)), ["insight_id"]
        )
