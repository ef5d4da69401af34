"""Incrementally maintained daily counts and the tables derived from them.

Both are partitioned into fixed-size date blocks. A batch rewrites only the count partitions it
has rows in, and a derived table then rewrites only the partitions that depend on those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr
from pyspark.sql.types import StructType

from demandcast.operators.calendars import DateSpan
from demandcast.sources.partitioning import BLOCK_DAYS, UNDATED, date_block_sql
from demandcast.sources.warehouse import StoredTable


def _get_blocks(span: DateSpan) -> set[int]:
    return set(
        range(span.first // BLOCK_DAYS, span.last // BLOCK_DAYS + 1)
        if span.days
        else ()
    )


def _dates(first_block: int, last_block: int) -> DateSpan:
    return DateSpan(first_block * BLOCK_DAYS, (last_block + 1) * BLOCK_DAYS - 1)


class RunningCounts:
    """Totals of ``requests`` by series and ``asof_date``, accumulated across batches.

    Each series also has a null-date row, so all series can be listed from one small partition.
    """

    def __init__(self, table: StoredTable, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        columns = [
            "asof_date date",
            *[f"{key} string" for key in keys],
            "requests long",
        ]
        table.ensure(
            StructType.fromDDL(", ".join(columns)), date_block_sql("asof_date")
        )

    def add(self, counts_df: DataFrame, metadata: Mapping) -> None:
        """Merge a batch of counts. ``metadata`` should identify the batch for idempotency."""

        def sum_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(incoming_df).groupBy(
                "asof_date", *self.keys
            )
            return grouped.agg(F.sum("requests").alias("requests"))

        with_null_dates_df = counts_df.selectExpr(
            *self.keys,
            "stack(2, asof_date, requests, NULL, 0L) AS (asof_date, requests)",
        )
        self.table.merge(with_null_dates_df, sum_counts, metadata)

    def read(self, span: DateSpan) -> DataFrame:
        """Read the blocks that overlap ``span``, plus the null-date row of every series."""
        return self.table.read(_get_blocks(span) | {UNDATED})

    def distinct_values(self, key: str) -> int:
        """Count the distinct non-null values of a series key across all batches."""
        return self.read(DateSpan()).agg(count_distinct(key)).first()[0]


@dataclass(frozen=True)
class DerivedTable:
    """A stored table whose rows depend only on counts within a bounded date window.

    ``derive(counts, span)`` computes the table as if the request log covered only ``span``.
    ``days_back`` and ``days_ahead`` are the maximum lookback and lookahead from a row's date.
    """

    table: StoredTable
    derive: Callable[[DataFrame, DateSpan], DataFrame]
    days_back: int = 0
    days_ahead: int = 0
    time: str = "asof_date"

    def refresh(
        self, counts: RunningCounts, basis: object = None, earliest: int | None = None
    ) -> None:
        """Refresh incrementally from ``counts``, including batches missed by an interrupted job.

        ``basis`` is a JSON value representing all other dependencies; changing it triggers a full
        refresh. ``earliest`` is the epoch day to start from if the table has rows before the first
        date in the request log.
        """
        version = counts.table.version
        metadata = self.table.notes
        same_basis = "basis" in metadata and metadata["basis"] == basis
        if same_basis and metadata["counts_version"] == version:
            return
        old_span = DateSpan(*metadata.get("span", ()))
        changed = counts.table.changed_since(metadata.get("counts_version", 0)) - {
            UNDATED
        }
        boundary_blocks = {min(changed), max(changed)} if changed else set()
        span = old_span.cover(DateSpan.of(counts.table.read(boundary_blocks)))
        if span.days and earliest is not None:
            span = DateSpan(min(earliest, span.first), span.last)

        partition_sql = date_block_sql(self.time)
        new_metadata = {"counts_version": version, "span": span, "basis": basis}
        if not same_basis:
            self.table.replace(
                self.derive(counts.read(span), span), partition_sql, new_metadata
            )
            return
        stale = _get_blocks(span) & self._blocks_that_see(
            changed | _get_extension_blocks(old_span, span)
        )
        read_span = self._dates_read_by(stale).overlap(span)
        df = self.derive(counts.read(read_span), read_span).filter(
            expr(partition_sql).isin(stale)
        )
        self.table.replace_partitions(df, stale, new_metadata)

    def _blocks_that_see(self, changed: set[int]) -> set[int]:
        spans = (
            _dates(block, block).widened(self.days_ahead, self.days_back)
            for block in changed
        )
        return set().union(*map(_get_blocks, spans))

    def _dates_read_by(self, blocks: set[int]) -> DateSpan:
        if not blocks:
            return DateSpan()
        return _dates(min(blocks), max(blocks)).widened(self.days_back, self.days_ahead)


def _get_extension_blocks(old_span: DateSpan, span: DateSpan) -> set[int]:
    """Return the blocks for dates in ``span`` outside ``old_span``, even those with no data."""
    if not old_span.days:
        return _get_blocks(span)
    before = DateSpan(span.first, old_span.first - 1)
    after = DateSpan(old_span.last + 1, span.last)
    return _get_blocks(before) | _get_blocks(after)
