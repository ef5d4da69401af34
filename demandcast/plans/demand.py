"""Shared inputs for most jobs: a source's request log, calendar and daily series."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, unix_date, xxhash64

from demandcast.operators import series
from demandcast.operators.calendars import DateSpan, build_calendar
from demandcast.operators.daily import with_calendar
from demandcast.operators.series import AGENCY_KEYS, COMPLAINT_KEYS
from demandcast.operators.staging import stage_holidays
from demandcast.runtime import materialize
from demandcast.sources.inputs import Sources


class Counts(NamedTuple):
    """Materialized daily request counts per series, with date span and estimated cardinalities."""

    rows: DataFrame
    span: DateSpan
    agencies: int
    series: int

    @classmethod
    def store(cls, rows: DataFrame, keys: tuple[str, ...]) -> Counts:
        """Materialize ``rows`` and compute their date span and estimated cardinalities."""
        rows = materialize(rows)
        first, last, *cardinalities = rows.agg(
            unix_date(F.min("asof_date")),
            unix_date(F.max("asof_date")),
            *[
                approx_count_distinct(xxhash64(*cols), 0.2)
                for cols in (AGENCY_KEYS, keys)
            ],
        ).first()
        return cls(
            rows, DateSpan() if first is None else DateSpan(first, last), *cardinalities
        )


class Demand:
    """A job's view of the log. Counts are computed once and reused for all series and dates.

    With ``dates``, requests outside that span are not counted, but their series are still included.
    """

    def __init__(self, sources: Sources, dates: DateSpan | None = None):
        self.sources = sources
        self._dates = dates
        self._counts: dict[tuple[str, ...], Counts] = {}

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> Demand:
        """Create a ``Demand`` for the log at ``source``."""
        return cls(Sources(spark, source))

    def within(self, dates: DateSpan) -> Demand:
        """Return a new ``Demand`` over the same log, restricted to ``dates``."""
        return Demand(self.sources, dates)

    @cached_property
    def requests(self) -> DataFrame:
        """The raw request log."""
        return self.sources.read("service_requests")

    def counts(self, keys: tuple[str, ...] = COMPLAINT_KEYS) -> Counts:
        """Return daily counts per agency or complaint type, omitting days with no requests."""
        if keys not in self._counts:
            if self._dates is None:
                counts_df = series.COUNTERS[keys](self.requests)
            else:
                counts_df = series.count_in_date_range(self.requests, keys, self._dates)
            self.use_counts(counts_df, keys)
        return self._counts[keys]

    def use_counts(
        self, rows: DataFrame, keys: tuple[str, ...] = COMPLAINT_KEYS
    ) -> None:
        """Materialize ``rows`` and cache them as the log's counts for ``keys``."""
        self._counts[keys] = Counts.store(rows, keys)

    @cached_property
    def span(self) -> DateSpan:
        """The date range covered. Scans the log only if no counts are cached."""
        cached_spans = [counts.span for counts in self._counts.values()]
        span = cached_spans[0] if cached_spans else series.log_span(self.requests)
        return span if self._dates is None else span.overlap(self._dates)

    @cached_property
    def calendar(self) -> DataFrame:
        """Every date of the log with its holiday window and time encodings."""
        return build_calendar(
            self.span, stage_holidays(self.sources.read("holiday_events"))
        )

    def by_agency(self) -> DataFrame:
        """Return gap-free daily requests per agency."""
        counts = self.counts(AGENCY_KEYS)
        return series.build_agency_demand(counts.rows, self.span, counts.agencies)

    def by_agency_with_calendar(self) -> DataFrame:
        """Return ``by_agency`` with each date's calendar columns added."""
        return with_calendar(self.by_agency(), AGENCY_KEYS, self.calendar, self.span)

    def by_complaint(self) -> DataFrame:
        """Return gap-free daily requests per complaint type."""
        counts = self.counts()
        return series.build_complaint_series(counts.rows, self.span, counts.series)
