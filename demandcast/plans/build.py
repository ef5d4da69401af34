"""Warehouse table definitions, and full or partial builds of those tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from copy import copy
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from demandcast.insights.generation import TextService
from demandcast.insights.prompts import build_city_prompts
from demandcast.insights.summaries import summarize_city
from demandcast.operators import daily, rolling, rollups
from demandcast.operators.calendars import DateSpan
from demandcast.operators.features import build_feature_table
from demandcast.operators.series import AGENCY_KEYS, COMPLAINT_KEYS, sort_series
from demandcast.plans.demand import Demand
from demandcast.runtime import RunContext, run_concurrently
from demandcast.sources.inputs import Sources
from demandcast.sources.warehouse import Warehouse


class TableDefinition(NamedTuple):
    """A table's build function, and the key and time columns it is sorted by."""

    derive: Callable[[Build], DataFrame]
    keys: tuple[str, ...] = ()
    time: str = "asof_date"
    ordered: bool = True

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns, or an empty tuple for an unordered table."""
        return (*self.keys, self.time) if self.ordered else ()


class Build:
    """A single run that builds warehouse tables from the sources.

    Upstream tables are read from storage if this build has written them, and are otherwise
    computed from the sources. With ``reuse_stored``, any existing upstream table is read as is.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        text_service: TextService = TextService(),
        reuse_stored: bool = False,
    ):
        self.sources = sources
        self.demand = Demand(sources)
        self.warehouse = warehouse
        self.text_service = text_service
        self.run = RunContext()
        self._readable = {
            name for name in TABLES if reuse_stored and warehouse.has(name)
        }

    @classmethod
    def at(
        cls, spark: SparkSession, source: str, target: str | None = None, **options
    ) -> Build:
        """Create a build from source and target locations."""
        return cls(Sources(spark, source), Warehouse(spark, target), **options)

    def table(self, name: str) -> DataFrame:
        """Read a table from storage if this build can reuse it; otherwise compute it."""
        if name in self._readable:
            return self.warehouse.table(name).read()
        return TABLES[name].derive(self)

    def excerpt(self, name: str, dates: DateSpan) -> DataFrame:
        """Return a table filtered to ``dates``.

        Spark cannot push a date filter below a window, so when a daily table has to be computed,
        its input is limited to ``dates`` plus the lookback and lookahead that its measures need.
        """
        scoped_build = copy(self)
        time_col = TABLES[name].time
        if time_col == "asof_date" and name not in self._readable:
            input_span = dates.widened(
                *rolling.get_lookback_and_lookahead(daily.DAILY_MEASURES)
            )
            scoped_build.demand = self.demand.within(input_span)
        return scoped_build.table(name).filter(dates.contains(time_col))

    def agency_days(self) -> DataFrame:
        """Read the stored agency daily table, or compute just its request and calendar columns."""
        if "agency_daily_metrics" in self._readable:
            return self.table("agency_daily_metrics")
        return self.demand.by_agency_with_calendar()

    def agency_requests(self, dates: DateSpan | None = None) -> DataFrame:
        """Return gap-free daily requests per agency, optionally filtered to ``dates``."""
        return self._daily_requests("agency_daily_metrics", Demand.by_agency, dates)

    def complaint_requests(self, dates: DateSpan | None = None) -> DataFrame:
        """Return gap-free daily requests per complaint type, optionally filtered to ``dates``."""
        return self._daily_requests(
            "complaint_daily_metrics", Demand.by_complaint, dates
        )

    def store(
        self, names: Collection[str] | None = None, metadata: Mapping | None = None
    ) -> None:
        """Overwrite the named tables (default: all) layer by layer, leaving others unchanged."""
        selected = set(TABLES if names is None else names)
        if unknown := sorted(selected - set(TABLES)):
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        # A daily series covers every date in the log, so a stored calendar must be rebuilt with it.
        if not selected.isdisjoint(_DAILY_SERIES):
            selected |= self._readable.intersection(_CALENDAR)
            self.demand.counts()
        for layer in LAYERS:
            to_write = [name for name in layer if name in selected]
            writes = [partial(self._replace, name, metadata) for name in to_write]
            run_concurrently(self.warehouse.spark, writes)
            self._readable.update(to_write)
            if "holiday_calendar" in to_write:
                self.demand.calendar = self.table("holiday_calendar")

    def deliver(self, name: str) -> DataFrame:
        """Overwrite one table and read it back in its sort order."""
        self.store([name])
        stored_df = self.table(name)
        sort_cols = TABLES[name].order
        if TABLES[name].keys == COMPLAINT_KEYS:
            # By far the largest table. It has one file per write task, so reuse that sizing.
            num_partitions = max(len(stored_df.inputFiles()), 1)
            return sort_series(
                stored_df, self.demand.counts().rows, COMPLAINT_KEYS, num_partitions
            )
        return stored_df.orderBy(*sort_cols) if sort_cols else stored_df

    def _daily_requests(
        self, name: str, compute: Callable[[Demand], DataFrame], dates: DateSpan | None
    ) -> DataFrame:
        if name not in self._readable:
            return compute(self.demand if dates is None else self.demand.within(dates))
        stored_df = self.table(name).select(*TABLES[name].keys, "asof_date", "requests")
        return (
            stored_df
            if dates is None
            else stored_df.filter(dates.contains("asof_date"))
        )

    def _replace(self, name: str, metadata: Mapping | None) -> None:
        df = TABLES[name].derive(self)
        sort_cols = TABLES[name].order
        df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
        self.warehouse.table(name).replace(df, notes=metadata)


def _build_city_metrics(build: Build) -> DataFrame:
    demand = build.demand
    counts = build.demand.counts()
    return daily.build_city_metrics(counts.rows, demand.calendar, demand.span)


def _build_agency_metrics(build: Build) -> DataFrame:
    demand = build.demand
    counts = build.demand.counts()
    return daily.build_agency_metrics(
        counts.rows, demand.calendar, demand.span, counts.agencies
    )


def _build_complaint_metrics(build: Build) -> DataFrame:
    demand = build.demand
    counts = build.demand.counts()
    return daily.build_complaint_metrics(
        counts.rows, demand.calendar, demand.span, counts.series
    )


def _features(metrics_table: str, keys: tuple[str, ...]) -> TableDefinition:
    def build_features(build: Build) -> DataFrame:
        return build_feature_table(build.table(metrics_table), keys)

    return TableDefinition(build_features, keys, ordered=False)


def _define_rollup(
    roll_up: Callable[[DataFrame], DataFrame], keys: tuple[str, ...], time_col: str
) -> TableDefinition:
    return TableDefinition(lambda build: roll_up(build.agency_days()), keys, time_col)


def _build_insights(build: Build) -> DataFrame:
    prompts = build_city_prompts(build.table("city_monthly_metrics"))
    return summarize_city(prompts, build.text_service, build.run.time)


_CALENDAR = {"holiday_calendar": TableDefinition(lambda build: build.demand.calendar)}
_DAILY_SERIES = {
    "complaint_daily_metrics": TableDefinition(
        _build_complaint_metrics, COMPLAINT_KEYS
    ),
    "agency_daily_metrics": TableDefinition(_build_agency_metrics, AGENCY_KEYS),
    "city_daily_metrics": TableDefinition(_build_city_metrics),
}
_MARTS = {
    "agency_daily_features": _features("agency_daily_metrics", AGENCY_KEYS),
    "city_daily_features": _features("city_daily_metrics", ()),
    "agency_weekly_metrics": _define_rollup(
        rollups.agency_weekly, AGENCY_KEYS, "asof_week"
    ),
    "agency_monthly_metrics": _define_rollup(
        rollups.agency_monthly, AGENCY_KEYS, "asof_month"
    ),
    "city_weekly_metrics": _define_rollup(rollups.city_weekly, (), "asof_week"),
    "city_monthly_metrics": _define_rollup(rollups.city_monthly, (), "asof_month_date"),
}
_SUMMARIES = {
    "monthly_insights": TableDefinition(_build_insights, time="asof_month_date")
}

# Tables depend only on earlier layers, so the tables within a layer are built concurrently.
LAYERS = (_CALENDAR, _DAILY_SERIES, _MARTS, _SUMMARIES)
TABLES = {name: definition for layer in LAYERS for name, definition in layer.items()}
