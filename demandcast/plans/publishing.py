"""Expose a warehouse through SQL views that stay up to date.

Every view is defined as SQL text. Views over source directories and stream outputs list their
files on each read. Views over stored tables are repointed to each new version by its writer.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame

from demandcast.forecasting.catalog import AGENCY_NEXT_DAY
from demandcast.functions.columns import quoted
from demandcast.operators.comparison import FORECAST_VIEW, comparison_sql
from demandcast.operators.staging import staged_holidays_sql, staged_request_columns
from demandcast.sources.inputs import MissingTableError, Sources
from demandcast.sources.schemas import AGENCY_PREDICTIONS
from demandcast.sources.warehouse import Warehouse, publish_query

logger = logging.getLogger(__name__)

# Maps each staged view to its source table.
STAGED_VIEWS = {
    "staged_requests": "service_requests",
    "staged_holidays": "holiday_events",
    "staged_zip_codes": "zip_census",
}
STREAMED_REQUESTS = "streamed_requests"
_PREDICTIONS = AGENCY_NEXT_DAY.output_table
_ACTUALS = "agency_daily_metrics"


def publish_staged(sources: Sources, view_name: str) -> DataFrame:
    """Publish one of ``STAGED_VIEWS`` as a temporary view."""
    return publish_query(
        sources.spark, _build_staged_query(sources, view_name), view_name
    )


def publish_forecast(warehouse: Warehouse, sources: Sources | None = None) -> DataFrame:
    """Publish a temporary view that compares stored forecasts with stored actuals.

    The view falls back to the predictions in ``sources``, if any, until the warehouse has its own.
    """
    return publish_query(
        warehouse.spark, _build_forecast_query(warehouse, sources), FORECAST_VIEW
    )


def publish_to_session(warehouse: Warehouse, sources: Sources | None = None) -> None:
    """Register the tables and views of ``warehouse`` and ``sources`` as temporary views."""
    table_queries = {
        name: f"TABLE {warehouse.live_relation(name)}"
        for name in warehouse.table_names()
    }
    for name, query in (
        table_queries | _build_view_queries(warehouse, sources)
    ).items():
        publish_query(warehouse.spark, query, name)


def publish_to_catalog(
    warehouse: Warehouse, database: str, sources: Sources | None = None
) -> None:
    """Create persistent warehouse and source views in ``database``, updated by later writes.

    Dashboards and other sessions that share the catalog can then read them without this library.
    """
    warehouse.views.add_database(database)
    for name in warehouse.table_names():
        warehouse.table(name).update_views()
    if not warehouse.has(_PREDICTIONS):
        warehouse.views.define(
            _PREDICTIONS, _fallback_predictions_sql(sources), database
        )
    for name, query in _build_view_queries(warehouse, sources).items():
        warehouse.views.define(name, query, database)


def _build_view_queries(
    warehouse: Warehouse, sources: Sources | None
) -> dict[str, str]:
    """Return the SQL for each view whose inputs exist, keyed by view name."""
    queries = _build_stream_queries(warehouse)
    for view_name in STAGED_VIEWS if sources else ():
        with suppress(MissingTableError):
            queries[view_name] = _build_staged_query(sources, view_name)
    if warehouse.has(_ACTUALS):
        queries[FORECAST_VIEW] = _build_forecast_query(warehouse, sources)
    return queries


def _build_staged_query(sources: Sources, view_name: str) -> str:
    relation = sources.live_relation(STAGED_VIEWS[view_name])
    if view_name == "staged_requests":
        columns = staged_request_columns(sources.read("service_requests").columns)
        return f"SELECT {', '.join(columns)} FROM {relation}"
    return staged_holidays_sql(relation) if view_name == "staged_holidays" else relation


def _build_forecast_query(warehouse: Warehouse, sources: Sources | None) -> str:
    predictions = warehouse.live_relation(
        _PREDICTIONS, partial(_fallback_predictions_sql, sources)
    )
    return comparison_sql(predictions, warehouse.live_relation(_ACTUALS))


def _fallback_predictions_sql(sources: Sources | None) -> str:
    if sources:
        with suppress(MissingTableError):
            return sources.live_relation("agency_predictions", AGENCY_PREDICTIONS.names)
    logger.info("there are no predictions yet, so the forecast view starts empty")
    null_cols = (
        f"{field.dataType.simpleString()}(NULL) AS {field.name}"
        for field in AGENCY_PREDICTIONS
    )
    return f"SELECT {', '.join(null_cols)} WHERE false"


def _build_stream_queries(warehouse: Warehouse) -> dict[str, str]:
    """Return the request stream's two view queries once it has output to infer a schema from."""
    if not warehouse.has_appended(STREAMED_REQUESTS):
        return {}
    path = warehouse.path("appended", STREAMED_REQUESTS)
    query_prefix = (
        f"SELECT * EXCEPT (outcome) FROM parquet.{quoted(path)} WHERE outcome ="
    )
    return {
        "cleaned_requests": f"{query_prefix} 'cleaned'",
        "request_quarantine": f"{query_prefix} 'rejected'",
    }
