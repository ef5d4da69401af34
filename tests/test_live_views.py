"""Tests that published views reflect writes from other sessions and stay valid after cleanup."""

from datetime import date

import pytest

from demandcast.plans import publishing, tables
from demandcast.sources.inputs import Sources
from demandcast.sources.views import SharedViews
from demandcast.sources.warehouse import Warehouse
from demandcast.streaming import records, runner
from tests.made_up import to_dataframe, deliver, make_request, write_tables

PREDICTIONS_TABLE = "ml_agency_daily_predictions"


def make_predictions(*days: int) -> list[tuple]:
    return [("PARKS", date(2021, 1, day), 1.0, "run") for day in days]


@pytest.fixture
def source(tmp_path) -> str:
    requests = [make_request(1, "2021-01-01"), make_request(None, "2021-01-09")]
    return write_tables(
        tmp_path,
        {"service_requests": requests, "agency_predictions": make_predictions(1)},
    )


@pytest.mark.parametrize("database", [None, "followed"])
def test_views_reflect_writes_streams_and_rebuilds_from_another_session(
    spark, source, database
):
    reader_session = spark.newSession()
    writer_session = spark.newSession()
    warehouse = Warehouse(writer_session)
    sources = Sources(writer_session, source)
    tables.rebuild_tables(sources, warehouse, ["agency_daily_metrics"])
    publish_args = (
        Warehouse(reader_session, warehouse.root),
        Sources(reader_session, source),
    )
    if database:
        publishing.publish_to_catalog(publish_args[0], database, publish_args[1])
    publishing.publish_to_session(*publish_args)

    def get_row_counts(view: str) -> set[int]:
        view_names = [view, f"{database}.{view}"] if database else [view]
        return {reader_session.table(name).count() for name in view_names}

    assert get_row_counts("agency_daily_forecast") == {
        1
    }, "the source's predictions stand in at first"
    predictions_df = to_dataframe(
        writer_session, "agency_predictions", make_predictions(2, 3, 20)
    )
    warehouse.table(PREDICTIONS_TABLE).replace(predictions_df)
    assert get_row_counts("agency_daily_forecast") == {2}
    runner.append_to_table(
        sources.stream("agency_predictions"), warehouse, PREDICTIONS_TABLE
    )
    assert get_row_counts("agency_daily_forecast") == {3}
    deliver(source, "service_requests", [make_request(3, "2021-01-30")])
    assert get_row_counts("staged_requests") == {3}
    tables.rebuild_tables(sources, warehouse, ["agency_daily_metrics"])
    warehouse.discard_superseded()
    assert get_row_counts("agency_daily_forecast") == {4} and get_row_counts(
        "agency_daily_metrics"
    ) == {30}


def test_cleanup_keeps_files_of_view_left_stale_by_failed_job(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("things")
    table.replace(spark.range(1))
    publishing.publish_to_catalog(warehouse, "behind")
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(SharedViews, "follow", lambda *_: 1 / 0)
        table.replace(spark.range(2))
    warehouse.discard_superseded()
    assert (table.unused_paths(), spark.table("behind.things").count()) == ([], 1)
    table.replace(spark.range(3))
    assert (len(table.unused_paths()), spark.table("behind.things").count()) == (4, 3)


def test_streamed_requests_can_be_read_by_name(spark, source):
    warehouse = Warehouse(spark.newSession())
    records.stream_staged_requests(spark, source, warehouse.root)
    publishing.publish_to_session(warehouse)
    deliver(source, "service_requests", [make_request(3, "2021-02-01")])
    records.stream_staged_requests(spark, source, warehouse.root)
    view_names = ("cleaned_requests", "request_quarantine")
    assert [warehouse.spark.table(name).count() for name in view_names] == [2, 1]
