"""Tests for sessionizing repeated reports into episodes, with and without address skew."""

import pytest

from demandcast.operators import service
from demandcast.plans import reports
from tests.comparing import assert_same_rows
from tests.made_up import DAY, TICK, to_dataframe, at, make_request


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by an executed physical plan."""
    node_type = plan.getClass().getSimpleName()
    children = plan.children()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(plan.plan())
    is_shuffle = node_type == "ShuffleExchangeExec"
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
    )
    return records_written + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize("busy_reports", [0, 5, 100])
def test_edge_case_episodes_are_independent_of_skew_threshold(
    spark, monkeypatch, busy_reports
):
    monkeypatch.setattr(service, "BUSY_REPORTS", busy_reports, raising=False)
    start = at("2021-01-01T12:00:00")
    before_timeout = start + DAY - TICK
    at_timeout = start + 2 * DAY - TICK
    events = [
        (1, start),
        (1, start),
        (None, start),
        (1, before_timeout),
        (2, before_timeout),
    ]
    events += [(1, at_timeout), (3, None)]
    rows = [
        make_request(key, timestamp, incident_address="A") for key, timestamp in events
    ]
    rows += [
        make_request(None, start, incident_address=address)
        for address in ("a", "a", "", None)
    ]
    rows += [make_request(4, start, None, incident_address="A")]
    rows += [make_request(5, start, complaint_type=None, incident_address="A")]
    episodes = service.sessionize_reports(
        to_dataframe(spark, "service_requests", rows)
    ).toArrow()
    assert sorted(tuple(row.values())[2:] for row in episodes.to_pylist()) == [
        ("A", start, before_timeout, 5, 2),
        ("A", at_timeout, at_timeout, 1, 1),
        ("a", start, start, 2, 0),
    ]


def test_skewed_address_episodes_match_sql_definition(
    spark, odd_source, checker, monkeypatch
):
    monkeypatch.setattr(service, "BUSY_REPORTS", 0, raising=False)
    monkeypatch.setattr(service, "_MOST_BUSY_BUCKETS", 2, raising=False)
    actual = reports.repeat_request_episodes(spark, odd_source)
    assert_same_rows(actual, checker(odd_source).table("repeat_request_episodes"))


def test_regular_keys_are_shuffled_once_and_hot_keys_are_preaggregated(spark):
    hot_count, regular_count = 100_000, 10_000
    requests_df = spark.range(hot_count + regular_count, numPartitions=4).selectExpr(
        f"if(id < {hot_count}, 7, id) AS unique_key",
        f"timestamp_seconds(if(id < {hot_count}, id, id * 3600)) AS created_date",
        "'PARKS' AS agency",
        "'Noise' AS complaint_type",
        f"if(id < {hot_count}, 'busy', string(id % 100)) AS incident_address",
    )
    episodes_df = service.sessionize_reports(requests_df)
    assert sorted(row.log_rows for row in episodes_df.collect()) == [
        1
    ] * regular_count + [hot_count]
    assert (
        count_shuffled_rows(episodes_df._jdf.queryExecution().executedPlan())
        < 1.1 * regular_count
    )
