"""Property-based tests for invariants of the daily series and their rollups."""

from collections import defaultdict
from datetime import date
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.operators import rollups
from demandcast.operators.calendars import mark_as_non_holiday
from demandcast.plans.demand import Demand
from demandcast.runtime import run_concurrently
from demandcast.sources.inputs import Sources
from tests.made_up import to_dataframe, make_request

# The dates span the Unix epoch, where day numbers change sign.
DATE_STRATEGY = st.dates(date(1969, 10, 1), date(1970, 3, 1))
REQUESTS_STRATEGY = st.lists(
    st.tuples(DATE_STRATEGY, st.sampled_from(["A", "B", "", None])),
    min_size=5,
    max_size=40,
)
ROLLUPS = (
    rollups.agency_weekly,
    rollups.agency_monthly,
    rollups.city_weekly,
    rollups.city_monthly,
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(REQUESTS_STRATEGY)
def test_totals_match_across_grains_and_shares_sum_to_one(spark, log):
    def collect_rollup(rollup):
        return rollup(daily_df).collect()

    rows = [make_request(1, f"{day}T23:30", agency) for day, agency in log]
    source_dfs = {"service_requests": to_dataframe(spark, "service_requests", rows)}
    daily_df = mark_as_non_holiday(
        Demand(Sources(spark, "unused", source_dfs)).by_agency()
    )
    days = [day for day, _ in log]
    agencies = [agency for _, agency in log if agency is not None]
    assert daily_df.count() == len(set(agencies)) * ((max(days) - min(days)).days + 1)

    results = run_concurrently(
        spark, [partial(collect_rollup, rollup) for rollup in ROLLUPS]
    )
    assert [sum(row.requests for row in result) for result in results] == [
        len(agencies)
    ] * 4
    for result in results[:2]:
        shares = defaultdict(float)
        for row in result:
            if row.city_requests:
                shares[row[0]] += row.pct_city_requests
        assert list(shares.values()) == pytest.approx([1] * len(shares))
