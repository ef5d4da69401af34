"""Tests that jobs match their SQL definitions on sample, edge-case and empty tables."""

from functools import partial

import pytest

from demandcast import definitions
from demandcast.jobs import JOBS
from demandcast.runtime import run_concurrently
from tests.comparing import DuckDBOracle, assert_same_rows

DEFINED_JOBS = [name for name in JOBS if name in definitions.statements()]


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(
    name, spark, checker, sample_source, odd_source, empty_source
):
    def run_job(source):
        # Jobs register session-scoped views, so isolate each run in its own session.
        return JOBS[name](spark.newSession(), source).toArrow()

    sources = (sample_source, odd_source, empty_source)
    results = run_concurrently(spark, [partial(run_job, source) for source in sources])
    for source, result in zip(sources, results):
        print("compared on", source)
        assert_same_rows(result, checker(source).table(name))
    assert results[1].num_rows > 0, "the odd tables should exercise every job"


def test_sql_definition_depends_only_on_source_tables(odd_source, checker):
    standalone_result = DuckDBOracle(odd_source).connection.sql(
        definitions.definition("forecast_skill")
    )
    assert_same_rows(
        standalone_result.to_arrow_table(), checker(odd_source).table("forecast_skill")
    )
