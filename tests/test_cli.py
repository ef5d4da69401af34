"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from demandcast import cli
from demandcast.jobs import JOBS

ROOT = Path(__file__).parents[1]
SPECS_PATH = str(ROOT / "examples" / "models.toml")


@pytest.fixture
def run(spark, odd_source, warehouse, capsys):
    """Provide a CLI runner that uses the edge-case source tables and a fresh warehouse.

    The runner returns the command's exit code and stdout.
    """

    def run_command(command, *args):
        source_args = [] if command in ("sql", "unused") else ["--source", odd_source]
        target_args = [] if command == "check" else ["--target", warehouse.root]
        exit_code = cli.main(
            [command, *args, *source_args, *target_args], spark.newSession()
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_all_jobs_are_listed_and_documented(capsys):
    assert cli.main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()
    docs_text = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in docs_text] == []


def test_errors_are_logged_and_return_exit_code_1(run, caplog):
    assert run("check")[0] == run("train", "nonsense")[0] == 1
    assert (
        "requests have no unique_key" in caplog.text and "no model has" in caplog.text
    )


def test_build_run_models_and_query_end_to_end(run, spark):
    exit_code, output = run("build", "--select", "city_daily_features")
    assert exit_code == 0 and "city_daily_features" in output
    options = ("--specs", SPECS_PATH, "--var", "since=2020-12-01", "--database", "bi")
    exit_code, output = run("run-models", *options)
    assert (exit_code, output.count("done")) == (0, 6)
    assert "city_linear_v1_0|train|done|31|" in output.replace(" ", "")
    assert spark.table("bi.ml_fct_validate").count() == 2
    assert spark.table("bi.staged_requests").count() > 0
    importance_result = run(
        "job",
        "feature_importance",
        "--model",
        "agency_small_trees",
        "--specs",
        SPECS_PATH,
    )
    assert "agency_small_trees_v2_1" in importance_result[1]
    assert "2021-01-01" in run("sql", "SELECT min(asof_date) FROM city_week_ahead")[1]


def test_unused_lists_superseded_versions_of_stored_job_result(run, warehouse):
    for _ in range(2):
        assert run("job", "source_quality_profile", "--store-as", "faults")[0] == 0
    assert (
        run("unused")[1].splitlines() == warehouse.table("faults").unused_paths() != []
    )
    assert run("unused", "--keep-versions", "2")[1] == ""


def test_sql_can_query_loaded_tables_and_staged_views(run, odd_source):
    assert run("load")[0] == 0
    query = """
        SELECT (SELECT sum(requests) FROM agency_daily_metrics) = count(created_date) AS complete
        FROM staged_requests WHERE agency_code IS NOT NULL"""
    assert "true" in run("sql", query, "--source", odd_source)[1]
