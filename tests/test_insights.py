"""Tests for prompt construction and text generation, using fake clients."""

import json
from pathlib import Path

from demandcast.insights.generation import TextResponse, TextService
from demandcast.insights.prompts import AGENCY_FIELDS
from demandcast.insights.summaries import generate_missing_responses
from demandcast.plans import tables
from demandcast.runtime import create_small_df


def make_logging_service(log_path: Path, failing: str | None = None) -> TextService:
    """Return a service that logs calls to ``log_path`` and fails on prompts containing ``failing``."""

    class FakeClient:
        def __init__(self, endpoint):
            self.endpoint = endpoint

        def generate(self, prompt):
            with open(self.endpoint, "a") as log_file:
                log_file.write(json.dumps(prompt) + "\n")
            if failing and failing in prompt:
                raise TimeoutError("no answer")
            return TextResponse(prompt.upper(), {"tokens": 1})

    return TextService(FakeClient, str(log_path), max_concurrent_calls=2)


def read_logged_calls(log_path: Path) -> list[str]:
    return sorted(map(json.loads, log_path.read_text().splitlines()))


def test_each_prompt_ends_with_its_monthly_metrics(spark, odd_source, checker):
    monthly_metrics = checker(odd_source).query(
        "SELECT * EXCLUDE (asof_month, asof_year) FROM city_monthly_metrics "
        "WHERE asof_year >= 2021 ORDER BY 1"
    )
    prompts = sorted(tables.monthly_insight_prompts(spark, odd_source).collect())
    for prompt, metrics in zip(prompts, monthly_metrics.to_pylist(), strict=True):
        assert prompt.month_label == metrics.pop("asof_month_date").strftime("%B %Y")
        assert list(json.loads(prompt.metrics_text).items()) == list(metrics.items())
        assert prompt.month_label in prompt.prompt_text
        assert prompt.prompt_text.endswith("\n\n" + prompt.metrics_text)


def test_calls_client_once_per_month_and_keeps_failed_rows(spark, odd_source, tmp_path):
    service = make_logging_service(tmp_path / "calls", failing="February 2021")
    insights_df = tables.monthly_insights(spark, odd_source, text_service=service)
    rows_by_id = {row.insight_id: row for row in insights_df.collect()}
    assert insights_df.count() == len(read_logged_calls(tmp_path / "calls")) == 4
    assert [key for key, row in rows_by_id.items() if row.insight_summary is None] == [
        "2021-02"
    ]
    assert json.loads(rows_by_id["2021-02"].full_response) == {
        "error": "TimeoutError: no answer"
    }
    assert json.loads(rows_by_id["2021-01"].full_response) == {"tokens": 1}
    assert len({row.generated_at for row in rows_by_id.values()}) == 1


def test_offline_client_echoes_agency_monthly_metrics(spark, odd_source, checker):
    monthly_metrics = checker(odd_source).query(
        "FROM agency_monthly_metrics WHERE year(asof_month) >= 2021"
    )
    expected = {
        f"{row['asof_month']:%Y-%m}/{row['agency_code']}": {
            key: row[key] for key in AGENCY_FIELDS
        }
        for row in monthly_metrics.to_pylist()
    }
    rows = tables.agency_monthly_insights(spark, odd_source).collect()
    assert {row.insight_id: json.loads(row.insight_summary) for row in rows} == expected


def test_rerun_sends_only_new_changed_or_failed_prompts(spark, warehouse, tmp_path):
    def generate_summaries(prompts, service):
        prompts_df = create_small_df(
            spark, prompts.items(), "insight_id string, prompt_text string"
        )
        generate_missing_responses(
            prompts_df, warehouse.table("answers"), service, calls_per_save=2
        )
        return dict(
            warehouse.table("answers").read()["insight_id", "insight_summary"].collect()
        )

    first_run = generate_summaries(
        {"1": "a", "2": "b", "3": "c"},
        make_logging_service(tmp_path / "first", failing="b"),
    )
    assert first_run == {"1": "A", "2": None, "3": "C"}
    second_run = generate_summaries(
        {"1": "a", "2": "b", "3": "c2", "4": "d"},
        make_logging_service(tmp_path / "second"),
    )
    assert second_run == {"1": "A", "2": "B", "3": "C2", "4": "D"}
    assert read_logged_calls(tmp_path / "second") == ["b", "c2", "d"]
