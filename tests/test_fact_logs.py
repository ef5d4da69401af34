"""Tests that training and validation logs upsert one fact per model and preserve other rows."""

from demandcast.forecasting.fact_log import VALIDATION_LOG
from demandcast.plans import monitoring
from demandcast.runtime import RunContext
from demandcast.sources.versions import VersionedFolder
from tests.comparing import assert_same_rows
from tests.made_up import to_dataframe, at


def test_training_facts_upsert_is_idempotent(spark, odd_source, warehouse, checker):
    for _ in range(2):
        facts_df = monitoring.training_facts_upsert(spark, odd_source, warehouse.root)
        assert_same_rows(facts_df, checker(odd_source).table("training_facts_upsert"))


def test_validation_facts_upsert_uses_latest_run_per_model(
    spark, odd_source, warehouse, checker
):
    expected = checker(odd_source).query(
        "SELECT * FROM validation_facts ANTI JOIN newest_run_validations USING (model_id) "
        "UNION ALL SELECT 'audit', *, TIMESTAMPTZ '2030-01-01' FROM newest_run_validations"
    )
    for _ in range(2):
        run_context = RunContext("audit", at("2030-01-01"))
        facts_df = monitoring.validation_facts_upsert(
            spark, odd_source, warehouse.root, run_context
        )
        assert_same_rows(facts_df, expected)


def test_concurrent_upserts_preserve_both_models(spark, warehouse, monkeypatch):
    def make_fact_df(model_id):
        return to_dataframe(spark, "validation_facts", [{"model_id": model_id}])

    def inject_concurrent_write(folder):
        """Simulate another writer committing just as this one starts to write."""
        monkeypatch.undo()
        VALIDATION_LOG.open(warehouse).replace_by_key(
            make_fact_df("faster"), ["model_id"]
        )
        return folder.new_data_folder()

    monkeypatch.setattr(VersionedFolder, "new_data_folder", inject_concurrent_write)
    VALIDATION_LOG.record(warehouse, make_fact_df("slower"))
    logged_facts = VALIDATION_LOG.read(warehouse).collect()
    assert sorted(fact.model_id for fact in logged_facts) == ["faster", "slower"]
