"""Shared fixtures for the Spark session and source datasets."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from demandcast.runtime import build_session
from demandcast.sources.warehouse import Warehouse
from tests import made_up
from tests.comparing import DuckDBOracle


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with a large UTC offset, to expose dependence on the session time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Path to the smallest sample dataset."""
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_source() -> str:
    """Path to a sample dataset with enough requests for model training."""
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with nulls, duplicates, ties and malformed values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    """Path to a dataset in which every source table is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def checker():
    """A factory that returns one cached ``DuckDBOracle`` per source."""
    return cache(DuckDBOracle)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
