"""Helpers for running the SQL definitions in DuckDB and comparing results, ignoring row order."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from demandcast import definitions
from demandcast.sources.inputs import SOURCE_SCHEMAS

# JSON string columns, compared after parsing because number formatting can differ.
JSON_COLUMNS = {"training_info", "parameters", "metrics"}


class DuckDBOracle:
    """DuckDB test oracle for a directory of source tables. Materializes each definition once."""

    def __init__(self, source: str):
        self.connection = duckdb.connect()
        self.connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                path_glob = path / "*.parquet" if path.is_dir() else path
                self.connection.read_parquet(str(path_glob)).create_view(name)

    def query(self, sql: str, **dataframes: DataFrame) -> pa.Table:
        """Run ``sql`` against the source tables, SQL definitions and named Spark ``dataframes``."""
        for name, definition_sql in definitions.resolve_dependencies(sql).items():
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS {definition_sql}"
            )
        for name, df in dataframes.items():
            self.connection.register(name, df.toArrow())
        return self.connection.sql(sql).to_arrow_table()

    def table(self, name: str) -> pa.Table:
        """Return all rows of a source table or SQL definition."""
        return self.query(f"SELECT * FROM {name}")

    def value(self, sql: str, **dataframes: DataFrame) -> object:
        """Run a scalar query and return its value."""
        (value,) = self.query(sql, **dataframes).column(0).to_pylist()
        return value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    actual, expected = (_to_arrow(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif name in JSON_COLUMNS:
            for actual_json, expected_json in zip(
                actual_col.to_pylist(), expected_col.to_pylist()
            ):
                if actual_json != expected_json:
                    assert json.loads(actual_json) == _approx_if_float(
                        json.loads(expected_json)
                    ), name
        elif not actual_col.equals(expected_col.cast(actual_col.type)):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            pytest.fail(f"{name} differs, first in {mismatch[0]} against {mismatch[1]}")


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by exact-match columns, then rounded float columns, then JSON columns."""
    exact_keys, float_keys, json_keys = {}, {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.round(column, 6)
        elif not pa.types.is_nested(column.type):
            (json_keys if name in JSON_COLUMNS else exact_keys)[name] = column
    sort_keys = pa.table({**exact_keys, **float_keys, **json_keys})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _approx_if_float(value: object) -> object:
    if isinstance(value, list):
        return [_approx_if_float(item) for item in value]
    if isinstance(value, dict):
        return {name: _approx_if_float(item) for name, item in value.items()}
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
