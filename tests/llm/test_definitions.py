"""Corpus queries that can be expressed in SQL match their reference SQL definitions."""

import duckdb
import pytest

from demandcast.llm import queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.top_inner_products]
)
def test_query_matches_sql_definition(query, spark, corpus):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.definition(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, corpus), expected)
