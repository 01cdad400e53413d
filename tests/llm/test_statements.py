"""Tests for queries that have a SQL equivalent, checked against DuckDB."""

import duckdb
import pytest

from barloom.llm import queries, statements
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, name, sql",
    [
        (queries.repeated_passages, "documents", statements.REPEATED_PASSAGES),
        (queries.top_inner_products, "embeddings", statements.TOP_INNER_PRODUCTS),
    ],
    ids=["repeated_passages", "top_inner_products"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, name, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(query(spark, sample_dir), connection.sql(sql).to_arrow_table())
