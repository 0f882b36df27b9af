"""Tests that corpus queries with a SQL equivalent return the same results as that SQL in DuckDB."""

import duckdb
import pytest

from postlens.llm import queries, sql
from tests.support import rows


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_classes]
)
def test_query_matches_reference_sql(spark, sample, query):
    result_df = query(spark, sample)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(sql.get_statement(query.__name__))
        assert (result_df.columns, rows(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )
