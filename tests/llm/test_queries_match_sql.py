"""Corpus queries that can be expressed in SQL match their reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.comparing import assert_same_table
from tillframe.llm import queries, queries_sql
from tillframe.llm.tables import CORPUS_TABLES

REFERENCE_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir), run_corpus_sql(REFERENCE_SQL[query], sample_dir)
    )
