"""Test corpus jobs that have a SQL equivalent against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from martwright.llm import queries, queries_sql
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.jaccard_join, queries_sql.JACCARD_JOIN),
    ],
    ids=["line_dedup", "jaccard_join"],
)
def test_job_matches_sql_reference(spark, sample, job, sql):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = connection.sql(sql).to_arrow_table()
    result = job(spark, sample)
    assert result.columns == expected.column_names
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)
