"""Test jobs that have a SQL equivalent against their reference queries."""

import duckdb
import pytest

from starmill.llm import jobs
from starmill.plain_sql import load_statement
from tests.helpers import sort_rows, collect_rows

JOBS_WITH_SQL = (
    jobs.substring_dedup,
    jobs.exact_top_k_search,
    jobs.benchmark_decontamination,
    jobs.line_dedup,
)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = f"{data_root}/sf0.01"
    database = duckdb.connect()
    for name in "documents", "embeddings", "benchmark":
        database.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = job(spark, data_dir)
    expected = database.sql(load_statement(job))
    assert result.columns == expected.columns
    assert collect_rows(result) == sort_rows(expected.fetchall())
