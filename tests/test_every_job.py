"""Run every job on sample, edge-case and empty tables, and compare with its reference SQL."""

import re

import pytest

from starmill.catalog import all_jobs
from starmill.plain_sql import statement_path
from tests.helpers import assert_matches_sql, prefetch_job_results

JOBS = all_jobs()

# Physical plan nodes that perform all-pairs joins or serialize rows to Python workers.
SLOW_NODES = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    return prefetch_job_results(request, spark, folders)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_avoids_slow_plan_nodes_and_matches_sql(outcomes, job, tables):
    job_result = outcomes.pop((job, tables)).result()
    assert SLOW_NODES.findall(job_result.plan) == []
    if statement_path(job).exists():
        assert_matches_sql(job_result)
