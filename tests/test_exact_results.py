"""Test every job that has an exact result against its reference SQL statement.

Each job runs on the unmodified sample tables, and on the distorted copy with the large-table code paths forced.
"""

from functools import partial

import pytest

from creditloom.cli import find_jobs
from creditloom.statements import get_sql_statements
from tests.helpers import (
    assert_matches_sql,
    run_jobs_concurrently,
    force_large_table_paths,
)

STATEMENTS = get_sql_statements()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["data_dir", "distorted_dir"])
def computed(request, spark):
    input_dir = request.getfixturevalue(request.param)
    jobs = find_jobs()
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "distorted_dir":
            force_large_table_paths(patch)
        return input_dir, run_jobs_concurrently(
            {
                name: partial(jobs[name], spark, input_dir)
                for name in sorted(selected_jobs)
            }
        )


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql_without_unscalable_operators(computed, job):
    input_dir, futures = computed
    result = futures[job].result()
    assert_matches_sql(result, input_dir, STATEMENTS[job])
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in result.plan
    ]
