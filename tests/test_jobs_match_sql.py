"""Check that each job with a reference SQL statement matches it on both sample and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.jobs import JOBS
from riskloom.statements import has_statement, load_statement
from tests.support.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir):
    """Run the selected comparisons concurrently, since a single job on tiny tables leaves most cores idle."""
    input_dirs = {"sample": small_dir, "odd": odd_dir}

    def compare(name, tables):
        assert_matches_sql(
            JOBS[name](spark, input_dirs[tables]),
            input_dirs[tables],
            load_statement(name),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
