"""Every job with an equivalent SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from graphwake.jobs import discover_jobs
from graphwake.statements import statement, statement_names
from tests.support import row_multiset, run_duckdb_query

JOBS = {name: job for name, job in discover_jobs().items() if name in statement_names()}


@pytest.fixture(scope="module")
def results(request, spark, tangled_dir):
    """Yield a future per selected job. Jobs mostly wait on inputs this small, so they run concurrently."""

    def run_job(name: str) -> tuple:
        result_df = JOBS[name](spark, tangled_dir)
        return result_df.columns, row_multiset(result_df)

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_statement(results, tangled_dir, name):
    columns, expected = run_duckdb_query(tangled_dir, statement(name))
    assert expected, "the input should give the job something to return"
    assert results[name].result() == (columns, expected)
