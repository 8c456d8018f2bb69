"""Test that the output of every exact job matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelrank.definitions import list_sql_jobs, load_sql_definition
from reelrank.jobs import discover_jobs
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    run_sql,
    session_settings,
)

JOBS = discover_jobs()
PACKAGES = {
    name: package
    for package in ("plans", "streaming")
    for name in list_sql_jobs(package)
}
SCENARIOS = {
    "odd_rows": ("odd_dir", {}),
    "odd_rows_by_large_plans": ("odd_dir", LARGE_INPUT_SETTINGS),
    "sample_data": ("small_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request, spark):
    """Return an (actual, expected) future per selected job. Small jobs run faster concurrently."""
    data_fixture, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_fixture)
    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = sorted({test.callspec.params["name"] for test in tests})

    def run_job(name):
        expected = run_sql(data_dir, load_sql_definition(name, PACKAGES[name]))
        return JOBS[name](spark, data_dir).toArrow(), expected

    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", PACKAGES)
def test_job_matches_sql_definition(runs, name):
    actual, expected = runs[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
