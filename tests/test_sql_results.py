"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from reelrank.jobs import JOBS
from reelrank.session import overridden
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    query_duckdb,
    get_physical_plan,
)

REFERENCE_SQL = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

DATASETS = {
    "sample": ("sample_dir", {}),
    "messy": ("messy_dir", {}),
    "messy_as_if_huge": ("messy_dir", LARGE_SCALE_CONF),
    "empty": ("empty_dir", {}),
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_job(spark, name: str, data_dir: str, settings: dict):
    session = spark.newSession()
    with overridden(session, settings):
        result_df = JOBS[name](session, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected cases in a thread pool, since a single job leaves most cores idle on tables this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(5), {}
    for case in cases:
        fixture_name, settings = DATASETS[case["tables"]]
        data_dir = request.getfixturevalue(fixture_name)
        futures[case["name"], case["tables"]] = pool.submit(
            run_job, spark, case["name"], data_dir, settings
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(runs, request, name, tables):
    actual, plan = runs[name, tables].result()
    expected = query_duckdb(
        request.getfixturevalue(DATASETS[tables][0]), REFERENCE_SQL[name]
    )
    assert len(expected) > 0 or tables == "empty"
    assert_same_rows(actual, expected)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
