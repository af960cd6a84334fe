"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from staycast.definitions import has_definition, load_sql_definition
from staycast.jobs import JOBS
from tests.support import assert_same_rows, get_physical_plan, collect_dicts, run_sql

DEFINED_JOBS = [name for name in JOBS if has_definition(name)]

# This job rounds means and standard deviations to two decimal places, and ties may round either way.
TOLERANCES = {"outlier_summary": 0.0100001}


@pytest.fixture(scope="module")
def inputs(spark, cluster_like, awkward_dir, sample_dir, empty_dir) -> dict:
    return {
        "awkward": (cluster_like, awkward_dir),
        "sample": (spark, sample_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def runs(request, inputs) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected cases to a thread pool up front and yield futures of their collected rows and DataFrames."""

    def run_job(name: str, hospital: str) -> tuple:
        result_df = JOBS[name](*inputs[hospital])
        return collect_dicts(result_df), result_df

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["hospital"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("hospital", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(runs, inputs, name, hospital):
    rows, result_df = runs[name, hospital].result()
    _, data_dir = inputs[hospital]
    assert_same_rows(
        rows, run_sql(load_sql_definition(name), data_dir), TOLERANCES.get(name, 1e-9)
    )
    assert rows or hospital == "empty"

    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]
