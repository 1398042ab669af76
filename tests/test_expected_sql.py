"""Compare each built-in job with its reference SQL on realistic, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.comparing import (
    assert_same_rows,
    expected_sql,
    collect_rows,
    run_sql,
)
from tillhouse.catalogue import get_all_jobs

JOBS = get_all_jobs()
WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
]
# These jobs return only the rows inserted by the current invocation.
JOBS_RETURNING_NEW_ROWS = ("staging_append", "csv_files_to_warehouse")


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit all selected jobs to a thread pool up front, since jobs on small tables spend most of their time waiting."""

    def run_job(name, folder, data_dir):
        if folder == "awkward_dir" and name in WRITING_JOBS:
            first_df = JOBS[name](spark, data_dir, output_dir=str(output_root / name))
            return (
                first_df.columns,
                collect_rows(first_df),
                collect_rows(
                    JOBS[name](spark, data_dir, output_dir=str(output_root / name))
                ),
            )
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, collect_rows(result_df), None

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys((case["name"], case["folder"]) for case in selected_params)
    pool = ThreadPoolExecutor(5)
    output_root = tmp_path_factory.mktemp("outputs")
    yield {
        (name, folder): pool.submit(
            run_job, name, folder, request.getfixturevalue(folder)
        )
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if expected_sql(job)]
)
@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(request, results, name, folder):
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(folder), expected_sql(JOBS[name])
    )
    columns, rows, _ = results[name, folder].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or folder == "empty_dir"


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not expected_sql(job)]
)
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_job_without_reference_sql_is_empty_only_for_empty_input(results, name, folder):
    _, rows, _ = results[name, folder].result()
    assert bool(rows) == (folder == "awkward_dir")


@pytest.mark.parametrize("name", WRITING_JOBS)
@pytest.mark.parametrize("folder", ["awkward_dir"])
def test_rerun_into_same_output_dir_creates_no_duplicates(results, name, folder):
    _, first_rows, rerun_rows = results[name, folder].result()
    if name == "recurring_delivery_intake":
        first_rows = [(batch_no + 3, *counts) for batch_no, *counts in first_rows]
    assert_same_rows(rerun_rows, [] if name in JOBS_RETURNING_NEW_ROWS else first_rows)
