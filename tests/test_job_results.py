"""Compare each job that has an exact expected result with an independent implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coverbook import crosscheck
from coverbook.catalog import discover_jobs
from coverbook.errors import NoInputFilesError, NotStagedError
from tests.plain_readers import ExpectedResults
from tests.support import TABLE_SCHEMAS, assert_rows, run_job, run_sql, write_tables

JOBS = discover_jobs()
SQL_STATEMENTS = crosscheck.load_sql_statements()
FILE_JOBS = [name for name in vars(ExpectedResults) if not name.startswith("_")]
EXPECTED_ERRORS = {
    "dental_audit": NoInputFilesError,
    "dental_insurers": NoInputFilesError,
    "dental_yearly": NoInputFilesError,
    "download_manifest": NoInputFilesError,
    "insurer_sizes_refresh": NoInputFilesError,
    "ledger_refresh": NoInputFilesError,
    "market_full_refresh": NoInputFilesError,
    "registry_refresh": NoInputFilesError,
    "staged_reports": NoInputFilesError,
    "staged_audit": NotStagedError,
    "staged_dashboard": NotStagedError,
    "staged_financials": NotStagedError,
    "staged_history": NotStagedError,
}


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected tests' jobs concurrently, since one small job leaves most cores idle."""

    def run_case(name, data):
        return run_job(JOBS[name], spark, folders[data]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_table_job_matches_sql_reference(runs, folders, name, data):
    columns, expected = run_sql(folders[data], SQL_STATEMENTS[name])
    result = runs[name, data].result()
    assert expected and result.column_names == columns
    assert_rows(result, expected)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", FILE_JOBS)
def test_file_job_matches_python_reference(runs, folders, name, data):
    expected = list(getattr(ExpectedResults(folders[data]), name)())
    assert expected
    assert_rows(runs[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(set(JOBS) - set(EXPECTED_ERRORS)))
def test_job_handles_empty_tables(runs, name, data):
    expected = (
        [("country", None, None, 0, 0, 0)] if name == "approx_distinct_plans" else []
    )
    assert_rows(runs[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", EXPECTED_ERRORS)
def test_job_raises_on_missing_input(runs, name, data):
    with pytest.raises(EXPECTED_ERRORS[name]):
        runs[name, data].result()
