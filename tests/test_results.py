"""Tests that compare every job with an exact result against its Python or SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millpond.commands import COMMANDS
from tests.support.results import (
    PYTHON_REFERENCES,
    SQL_REFERENCES,
    get_expected_columns,
    run_sql,
)
from tests.support.tables import assert_same_rows, rows_of


@pytest.fixture(scope="session")
def results(request, spark, landing):
    """Yield a (dtypes, rows) future per selected job. Small jobs leave most cores idle, so they run concurrently."""

    def run_job(job_name):
        result_df = COMMANDS[job_name](spark, landing.path)
        return result_df.dtypes, rows_of(result_df)

    selected_jobs = (
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    )
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PYTHON_REFERENCES)
def test_matches_python_reference(results, landing, name):
    _, rows = results[name].result()
    assert_same_rows(rows, PYTHON_REFERENCES[name](landing))


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_matches_sql_reference(results, landing, name):
    (columns, rows), (expected_names, expected_rows) = results[name].result(), run_sql(
        name, landing
    )
    assert [column for column, _ in columns] == expected_names
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", COMMANDS)
def test_matches_expected_schema(results, landing, name):
    columns, _ = results[name].result()
    assert columns == get_expected_columns(name, landing)
