"""Test deterministic jobs against their reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from tests.comparing import assert_tables_equal, run_sql
from tests.jobs import JOBS, IGNORED_COLUMNS, SQL_BY_JOB, run_cases_concurrently


@pytest.fixture(scope="module")
def results(request, spark, sample, awkward, empty) -> Iterator[dict[tuple, Future]]:
    data_dirs = {"sample": sample, "awkward": awkward, "empty": empty}

    def run_job(name: str, tables: str):
        return JOBS[name](spark, data_dirs[tables]).toArrow()

    yield from run_cases_concurrently(request, run_job, "name", "tables")


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(SQL_BY_JOB[name], request.getfixturevalue(tables))

    assert expected.num_rows > 0
    assert_tables_equal(
        results[name, tables].result(), expected, ignoring=IGNORED_COLUMNS
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
