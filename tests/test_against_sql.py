"""Check that each job with a reference DuckDB query returns the same rows as that query."""

import pytest

from skyquilt.jobs import get_all_jobs, load_duckdb_statements
from tests.helpers import assert_rows_equal, run_sql

SQL_STATEMENTS = load_duckdb_statements()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, data, name):
    assert_rows_equal(
        get_all_jobs()[name](spark, data), run_sql(data, SQL_STATEMENTS[name])
    )
