"""Every job that has a plain SQL statement returns the same rows as that statement."""

import pytest

from tests.support.compare import assert_same_rows, run_reference_sql
from tillbook.cli import discover_jobs
from tillbook.plain_sql import get_sql_statements


@pytest.mark.quick
@pytest.mark.parametrize("name", get_sql_statements())
def test_job_matches_reference_sql(spark, data_dir, name):
    result = discover_jobs()[name](spark, data_dir)
    expected = run_reference_sql(name, data_dir)
    assert all(list(row) == result.columns for row in expected[:1])
    assert_same_rows(result, expected)
