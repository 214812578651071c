"""Tests that each job with a reference SQL query returns the same result as that query."""

from importlib.resources import files

import pytest

from lightyard.cli import discover_jobs
from lightyard.jobs.sql import load_sql
from tests.support import assert_matches_sql, get_data_dir

SQL_JOB_NAMES = sorted(path.stem for path in files("lightyard.jobs.sql").glob("*.sql"))


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_on_sample_data(spark, name):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(discover_jobs()[name](spark, data_dir), data_dir, load_sql(name))


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_on_edge_case_data(spark, odd_fleet, name):
    assert_matches_sql(
        discover_jobs()[name](spark, odd_fleet), odd_fleet, load_sql(name)
    )
