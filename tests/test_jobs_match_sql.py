"""Tests that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from moodmill.cli import discover_jobs
from tests.compare import assert_matches_sql


def jobs_with_reference_sql():
    for name, job in discover_jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name):
            if sql := getattr(importlib.import_module(module_name), name.upper(), None):
                yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(jobs_with_reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
