"""Every job with expected SQL returns the same rows as the SQL run by DuckDB."""

from __future__ import annotations

import pytest

from nearfolk.plans import jobs
from nearfolk.plans.sql import expected_sql, expected_sql_names
from tests.compare import diff
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    problem = diff(getattr(jobs, name)(spark, folder), expected_sql(name), folder)
    assert problem is None, f"{name} at {scale}: {problem}"
