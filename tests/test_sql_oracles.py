"""Every job that has reference SQL returns the same rows as DuckDB on real tables."""

import os

import pytest

from gridline import jobs, sql
from tests.compare import assert_same_rows, duck

ORACLE_NAMES = sql.available()


@pytest.mark.parametrize("name", ORACLE_NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job = getattr(jobs, name)
    got = job(spark, folder)
    expected = duck(folder, sql.load(name))
    assert_same_rows(got, expected, list(got.columns))
