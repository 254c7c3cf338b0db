"""Every job that has SQL gives the same rows as DuckDB running that SQL.

Run on the smallest data set and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tests.jobs import all_jobs, jobs_with_sql

PAIRS = jobs_with_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duck(path)


def test_most_jobs_have_sql():
    assert len(PAIRS) >= 95
    assert len(all_jobs()) >= 105


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, folder, name):
    path, con = folder
    job, sql = PAIRS[name]
    assert_same(job(spark, path), con, sql)


@pytest.mark.parametrize("name", ["housing_find_duplicates", "housing_drop_duplicates", "housing_clean"])
def test_numbering_on_the_largest_set(spark, data_dir, name):
    """Enough rows that the sorted data spans several tasks, which adaptive execution may regroup."""
    path = os.path.join(data_dir, "sf0.1")
    job, sql = PAIRS[name]
    assert_same(job(spark, path), duck(path), sql)
