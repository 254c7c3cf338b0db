"""Every job runs on empty tables, and jobs with SQL agree with it there too."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import TABLES, assert_same, duck
from tests.jobs import all_jobs, jobs_with_sql


@pytest.fixture(scope="module")
def empty(data_dir):
    base = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    for t in TABLES:
        data = pq.read_table(os.path.join(data_dir, "sf0.001", f"{t}.parquet"))
        pq.write_table(data.slice(0, 0), os.path.join(base, f"{t}.parquet"))
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_job_on_empty_tables(spark, empty, name):
    base, con = empty
    df = all_jobs()[name](spark, base)
    pairs = jobs_with_sql()
    if name in pairs:
        assert_same(df, con, pairs[name][1])
    else:
        df.collect()
