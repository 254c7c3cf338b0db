"""The command line lists every job and runs one into a new parquet folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablewright.__main__ import main
from tablewright.catalog import describe, jobs


def test_catalog_lists_documented_jobs():
    names = jobs()
    assert len(names) >= 108
    assert all(describe(n) for n in names)


def test_list_and_run(spark, data_dir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs())
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "result")
    assert main(["run", "films_count", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).first().total_films > 0
    with pytest.raises(Exception):
        main(["run", "films_count", os.path.join(data_dir, "sf0.001"), out])
