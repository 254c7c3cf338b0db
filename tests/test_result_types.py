"""Every job returns the columns and types that its readers rely on, listed in ``result_types.txt``."""

from __future__ import annotations

import os

import pytest

from tests.jobs import all_jobs

with open(os.path.join(os.path.dirname(__file__), "result_types.txt"), encoding="utf-8") as file:
    TYPES = dict(line.rstrip("\n").split(": ", 1) for line in file)


def test_every_job_is_listed():
    assert set(TYPES) == set(all_jobs())


@pytest.mark.parametrize("name", sorted(TYPES))
def test_result_types(spark, data_dir, name):
    schema = all_jobs()[name](spark, os.path.join(data_dir, "sf0.001")).schema
    assert ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in schema) == TYPES[name]
