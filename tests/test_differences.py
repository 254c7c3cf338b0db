"""Differences between two tables, against counting in plain Python and against SQL."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tablewright.operators import bag_difference
from tablewright.streaming import jobs
from tests.compare import assert_same, duck

LEFT = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "x"), (None, "x"), (None, None), (6, "same")]
RIGHT = [(1, "a"), (2, "B"), (4, None), (5, "new"), (None, "x"), (None, "y"), (6, "same")]


def by_counting(left, right):
    a, b = Counter(left), Counter(right)
    ids = {k for k, _ in left}, {k for k, _ in right}
    out = []
    for row in a | b:
        if a[row] != b[row]:
            kind = "missing" if row[0] not in ids[1] else "extra" if row[0] not in ids[0] else \
                "repeated" if a[row] and b[row] else "changed"
            out.append((*row, a[row], b[row], kind))
    return sorted(out, key=repr)


@pytest.mark.parametrize("left, right", [(LEFT, RIGHT), (RIGHT, LEFT), (LEFT, []), ([], RIGHT), ([], []), (LEFT, LEFT)])
def test_every_kind_of_difference(spark, left, right):
    tables = (spark.createDataFrame(rows, "id long, value string") for rows in (left, right))
    assert sorted(map(tuple, bag_difference(*tables, "id").collect()), key=repr) == by_counting(left, right)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payments_reconcile_as_in_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(jobs.films_payment_reconciliation(spark, base), duck(base), jobs.PAYMENT_RECONCILIATION_SQL)
