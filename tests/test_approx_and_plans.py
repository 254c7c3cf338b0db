"""Approximate jobs stay within their bounds; plans avoid Python and pairwise products."""

from __future__ import annotations

import contextlib
import io
import math
import os

import pytest

from tablewright.plans import films, housing
from tests.compare import duck
from tests.jobs import all_jobs


def _rank_bounds(con, value):
    lo, hi, n = con.sql(
        f"SELECT count(*) FILTER (WHERE sale_price < {value}) + 1, count(*) FILTER (WHERE sale_price <= {value}),"
        " count(sale_price) FROM housing_sales"
    ).fetchall()[0]
    return lo, hi, n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_median_and_quartiles(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    con = duck(base)
    m = housing.housing_approx_median_price(spark, base).first()[0]
    lo, hi, n = _rank_bounds(con, m)
    k = math.ceil(n / 2)
    assert lo - 0.001 * n <= k <= hi + 0.001 * n
    q = housing.housing_approx_price_quartiles(spark, base).first()
    for value, p in ((q.q1, 0.25), (q.q3, 0.75)):
        lo, hi, n = _rank_bounds(con, value)
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n
    assert math.isclose(q.iqr, float(q.q3 - q.q1) * 1.5)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_daily_customers(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    exact = dict(duck(base).sql(
        "SELECT CAST(payment_date AS DATE), count(DISTINCT customer_id) FROM payment GROUP BY 1").fetchall())
    got = {r.day: r.customers for r in films.payment_approx_daily_customers(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_plans_stay_in_the_jvm(spark, data_dir, name):
    df = all_jobs()[name](spark, os.path.join(data_dir, "sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plan uses {word}"


def test_price_trend_counts_exact_and_median_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    con = duck(base)
    con.execute(f"""
      CREATE TEMP TABLE dated AS
      WITH d AS (SELECT *, CAST(coalesce(try_strptime(trim(sale_date), '%B %d, %Y'),
                   try_strptime(trim(sale_date), '%Y-%m-%d'),
                   try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S')) AS DATE) AS day FROM housing_sales)
      SELECT * FROM d WHERE unique_id IN (SELECT min(unique_id) FROM d
        GROUP BY parcel_id, property_address, sale_price, day, legal_reference) AND day IS NOT NULL""")
    got = {r.sale_month: r for r in housing.housing_price_trend(spark, base).collect()}
    want = con.sql("SELECT strftime(day, '%Y-%m'), count(*), sum(sale_price), count(sale_price) FROM dated GROUP BY 1")
    for month, n, total, priced in want.fetchall():
        row = got.pop(month)
        assert row.sales == n
        if priced:
            assert abs(float(row.avg_price) - float(total) / priced) <= 0.005 + 1e-9
            lo, hi = con.sql(f"SELECT count(*) FILTER (WHERE sale_price < {row.median_price}) + 1, "
                             f"count(*) FILTER (WHERE sale_price <= {row.median_price}) FROM dated "
                             f"WHERE strftime(day, '%Y-%m') = '{month}'").fetchall()[0]
            k = math.ceil(priced / 2)
            assert lo - 0.001 * priced - 1 <= k <= hi + 0.001 * priced + 1
    assert not got
