"""Running totals, last-known values and the jobs built on them, on small made-up rows and against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import latest_before, running_totals
from tablewright.plans import films, flights, housing
from tests.compare import duck, duck_rows, spark_rows


def test_running_totals_carry_over_ranges(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(60), rng.randrange(-3, 4)) for _ in range(400)]
    want = {(k, at): sum(n for q, t, n in rows if q == k and t <= at) for k, at, _ in rows}
    df = spark.createDataFrame(rows, "k string, at int, n long")
    for width in (1, 7, 1000):
        got = running_totals(df, ["k"], "at", ["n"], F.expr(f"at div {width}")).collect()
        assert {(r["k"], r["at"]): r["n"] for r in got} == want and len(got) == len(want)
        assert {(r["k"], r["at"]): r["own_n"] for r in got} == {(k, at): sum(n for q, t, n in rows if (q, t) == (k, at)) for k, at, _ in rows}


def test_running_totals_of_rows_that_carry_columns(spark):
    """Every row stays, also repeated ones and those without an id, and ties count in full."""
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(20), rng.randrange(-3, 4), rng.choice([n, None])) for n in range(200)]
    rows += rows[:20]
    want = [(k, at, i, sum(n for q, t, n, _ in rows if q == k and t <= at)) for k, at, _, i in rows]
    df = spark.createDataFrame(rows, "k string, at int, n long, id int")
    for width in (1, 7, 1000):
        got = running_totals(df, ["k"], "at", ["n"], F.expr(f"at div {width}"), ["id"]).collect()
        assert sorted(((r["k"], r["at"], r["id"], r["n"]) for r in got), key=repr) == sorted(want, key=repr)


def test_latest_before_is_strictly_earlier(spark):
    rng = random.Random(2)
    start = dt.datetime(2020, 1, 1)
    times = [start + dt.timedelta(hours=6 * n) for n in range(30)]
    facts = [(rng.choice([1, 2, None]), n, rng.choice(times), f"f{n}") for n in range(40)]
    facts += facts[:5]
    rows = [(n, rng.choice([1, 2, 3, None]), rng.choice(times)) for n in range(60)] + [(7, 1, None)]

    def plain(key, at):
        known = [(t, n, v) for k, n, t, v in facts if k == key and at is not None and t < at]
        return max(known) if known else None

    got = latest_before(spark.createDataFrame(rows, "id int, k int, at timestamp_ntz"), "at",
                        spark.createDataFrame(facts, "k int, n int, t timestamp_ntz, v string"), "t", ["k"], "n").collect()
    assert sorted(((r["id"], r["latest"] and tuple(r["latest"])) for r in got), key=repr) == sorted(
        ((i, plain(k, at)) for i, k, at in rows), key=repr)


def test_comparable_sales_leave_out_the_parcel_itself(spark):
    """Parcels sold again after a day, 90 or 91 days, sales without a parcel or a price, and a row that is there twice."""
    rng = random.Random(4)
    start = dt.date(2015, 1, 1)
    rows = []
    for parcel in [*"abcdefghijklmnop", None, None, ""]:
        day = start + dt.timedelta(days=rng.randrange(150))
        for gap in rng.choice([[0], [0], [0, 1], [0, 90], [0, 91], [0, 0, 300]]):
            day += dt.timedelta(days=gap)
            rows.append((len(rows), parcel, rng.choice([None, *range(1, 9)]), day.isoformat(), rng.choice(["A", "A", "B", None]),
                         rng.choice([0, 95, 100, 105, 110, None])))
    rows.append(rows[0])
    table = spark.createDataFrame(rows, "unique_id long, parcel_id string, price int, sale_date string, tax_district string, total_value long")
    table = table.select("*", F.col("price").cast("decimal(18,2)").alias("sale_price"), F.lit("x").alias("property_address"),
                         F.col("unique_id").cast("string").alias("legal_reference"))

    def near(a, b):
        return (a[4] == b[4] and b[2] is not None and b[5] is not None and abs(a[5] - b[5]) <= a[5] // 10 and (a[1] is None or a[1] != b[1])
                and abs(dt.date.fromisoformat(a[3]) - dt.date.fromisoformat(b[3])).days <= 90)

    want = []
    for a in rows:
        if a[4] is not None and a[5] is not None:
            # A repeated row asks twice.
            found = [b[2] for b in rows if near(a, b)] * rows.count(a)
            want.append((a[0], len(found), sum(found) / len(found) if found else None))
    got = housing.comparable_sales(table).collect()
    assert sorted((r["unique_id"], r["comparables"], r["mean_price"]) for r in got) == [(i, n, m and pytest.approx(m)) for i, n, m in sorted(want)]
    assert any(n for _, n, _ in want)


def test_stock_outs_day_by_day(spark):
    """Rentals that touch, overlap or end before they begin, a copy that is listed twice, and copies without a film."""
    rng = random.Random(5)
    start = dt.datetime(2020, 1, 1)
    copies = [(n, rng.choice([1, 2]), n // 3) for n in range(30)] + [(0, 1, 50), (0, 1, 50), (40, 1, None), (41, None, 1)]
    rentals = []
    for copy in [*range(30), 0, 40, 41, 99]:
        day = rng.randrange(20)
        while day < 200:
            back = day + rng.choice([-1, 0, 5, 20, 60])
            rentals.append((copy, start + dt.timedelta(days=day), start + dt.timedelta(days=back)))
            day = max(day, back) + rng.choice([0, 0, 1, 3])
    out = {c: {d for i, a, b in rentals if i == c for d in range((a - start).days, (b - start).days)} for c, *_ in copies}
    want = []
    for film in {c[1:] for c in copies}:
        own = [c[0] for c in copies if c[1:] == film]
        gone = set.intersection(*(out[c] for c in own)) if None not in film else set()
        want.append((*film, len(own), len([d for d in gone if d - 1 not in gone]), 24.0 * len(gone)))
    got = films.stock_outs(spark.createDataFrame(copies, "inventory_id long, store_id int, film_id long"),
                           spark.createDataFrame(rentals, "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(want, key=repr)
    assert max(w[3] for w in want) > 1


def test_flights_over_midnight_count_on_every_day(spark):
    day = dt.datetime(2023, 5, 1)
    hours = [("A", 23, 50), ("A", 23, 24), ("A", 24, 25), ("A", 30, 30), ("A", 31, 30), ("A", None, 3), ("B", 0, 24)]
    rows = [(a, *(None if h is None else day + dt.timedelta(hours=h) for h in span)) for a, *span in hours]
    got = flights.in_air(spark.createDataFrame(rows, "departure_airport string, actual_departure timestamp_ntz, actual_arrival timestamp_ntz"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", dt.date(2023, 5, 1), 2, day + dt.timedelta(hours=23)), ("A", dt.date(2023, 5, 2), 2, day + dt.timedelta(hours=24)),
        ("A", dt.date(2023, 5, 3), 1, day + dt.timedelta(hours=48)), ("B", dt.date(2023, 5, 1), 1, day)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_connections(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    found = flights.flights_connections(spark, base)
    assert spark_rows(found.drop("flight_ids")) == duck_rows(
        duck(base), flights.EARLIEST_ARRIVALS_SQL, [c for c in found.columns if c != "flight_ids"])
    known = {r["flight_id"]: r for r in flights._t(spark, base, "flights").collect()}
    for r in found.collect():
        legs = [known[i] for i in r["flight_ids"]]
        assert len(legs) == r["legs"] and legs[0]["departure_airport"] == r["origin"]
        assert legs[0]["scheduled_departure"].date() == r["travel_day"] and legs[-1]["scheduled_arrival"] == r["arrives_at"]
        assert legs[-1]["arrival_airport"] == r["destination"] and "Cancelled" not in {leg["status"] for leg in legs}
        for a, b in zip(legs, legs[1:]):
            assert a["arrival_airport"] == b["departure_airport"]
            assert b["scheduled_departure"] - a["scheduled_arrival"] >= dt.timedelta(minutes=45)


def test_connections_with_two_changes(spark):
    def flight(i, a, b, leaves, arrives, status="Scheduled"):
        hour = [dt.datetime(2023, 5, 1) + dt.timedelta(hours=h) for h in (leaves, arrives)]
        return i, a, b, *hour, status

    rows = [flight(1, "A", "B", 8, 9), flight(2, "B", "C", 10, 11), flight(3, "C", "D", 12, 47), flight(4, "D", "E", 47.7, 47.95),
            flight(5, "A", "D", 9, 47), flight(6, "B", "C", 9.5, 10), flight(7, "C", "A", 12, 13), flight(8, "A", "C", 8, 10.5, "Cancelled"),
            flight(9, "C", "F", 40, 48), flight(10, "B", "C", 9.75, 10.75)]
    table = spark.createDataFrame(rows, "flight_id long, departure_airport string, arrival_airport string, "
                                        "scheduled_departure timestamp_ntz, scheduled_arrival timestamp_ntz, status string")
    got = {(r["origin"], r["destination"]): (r["legs"], r["flight_ids"]) for r in flights.connections(table).collect()
           if r["travel_day"] == dt.date(2023, 5, 1) and r["origin"] in "AB"}
    assert got == {("A", "B"): (1, [1]), ("A", "C"): (2, [1, 10]), ("A", "D"): (1, [5]), ("B", "C"): (1, [6]),
                   ("B", "D"): (2, [6, 3]), ("B", "A"): (2, [6, 7])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_price_index_fits_all_pairs(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    pairs = duck(base).sql(f"""
        WITH s AS (SELECT parcel_id, sale_price, {housing._DATE_SQL} AS d, min(unique_id) AS id FROM housing_sales
                   GROUP BY parcel_id, property_address, sale_price, d, legal_reference),
        p AS (SELECT strftime(d, '%Y-%m') AS m, ln(CAST(sale_price AS DOUBLE)) AS v, lag(strftime(d, '%Y-%m')) OVER w AS b,
                     lag(ln(CAST(sale_price AS DOUBLE))) OVER w AS u
              FROM s WHERE d IS NOT NULL AND sale_price > 0 WINDOW w AS (PARTITION BY parcel_id ORDER BY d, id))
        SELECT b, m, v - u FROM p WHERE b <> m""").fetchall()
    months = sorted({m for p in pairs for m in p[:2]})
    rows, place = np.zeros((len(pairs), len(months))), {m: n for n, m in enumerate(months)}
    for row, (earlier, later, _) in zip(rows, pairs):
        row[[place[earlier], place[later]]] = -1, 1
    levels = np.append(0, np.linalg.lstsq(rows[:, 1:], np.array([p[2] for p in pairs]), rcond=None)[0])
    got = {r["sale_month"]: r for r in housing.housing_price_index(spark, base).collect()}
    assert set(got) == set(months)
    linked = {months[0]}
    for _ in months:
        linked |= {m for p in pairs if linked & set(p[:2]) for m in p[:2]}
    for month, level in zip(months, levels):
        assert got[month]["pairs"] == sum(month in p[:2] for p in pairs)
        assert got[month]["price_index"] == (pytest.approx(100 * np.exp(level)) if month in linked else None)


def test_a_busy_customer_is_cut_by_day(spark, data_dir):
    """All rentals and payments of one account: no window holds more than a day of it."""
    base = os.path.join(data_dir, "sf0.01")
    rental, payment = (films._t(spark, base, t).withColumn("customer_id", F.lit(1).cast("long")) for t in ("rental", "payment"))
    plan = films.payment_before_rental(rental, payment)._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition(__key" in plan and plan.count("__part") > 4
    assert films.payment_before_rental(rental, payment).where("payment_id is null").count() < 100


def test_price_levels_of_unlinked_months():
    assert housing.price_levels([]) == {}
    assert housing.price_levels([(1, 2, 3, 0.3), (5, 6, 1, 1.0)]) == {1: 0.0, 2: pytest.approx(0.1), 5: None, 6: None}
