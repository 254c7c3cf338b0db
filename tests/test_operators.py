"""Operators and column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.functions import (
    full_name,
    mean_money,
    parse_count,
    parse_sale_date,
    percent_of,
    split_first,
    split_from_right,
)
from tablewright.operators import (
    extreme_rows,
    interpolated_quantiles,
    kth_smallest,
    latest_per_key,
    lower_median,
    number_within_group,
    ranks,
)
from tablewright.plans import films
from tablewright.plans.housing import (
    drop_duplicates,
    fill_address,
    fill_from_group,
    find_duplicates,
    impute_price,
    recode_vacant,
)
from tablewright.sources import SCHEMAS, read_table


def test_parse_count(spark):
    texts = ["12", " 12", "12.0", "12.5", "", "n/a", None, "007", "1e3", "-3", "99999999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_count("t")).collect()]
    assert got == [12, 12, 12, None, None, None, None, 7, None, None, None]


def test_parse_sale_date(spark):
    texts = ["April 9, 2013", "april 09, 2013", " 2013-04-09 ", "2013-04-09 14:30:00", "", None, "09/04/2013",
             "February 30, 2013"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sale_date("t")).collect()]
    d = dt.date(2013, 4, 9)
    assert got == [d, d, d, d, None, None, None, None]


def test_percent_and_names(spark):
    df = spark.createDataFrame([(1.0, 4.0, "A", "B"), (1.0, 0.0, None, "B"), (None, 2.0, "A", None)],
                               "a double, b double, f string, l string")
    rows = df.select(percent_of("a", "b"), full_name("f", "l")).collect()
    assert rows[0][0] == 25.0 and rows[0][1] == "A B"
    assert rows[1][0] is None and rows[1][1] is None
    assert rows[2][0] is None and rows[2][1] is None


def test_split_first(spark):
    df = spark.createDataFrame([("1 ELM ST, TOWN",), ("NOCOMMA",), ("A, B, C",), (None,)], "s string")
    a, b = split_first("s")
    assert [tuple(r) for r in df.select(a, b).collect()] == [
        ("1 ELM ST", " TOWN"), ("NOCOMMA", None), ("A", " B, C"), (None, None)]


def test_split_from_right(spark):
    # Owner addresses made up for the test.
    texts = ["12 N. ELM ST, CITY, TN", "CITY, TN", "P.O. BOX 1, CITY, TN", "ST,, TN", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    parts = split_from_right("s", r"[,.]", 3, 4)
    assert [tuple(r) for r in df.select(*parts).collect()] == [
        (" ELM ST", " CITY", " TN"), (None, "CITY", " TN"), (None, None, None), ("ST", None, " TN"),
        (None, None, None)]


def test_latest_per_key_keeps_newest_and_collapses_repeats(spark):
    rows = [("a", 1, 10, "x"), ("a", 1, 10, "x"), ("a", 1, 5, "old"), ("b", 1, 3, "y"), (None, 1, 1, "n")]
    df = spark.createDataFrame(rows, "k string, d int, v int, p string")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k", "d"], "v").collect()), key=repr)
    assert got == sorted([("a", 1, 10, "x"), ("b", 1, 3, "y"), (None, 1, 1, "n")], key=repr)


def test_extreme_rows_keeps_ties_and_skips_null_keys(spark):
    rows = [(1, 5), (1, 5), (1, 3), (2, 7), (None, 9), (3, None)]
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id int, k int, v int")
    top = sorted(r.id for r in extreme_rows(df, ["k"], "v").collect())
    low = sorted(r.id for r in extreme_rows(df, ["k"], "v", largest=False).collect())
    assert top == [0, 1, 3]
    assert low == [2, 3]


def _brute_kth(values, k):
    s = sorted(v for v in values if v is not None)
    return s[k - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kth_smallest_narrowing_matches_sorting(spark, seed, monkeypatch):
    rnd = random.Random(seed)
    # Heavy repeats of a few values plus a spread, and nulls.
    values = [rnd.choice([5, 5, 5, 100]) if rnd.random() < 0.4 else rnd.randint(-1000, 1000) for _ in range(3000)]
    values += [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "x long").repartition(4)
    n = sum(v is not None for v in values)
    for k in [1, 2, n // 4, (n + 1) // 2, n - 1, n]:
        got = kth_smallest(df, "x", k, accuracy=100)
        assert got == _brute_kth(values, k), k
    assert kth_smallest(df, "x", 0) is None and kth_smallest(df, "x", n + 1) is None


def test_lower_median_and_quantiles(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["10", "20", "30", "40"]] + [(None,)], "p decimal(18,2)")
    assert lower_median(df, "p") == Decimal("20.00")
    assert interpolated_quantiles(df, "p", [0.25, 0.5, 0.75]) == [17.5, 25.0, 32.5]
    odd = spark.createDataFrame([(Decimal(v),) for v in ["1", "5", "5"]], "p decimal(18,2)")
    assert lower_median(odd, "p") == Decimal("5.00")
    empty = spark.createDataFrame([(None,)], "p decimal(18,2)")
    assert lower_median(empty, "p") is None
    assert interpolated_quantiles(empty, "p", [0.5]) == [None]


def test_quantiles_against_numpy_when_narrowing(spark, monkeypatch):
    np = pytest.importorskip("numpy")
    monkeypatch.setattr(ranks, "SKETCH_ACCURACY", 50)
    rnd = random.Random(7)
    values = [rnd.gauss(0, 100) for _ in range(2001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = interpolated_quantiles(df, "x", [0.1, 0.25, 0.5, 0.9])
    want = np.quantile(np.array(values), [0.1, 0.25, 0.5, 0.9])
    assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got, want))


def test_fill_from_group(spark):
    rows = [(1, "P1", None), (2, "P1", "B"), (3, "P1", "A"), (4, "P2", None), (5, None, None), (6, "P3", "C")]
    df = spark.createDataFrame(rows, "id int, parcel string, addr string")
    got = {r.id: r.addr for r in fill_from_group(df, "parcel", "addr", "id").collect()}
    assert got == {1: "B", 2: "B", 3: "A", 4: None, 5: None, 6: "C"}


def _sales(spark, rows):
    schema = "unique_id long, parcel_id string, property_address string, sale_price decimal(18,2), " \
             "sale_date string, legal_reference string, sold_as_vacant string"
    return spark.createDataFrame(rows, schema)


def test_duplicates_partition_the_input(spark):
    rows = [
        (1, "P", "A", Decimal("1"), "2013-01-01", "L", "Y"),
        (2, "P", "A", Decimal("1"), "2013-01-01", "L", "n"),
        (3, "P", "A", Decimal("1"), "January 1, 2013", "L", " Yes"),
        (4, "P", None, None, None, "L", None),
        (5, "P", None, None, None, "L", "N "),
        (6, "Q", "A", Decimal("1"), "2013-01-01", "L", "y"),
    ]
    df = _sales(spark, rows)
    dup = {r.unique_id: r.row_num for r in find_duplicates(df).collect()}
    keep = {r.unique_id for r in drop_duplicates(df).collect()}
    assert dup == {2: 2, 5: 2}
    assert keep == {1, 3, 4, 6}
    assert keep.isdisjoint(dup) and keep | set(dup) == set(range(1, 7))
    again = {r.unique_id for r in drop_duplicates(drop_duplicates(df)).collect()}
    assert again == keep


def test_recode_is_idempotent(spark):
    rows = [(i, "P", None, None, None, "L", f) for i, f in enumerate(["Y", "y", "N ", "no", " Yes", None, "Yes"])]
    df = _sales(spark, rows)
    once = [r.sold_as_vacant for r in recode_vacant(df).orderBy("unique_id").collect()]
    twice = [r.sold_as_vacant for r in recode_vacant(recode_vacant(df)).orderBy("unique_id").collect()]
    assert once == ["Yes", "Yes", "No", "no", " Yes", None, "Yes"] and twice == once


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(i, f"P{i % 7}", None if i % 5 == 0 else f"ADDR {i % 3}", Decimal(i % 4), "2013-01-01", "L", "Y")
            for i in range(200)]
    df = _sales(spark, rows)
    a = sorted(r.unique_id for r in drop_duplicates(df).collect())
    b = sorted(r.unique_id for r in drop_duplicates(df.repartition(13)).collect())
    assert a == b
    c = sorted(tuple(r) for r in fill_from_group(df, "parcel_id", "property_address", "unique_id").collect())
    d = sorted(tuple(r) for r in fill_from_group(df.repartition(5), "parcel_id", "property_address",
                                                 "unique_id").collect())
    assert c == d


def test_numbering_spreads_a_hot_group(spark):
    # One group holds most rows; keys include nulls.
    rows = [(i, "HOT" if i % 10 else None if i % 20 == 0 else f"K{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k string").repartition(7)
    got = {r.id: r.row_num for r in number_within_group(df, ["k"], "id").collect()}
    want = {}
    seen = {}
    for i, k in sorted(rows):
        seen[k] = seen.get(k, 0) + 1
        want[i] = seen[k]
    assert got == want


def test_fill_and_impute_keep_rows_and_known_values(spark, data_dir):
    sales = read_table(spark, os.path.join(data_dir, "odd"), "housing_sales")
    before = {r.unique_id: (r.property_address, r.sale_price) for r in sales.collect()}
    filled = {r.unique_id: r.property_address for r in fill_address(sales).collect()}
    imputed = {r.unique_id: r.sale_price for r in impute_price(sales).collect()}
    assert set(filled) == set(before) == set(imputed)
    assert fill_address(sales).count() == sales.count() == impute_price(sales).count()
    for k, (addr, price) in before.items():
        if addr is not None:
            assert filled[k] == addr
        if price is not None:
            assert imputed[k] == price
    assert any(before[k][0] is None and filled[k] is not None for k in before)
    assert all(v is not None for v in imputed.values())


def test_mean_money_rounds_half_away_from_zero(spark):
    rows = [("a", Decimal(v)) for v in ["0.01", "0.00"]] + [("b", Decimal(v)) for v in ["-0.01", "0.00"]] + \
        [("c", Decimal(v)) for v in ["1.00", "1.01", "1.01"]] + [("d", None)]
    df = spark.createDataFrame(rows, "g string, m decimal(18,2)")
    got = {r.g: r.avg for r in df.groupBy("g").agg(mean_money("m").alias("avg")).collect()}
    assert got == {"a": Decimal("0.01"), "b": Decimal("-0.01"), "c": Decimal("1.01"), "d": None}


def test_house_account_counts_for_films_rented_together(spark):
    """Customer 1 rented every film: it adds to pairs of others but makes none alone."""
    rented = {1: [1, 2, 3, 4], 2: [1, 2], 3: [1, 2], 4: [2, 3]}
    rows = [(c * 10 + f, None, f, c, None, 1, None) for c, films_ in rented.items() for f in films_]
    rental = spark.createDataFrame(rows, SCHEMAS["rental"])
    inventory = spark.createDataFrame([(f, f, 1, None) for f in range(1, 5)], SCHEMAS["inventory"])
    got = {tuple(r) for r in films.rented_together(rental, inventory).collect()}
    assert got == {(1, 1, 2, 3), (2, 1, 1, 3), (2, 2, 3, 2), (3, 1, 2, 2)}
    three = {tuple(r) for r in films.rented_together(rental, inventory, at_least=3).collect()}
    assert three == {(1, 1, 2, 3), (2, 1, 1, 3)}
