"""Hand-built cases in which a rounded, repeated or missing value once changed a result."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tablewright.plans import films, flights, housing
from tablewright.sources.tables import SCHEMAS
from tablewright.streaming import jobs as streams


def test_a_mean_just_below_a_cent(spark):
    costs = spark.range(30_000).selectExpr(
        "id AS payment_id", "CAST(if(id = 0, 0.99, 1.00) AS decimal(18,2)) AS amount", "'T' AS title")
    assert films.above_average_payments(costs).count() == 29_999
    assert films.above_average_cost(costs.withColumnRenamed("amount", "replacement_cost")).count() == 29_999


def test_a_sale_entered_in_three_spellings_counts_once(spark):
    spellings = ["April 9, 2013", "2013-04-09", "2013-04-09 14:30:00"]
    rows = [(i, "P", "A", Decimal(5), d, "L") for i, d in enumerate(spellings)]
    sales = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string, "
                                        "sale_price decimal(18,2), sale_date string, legal_reference string")
    assert [tuple(r)[:2] for r in housing.price_trend(sales).collect()] == [("2013-04", 1)]


def test_boarding_check_outcomes(spark):
    passes = [("t", n, 1) for n in range(5)]
    status = [(0, "Arrived"), (1, "Arrived"), (2, "Delayed"), (3, None)]
    got = flights.check_boarding(
        spark.createDataFrame(passes, "ticket_no string, flight_id long, boarding_no int"),
        spark.createDataFrame(status, "flight_id long, status string"),
        spark.createDataFrame([("t", n) for n in (0, 2, 3, 4)], "ticket_no string, flight_id long"),
    )
    assert {r.flight_id: r.reason for r in got.collect()} == {
        0: None, 1: "no_ticket_leg", 2: "not_flown", 3: "not_flown", 4: "unknown_flight"}


def test_district_revenue_type(spark, data_dir):
    got = films.films_district_revenue(spark, os.path.join(data_dir, "sf0.001"))
    assert dict(got.dtypes)["total_payments"] == "decimal(28,2)"


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_a_payment_that_changes_month_stays_one_row(spark, tmp_path, files_per_batch):
    january, february = dt.datetime(2020, 1, 31), dt.datetime(2020, 2, 1)
    base, root = f"file:{tmp_path}/in", f"file:{tmp_path}/out"
    spark.createDataFrame([], SCHEMAS["film_customer"]).unionByName(
        spark.createDataFrame([(1,)], "customer_id long"), allowMissingColumns=True,
    ).write.parquet(f"{base}/film_customer.parquet")
    spark.createDataFrame([], SCHEMAS["rental"]).write.parquet(f"{base}/rental.parquet")
    for day in (january, february):
        row = (7, 1, 1, None, Decimal("5.00"), day, day)
        spark.createDataFrame([row], SCHEMAS["payment"]).coalesce(1).write.mode("append").parquet(f"{base}/payment.parquet")
    for _ in range(2):
        got = streams.load_payments(spark, base, root, files_per_batch)
        assert [(r.payment_id, r.payment_date) for r in got.collect()] == [(7, february)]


def test_half_of_all_rows_with_one_price_spread_over_files(spark, tmp_path):
    sales = spark.range(20_000).selectExpr("id AS unique_id", "if(id % 2 = 0, 0, id) AS price")
    from tablewright.operators.layout import write_range_clustered

    write_range_clustered(sales, f"file:{tmp_path}/copy", ["price"], files=8, spread=["unique_id"])
    rows = spark.read.parquet(f"file:{tmp_path}/copy").groupBy("_metadata.file_path").count().collect()
    assert max(r["count"] for r in rows) < 5000
