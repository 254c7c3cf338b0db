"""Date logic does not depend on the session time zone (all times are zone-free)."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tests.jobs import jobs_with_sql

DATED = [
    "covid_weekly_cases_stream", "covid_rolling_vaccinations", "films_best_staff_day",
    "films_customer_daily_average", "films_customers_paid_on", "films_rentals_on_day",
    "films_payment_band_count", "films_average_daily_revenue", "films_first_payment_on",
    "films_consecutive_rental_gap", "films_daily_revenue_stream", "flights_monthly_sales",
    "flights_in_air", "films_stock_outs", "films_payment_before_rental", "housing_comparable_sales", "covid_waves",
    "flights_average_duration", "housing_standardize_date", "housing_clean",
]


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", DATED)
def test_dates_in_another_zone(spark, data_dir, far_zone, name):
    base = os.path.join(data_dir, "sf0.001")
    job, sql = jobs_with_sql()[name]
    assert_same(job(spark, base), duck(base), sql)
