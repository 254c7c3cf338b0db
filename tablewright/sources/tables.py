"""Input tables of the four workloads, each with its declared schema.

Reading with a declared schema skips footer-based inference (which touches
every file on a large table) and fails fast when a column changes type.
Tables are parquet files named ``<table>.parquet`` below a base folder; a
folder of part files with that name works the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column lists of every input table, as "name type" DDL.
_DDL = {
    "covid_deaths": (
        "iso_code string, continent string, location string, date timestamp_ntz, "
        "population double, total_cases double, new_cases double, "
        "total_deaths string, new_deaths string, reported_at timestamp_ntz"
    ),
    "covid_vaccinations": (
        "iso_code string, continent string, location string, date timestamp_ntz, "
        "population double, total_vaccinations string, people_vaccinated string, "
        "new_vaccinations string, reported_at timestamp_ntz"
    ),
    "housing_sales": (
        "unique_id bigint, parcel_id string, land_use string, property_address string, "
        "sale_date string, sale_price decimal(18,2), legal_reference string, "
        "sold_as_vacant string, owner_name string, owner_address string, acreage double, "
        "tax_district string, land_value bigint, building_value bigint, total_value bigint, "
        "year_built int, bedrooms int, full_bath int, half_bath int"
    ),
    "film": (
        "film_id bigint, title string, description string, release_year int, "
        "language_id int, rental_duration int, rental_rate decimal(18,2), length int, "
        "replacement_cost decimal(18,2), rating string, special_features array<string>, "
        "last_update timestamp_ntz"
    ),
    "inventory": "inventory_id bigint, film_id bigint, store_id int, last_update timestamp_ntz",
    "film_customer": (
        "customer_id bigint, store_id int, first_name string, last_name string, email string, "
        "active int, create_date timestamp_ntz, address_id bigint, address string, "
        "address2 string, district string, city string, country string, postal_code string, "
        "phone string"
    ),
    "address": (
        "address_id bigint, address string, address2 string, district string, city string, "
        "country string, postal_code string, phone string"
    ),
    "actor": "actor_id bigint, first_name string, last_name string",
    "staff": "staff_id bigint, first_name string, last_name string",
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, "
        "amount decimal(18,2), payment_date timestamp_ntz, last_update timestamp_ntz"
    ),
    "flights": (
        "flight_id bigint, flight_no string, scheduled_departure timestamp_ntz, "
        "scheduled_arrival timestamp_ntz, departure_airport string, arrival_airport string, "
        "status string, aircraft_code string, actual_departure timestamp_ntz, "
        "actual_arrival timestamp_ntz"
    ),
    "ticket_flights": (
        "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(18,2), "
        "sale_date timestamp_ntz"
    ),
    "boarding_passes": (
        "ticket_no string, flight_id bigint, boarding_no int, seat_no string, "
        "passenger_name string"
    ),
    "seats": "aircraft_code string, fare_conditions string, capacity int",
}

# Schemas as DDL strings, which every reader and ``createDataFrame`` accepts.
SCHEMAS: dict[str, str] = dict(_DDL)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table below ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one input table as a stream of arriving files, oldest first.

    By default each micro-batch takes every file that arrived since the last
    one; ``files_per_batch`` caps that number.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        # A table stored as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)
