"""Film-rental reporting: catalogue, stock, customers, rentals and payments.

Payments can arrive twice (an exact repeat with the same ``payment_id``);
every job that sums or counts payments treats those rows as one payment.
Filters are applied before that de-duplication so that only the rows a job
needs are shuffled.  Fact tables are always aggregated before they are joined
to dimension tables, and joins are left to adaptive execution, which
broadcasts a side only when its measured size is under the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import elapsed, full_name, mean_money, percent_of, same_text_ci, timestamp_literal
from tablewright.operators import extreme_rows, latest_before, running_totals
from tablewright.sources import read_table

PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date", "last_update"]


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def unique_payments(payment: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per payment id (repeated rows are copies), after an optional filter."""
    if where is not None:
        payment = payment.where(where)
    return payment.dropDuplicates(["payment_id"])


def _above_mean(df: DataFrame, column: str) -> Column:
    """Whether ``column`` exceeds its exact mean in ``df``; a mean of decimals would be rounded."""
    total, count = df.agg(F.sum(column)).scalar(), df.agg(F.count(column)).scalar()
    return F.col(column) * count > total


def customer_totals_frame(payment: DataFrame) -> DataFrame:
    """customer_id, total: the sum of each paying customer's payments, refunds included."""
    return unique_payments(payment).groupBy("customer_id").agg(F.sum("amount").alias("total"))


def _day(c: str) -> Column:
    return F.to_date(F.col(c))


def _whole_days(c: str, start: str, end: str) -> Column:
    """``c`` falls on a calendar day from ``start`` to ``end``, written as a range the scan can use."""
    return (F.col(c) >= timestamp_literal(f"{start} 00:00:00")) & (
        F.col(c) < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    )


# DuckDB: one row per payment id.
_PAY = "pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)"


def _round_mean_sql(total: str, n: str) -> str:
    """Exact mean of money rounded half away from zero to cents, for DuckDB."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (
        f"CAST(sign({cents}) * floor((2 * abs({cents}) + ({n})) / (2 * ({n}))) / 100 AS DECIMAL(18,2))"
    )


# ---------------------------------------------------------------- catalogue


def districts(customers: DataFrame) -> DataFrame:
    """Distinct districts of customer addresses, ascending (null first)."""
    return customers.select("district").distinct().orderBy(F.asc_nulls_first("district"))


def films_districts(spark, base):
    return districts(_t(spark, base, "film_customer"))


DISTRICTS_SQL = "SELECT DISTINCT district FROM film_customer"


def latest_rental(rental: DataFrame) -> DataFrame:
    """The latest rental time; no row for an empty table."""
    return rental.agg(F.max("rental_date").alias("rental_date")).where(F.col("rental_date").isNotNull())


def films_latest_rental(spark, base):
    return latest_rental(_t(spark, base, "rental"))


LATEST_RENTAL_SQL = "SELECT max(rental_date) AS rental_date FROM rental HAVING count(*) > 0"


def count_films(film: DataFrame) -> DataFrame:
    """Number of films in the catalogue (non-null ids)."""
    return film.agg(F.count("film_id").alias("total_films"))


def films_count(spark, base):
    return count_films(_t(spark, base, "film"))


COUNT_SQL = "SELECT count(film_id) AS total_films FROM film"


def distinct_last_names(customers: DataFrame) -> DataFrame:
    """Number of distinct customer surnames, compared exactly as stored."""
    return customers.agg(F.count_distinct("last_name").alias("distinct_last_names"))


def films_distinct_last_names(spark, base):
    return distinct_last_names(_t(spark, base, "film_customer"))


DISTINCT_LAST_NAMES_SQL = "SELECT count(DISTINCT last_name) AS distinct_last_names FROM film_customer"


def pattern_count(film: DataFrame, description: str = "%Saga%", titles=("A%", "%R")) -> DataFrame:
    """Films whose description matches and whose title matches either pattern (any case)."""
    title_ok = F.lit(False)
    for t in titles:
        title_ok = title_ok | F.col("title").ilike(t)
    return film.where(F.col("description").ilike(description) & title_ok).agg(
        F.count(F.lit(1)).alias("no_of_movies")
    )


def films_pattern_count(spark, base):
    return pattern_count(_t(spark, base, "film"))


PATTERN_COUNT_SQL = """
SELECT count(*) AS no_of_movies FROM film
WHERE description ILIKE '%Saga%' AND (title ILIKE 'A%' OR title ILIKE '%R')
"""


def customer_search(customers: DataFrame, patterns=("%ER%", "_A%")) -> DataFrame:
    """Customers whose first name matches every pattern (any case), by surname descending."""
    cond = F.lit(True)
    for p in patterns:
        cond = cond & F.col("first_name").ilike(p)
    return customers.where(cond).orderBy(F.desc_nulls_last("last_name"))


def films_customer_search(spark, base):
    return customer_search(_t(spark, base, "film_customer"))


CUSTOMER_SEARCH_SQL = "SELECT * FROM film_customer WHERE first_name ILIKE '%ER%' AND first_name ILIKE '_A%'"


def replacement_stats(film: DataFrame) -> DataFrame:
    """Minimum, maximum, mean (rounded to cents) and total replacement cost."""
    c = "replacement_cost"
    return film.agg(
        F.min(c).alias("min_replacement_cost"),
        F.max(c).alias("max_replacement_cost"),
        mean_money(c).alias("avg_replacement_cost"),
        F.sum(c).alias("total_replacement_cost"),
    )


def films_replacement_stats(spark, base):
    return replacement_stats(_t(spark, base, "film"))


REPLACEMENT_STATS_SQL = f"""
SELECT min(replacement_cost) AS min_replacement_cost, max(replacement_cost) AS max_replacement_cost,
       CASE WHEN count(replacement_cost) > 0
            THEN {_round_mean_sql('sum(replacement_cost)', 'count(replacement_cost)')} END AS avg_replacement_cost,
       sum(replacement_cost) AS total_replacement_cost
FROM film
"""


def rating_counts(film: DataFrame) -> DataFrame:
    """Films per rating (exact text, null its own group), most first."""
    return film.groupBy("rating").agg(F.count("film_id").alias("total_films")).orderBy(F.desc("total_films"))


def films_rating_counts(spark, base):
    return rating_counts(_t(spark, base, "film"))


RATING_COUNTS_SQL = "SELECT rating, count(film_id) AS total_films FROM film GROUP BY rating"


def average_rental_duration(film: DataFrame) -> DataFrame:
    """Unrounded mean rental duration of the catalogue, in days."""
    return film.agg(F.avg(F.col("rental_duration").cast("double")).alias("avg_rental_duration"))


def films_average_rental_duration(spark, base):
    return average_rental_duration(_t(spark, base, "film"))


AVERAGE_RENTAL_DURATION_SQL = "SELECT avg(CAST(rental_duration AS DOUBLE)) AS avg_rental_duration FROM film"


def above_average_cost(film: DataFrame) -> DataFrame:
    """Films costing more than the exact catalogue mean."""
    return film.where(_above_mean(film, "replacement_cost")).select("title", "replacement_cost")


def films_above_average_cost(spark, base):
    return above_average_cost(_t(spark, base, "film"))


ABOVE_AVERAGE_COST_SQL = """
WITH m AS (SELECT sum(replacement_cost) AS total, count(replacement_cost) AS n FROM film)
SELECT title, replacement_cost FROM film, m WHERE replacement_cost * n > total
"""


def cheapest_per_rating(film: DataFrame) -> DataFrame:
    """Films with the lowest cost within their rating (exact text), ties kept."""
    return extreme_rows(film, ["rating"], "replacement_cost", largest=False).select(
        "title", "film_id", "replacement_cost", "rating"
    )


def films_cheapest_per_rating(spark, base):
    return cheapest_per_rating(_t(spark, base, "film"))


CHEAPEST_PER_RATING_SQL = """
SELECT title, film_id, replacement_cost, rating FROM film f
WHERE replacement_cost = (SELECT min(replacement_cost) FROM film g WHERE g.rating = f.rating)
"""


def long_descriptions(film: DataFrame, above: int = 200) -> DataFrame:
    """Films whose description is longer than ``above`` bytes of UTF-8."""
    n = F.octet_length("description")
    return film.where(n > above).select("title", n.alias("description_length"))


def films_long_descriptions(spark, base):
    return long_descriptions(_t(spark, base, "film"))


LONG_DESCRIPTIONS_SQL = """
SELECT title, CAST(octet_length(encode(description)) AS INTEGER) AS description_length FROM film
WHERE octet_length(encode(description)) > 200
"""

# ---------------------------------------------------------------- stock


def well_stocked(film: DataFrame, inventory: DataFrame, store_id: int = 2, above: int = 3) -> DataFrame:
    """Films with more than ``above`` copies in a store."""
    stocked = (
        inventory.where(F.col("store_id") == store_id)
        .groupBy("film_id")
        .count()
        .where(F.col("count") > above)
    )
    return film.join(stocked, "film_id", "left_semi")


def films_well_stocked(spark, base):
    return well_stocked(_t(spark, base, "film"), _t(spark, base, "inventory"))


WELL_STOCKED_SQL = """
SELECT * FROM film WHERE film_id IN (
  SELECT film_id FROM inventory WHERE store_id = 2 GROUP BY film_id HAVING count(*) > 3)
"""


def inventory_counts(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Copies per film id, 0 for films without a copy."""
    copies = inventory.groupBy("film_id").agg(F.count("inventory_id").alias("inventory_count"))
    return film.join(copies, "film_id", "left").select(
        "title", F.coalesce("inventory_count", F.lit(0)).alias("inventory_count")
    )


def films_inventory_counts(spark, base):
    return inventory_counts(_t(spark, base, "film"), _t(spark, base, "inventory"))


INVENTORY_COUNTS_SQL = """
SELECT f.title, count(i.inventory_id) AS inventory_count
FROM film f LEFT JOIN inventory i ON f.film_id = i.film_id GROUP BY f.film_id, f.title
"""


def most_rented(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """The most rented title (films sharing a title merged); ties to the smallest title.

    Rentals are counted per copy before any join, so the largest table is
    reduced to one row per copy inside each map task.
    """
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id").agg(
        F.sum("n").alias("n")
    )
    per_title = per_film.join(film.select("film_id", "title"), "film_id").groupBy("title").agg(
        F.sum("n").alias("rental_count")
    )
    return per_title.orderBy(F.desc("rental_count"), F.asc("title")).limit(1)


def films_most_rented(spark, base):
    return most_rented(_t(spark, base, "film"), _t(spark, base, "inventory"), _t(spark, base, "rental"))


MOST_RENTED_SQL = """
SELECT f.title, count(*) AS rental_count
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
GROUP BY f.title ORDER BY rental_count DESC, f.title LIMIT 1
"""

# ---------------------------------------------------------------- customers and addresses


def district_customers(customers: DataFrame, district: str = "Texas") -> DataFrame:
    """Customers in a district (any letter case), with address and phone."""
    return customers.where(same_text_ci("district", district)).select(
        "address_id", "address", "district", "first_name", "last_name", "phone"
    )


def films_district_customers(spark, base):
    return district_customers(_t(spark, base, "film_customer"))


DISTRICT_CUSTOMERS_SQL = """
SELECT address_id, address, district, first_name, last_name, phone FROM film_customer
WHERE lower(district) = 'texas'
"""

ADDRESS_COLUMNS = ["address_id", "address", "address2", "district", "city", "country", "postal_code", "phone"]


def orphan_addresses(addresses: DataFrame, customers: DataFrame) -> DataFrame:
    """Address records whose id no customer has, as stored."""
    return addresses.join(customers.select("address_id"), "address_id", "left_anti").select(*ADDRESS_COLUMNS)


def films_orphan_addresses(spark, base):
    return orphan_addresses(_t(spark, base, "address"), _t(spark, base, "film_customer"))


ORPHAN_ADDRESSES_SQL = "SELECT * FROM address WHERE address_id NOT IN (SELECT address_id FROM film_customer)"


def country_contacts(customers: DataFrame, name: str = "Brazil") -> DataFrame:
    """Contact details of customers in a country (any letter case)."""
    return customers.where(same_text_ci("country", name)).select(
        "first_name", "last_name", "email", "country", "district", "address"
    )


def films_country_contacts(spark, base):
    return country_contacts(_t(spark, base, "film_customer"))


COUNTRY_CONTACTS_SQL = """
SELECT first_name, last_name, email, country, district, address FROM film_customer WHERE lower(country) = 'brazil'
"""


def all_names(customers: DataFrame, actors: DataFrame, staff: DataFrame) -> DataFrame:
    """Distinct (first, last) names tagged by origin, by origin descending.

    Staff first names are upper-cased; actor and customer names are kept as stored.
    """
    tagged = [
        people.select("first_name", "last_name", F.lit(origin).alias("origin"))
        for people, origin in (
            (customers, "customer"), (actors, "actor"), (staff.withColumn("first_name", F.upper("first_name")), "staff"))
    ]
    return tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).distinct().orderBy(F.desc("origin"))


def films_all_names(spark, base):
    return all_names(_t(spark, base, "film_customer"), _t(spark, base, "actor"), _t(spark, base, "staff"))


ALL_NAMES_SQL = """
SELECT first_name, last_name, 'actor' AS origin FROM actor
UNION SELECT first_name, last_name, 'customer' FROM film_customer
UNION SELECT upper(first_name), last_name, 'staff' FROM staff
"""


def customer_addresses(customers: DataFrame) -> DataFrame:
    """Customers with street address and district, by full name (null first)."""
    return customers.select(full_name().alias("full_name"), "address", "district").orderBy(
        F.asc_nulls_first("full_name")
    )


def films_customer_addresses(spark, base):
    return customer_addresses(_t(spark, base, "film_customer"))


CUSTOMER_ADDRESSES_SQL = "SELECT first_name || ' ' || last_name AS full_name, address, district FROM film_customer"

# ---------------------------------------------------------------- payments


def payment_band_count(payment: DataFrame, low: str = "3.99", high: str = "7.99",
                       start: str = "2020-05-01", end: str = "2020-05-02") -> DataFrame:
    """Payments of zero or within [low, high], between two midnights inclusive."""
    amount = F.col("amount")
    cond = ((amount == 0) | amount.between(F.lit(low).cast("decimal(18,2)"), F.lit(high).cast("decimal(18,2)"))) & F.col(
        "payment_date"
    ).between(timestamp_literal(f"{start} 00:00:00"), timestamp_literal(f"{end} 00:00:00"))
    return unique_payments(payment, cond).agg(F.count(F.lit(1)).alias("payment_count"))


def films_payment_band_count(spark, base):
    return payment_band_count(_t(spark, base, "payment"))


PAYMENT_BAND_COUNT_SQL = f"""
WITH {_PAY}
SELECT count(*) AS payment_count FROM pay
WHERE (amount = 0 OR amount BETWEEN 3.99 AND 7.99)
  AND payment_date BETWEEN TIMESTAMP '2020-05-01 00:00:00' AND TIMESTAMP '2020-05-02 00:00:00'
"""


def staff_payment_counts(payment: DataFrame) -> DataFrame:
    """Payments with an amount taken by each staff member (null its own group), most first."""
    return (
        unique_payments(payment).groupBy("staff_id").agg(F.count("amount").alias("total_payments"))
        .orderBy(F.desc("total_payments"))
    )


def films_staff_payment_counts(spark, base):
    return staff_payment_counts(_t(spark, base, "payment"))


STAFF_PAYMENT_COUNTS_SQL = f"WITH {_PAY} SELECT staff_id, count(amount) AS total_payments FROM pay GROUP BY staff_id"


def staff_payment_totals(payment: DataFrame) -> DataFrame:
    """Total amount taken by each staff member, refunds included, largest first."""
    return (
        unique_payments(payment).groupBy("staff_id").agg(F.sum("amount").alias("total_payment_amount"))
        .orderBy(F.desc("total_payment_amount"))
    )


def films_staff_payment_totals(spark, base):
    return staff_payment_totals(_t(spark, base, "payment"))


STAFF_PAYMENT_TOTALS_SQL = f"WITH {_PAY} SELECT staff_id, sum(amount) AS total_payment_amount FROM pay GROUP BY staff_id"


def best_staff_day(payment: DataFrame) -> DataFrame:
    """The staff member and day with the highest takings (zero payments left out)."""
    return (
        unique_payments(payment, F.col("amount") != 0)
        .groupBy("staff_id", _day("payment_date").alias("sale_date"))
        .agg(F.sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("total_transactions"))
        .orderBy(F.desc("total_sales"), F.asc_nulls_first("staff_id"), F.asc("sale_date"))
        .limit(1)
    )


def films_best_staff_day(spark, base):
    return best_staff_day(_t(spark, base, "payment"))


BEST_STAFF_DAY_SQL = f"""
WITH {_PAY}
SELECT staff_id, CAST(payment_date AS DATE) AS sale_date, sum(amount) AS total_sales, count(*) AS total_transactions
FROM pay WHERE amount <> 0 GROUP BY 1, 2 ORDER BY total_sales DESC, staff_id ASC NULLS FIRST, sale_date LIMIT 1
"""


def customer_daily_average(payment: DataFrame, start: str = "2020-04-28", end: str = "2020-04-30") -> DataFrame:
    """Mean payment per customer and day over whole days, for customer-days with several payments."""
    return (
        unique_payments(payment, _whole_days("payment_date", start, end))
        .groupBy("customer_id", _day("payment_date").alias("payment_date"))
        .agg(mean_money("amount").alias("avg_payment_amount"), F.count(F.lit(1)).alias("payment_count"))
        .where(F.col("payment_count") > 1)
        .orderBy(F.desc("avg_payment_amount"))
    )


def films_customer_daily_average(spark, base):
    return customer_daily_average(_t(spark, base, "payment"))


CUSTOMER_DAILY_AVERAGE_SQL = f"""
WITH {_PAY}
SELECT customer_id, CAST(payment_date AS DATE) AS payment_date,
       {_round_mean_sql('sum(amount)', 'count(*)')} AS avg_payment_amount, count(*) AS payment_count
FROM pay WHERE CAST(payment_date AS DATE) BETWEEN DATE '2020-04-28' AND DATE '2020-04-30'
GROUP BY 1, 2 HAVING count(*) > 1
"""


def above_average_payments(payment: DataFrame) -> DataFrame:
    """Payments larger than the exact mean payment."""
    pays = unique_payments(payment)
    return pays.where(_above_mean(pays, "amount"))


def films_above_average_payments(spark, base):
    return above_average_payments(_t(spark, base, "payment"))


ABOVE_AVERAGE_PAYMENTS_SQL = f"""
WITH {_PAY}, m AS (SELECT sum(amount) AS total, count(amount) AS n FROM pay)
SELECT pay.* FROM pay, m WHERE amount * n > total
"""


def payments_by_name(payment: DataFrame, customers: DataFrame, pattern: str = "A%") -> DataFrame:
    """Payments by customers whose first name matches ``pattern`` (any case)."""
    named = customers.where(F.col("first_name").ilike(pattern)).select("customer_id")
    return unique_payments(payment.join(named, "customer_id", "left_semi")).select(*PAYMENT_COLUMNS)


def films_payments_by_name(spark, base):
    return payments_by_name(_t(spark, base, "payment"), _t(spark, base, "film_customer"))


PAYMENTS_BY_NAME_SQL = f"""
WITH {_PAY}
SELECT * FROM pay WHERE customer_id IN (SELECT customer_id FROM film_customer WHERE first_name ILIKE 'A%')
"""


def customers_paid_on(customers: DataFrame, payment: DataFrame, day: str = "2020-01-25") -> DataFrame:
    """Names of customers with at least one payment on ``day``, once per customer."""
    paid = payment.where(_whole_days("payment_date", day, day)).select("customer_id").distinct()
    return customers.join(paid, "customer_id", "left_semi").select("first_name", "last_name")


def films_customers_paid_on(spark, base):
    return customers_paid_on(_t(spark, base, "film_customer"), _t(spark, base, "payment"))


CUSTOMERS_PAID_ON_SQL = """
SELECT first_name, last_name FROM film_customer
WHERE customer_id IN (SELECT customer_id FROM payment WHERE CAST(payment_date AS DATE) = DATE '2020-01-25')
"""


def district_big_spenders(customers: DataFrame, payment: DataFrame, above: float = 100,
                          district: str = "California") -> DataFrame:
    """Customers of a district whose lifetime payments exceed ``above``."""
    big = customer_totals_frame(payment).where(F.col("total") > above).select("customer_id")
    return (
        customers.where(same_text_ci("district", district))
        .join(big, "customer_id", "left_semi")
        .select("first_name", "email")
    )


def films_district_big_spenders(spark, base):
    return district_big_spenders(_t(spark, base, "film_customer"), _t(spark, base, "payment"))


DISTRICT_BIG_SPENDERS_SQL = f"""
WITH {_PAY}
SELECT first_name, email FROM film_customer
WHERE lower(district) = 'california'
  AND customer_id IN (SELECT customer_id FROM pay GROUP BY customer_id HAVING sum(amount) > 100)
"""


def average_lifetime_spend(payment: DataFrame) -> DataFrame:
    """Mean of paying customers' totals, rounded to cents."""
    return customer_totals_frame(payment).agg(mean_money("total").alias("avg_lifetime_spent"))


def films_average_lifetime_spend(spark, base):
    return average_lifetime_spend(_t(spark, base, "payment"))


AVERAGE_LIFETIME_SPEND_SQL = f"""
WITH {_PAY}, t AS (SELECT customer_id, sum(amount) AS total FROM pay GROUP BY customer_id)
SELECT {_round_mean_sql('sum(total)', 'count(total)')} AS avg_lifetime_spent FROM t
"""


def average_daily_revenue(payment: DataFrame) -> DataFrame:
    """Mean revenue of the days that have payments, rounded to cents."""
    days = unique_payments(payment).groupBy(_day("payment_date").alias("day")).agg(F.sum("amount").alias("total"))
    return days.agg(mean_money("total").alias("daily_rev_avg"))


def films_average_daily_revenue(spark, base):
    return average_daily_revenue(_t(spark, base, "payment"))


AVERAGE_DAILY_REVENUE_SQL = f"""
WITH {_PAY}, t AS (SELECT CAST(payment_date AS DATE) AS d, sum(amount) AS total FROM pay GROUP BY 1)
SELECT {_round_mean_sql('sum(total)', 'count(total)')} AS daily_rev_avg FROM t
"""


def payments_with_average(payment: DataFrame) -> DataFrame:
    """Every payment next to the overall mean payment, rounded to cents."""
    pays = unique_payments(payment)
    mean = pays.agg(mean_money("amount")).scalar()
    return pays.withColumn("avg_payment_amount", F.lit(mean).cast("decimal(18,2)"))


def films_payments_with_average(spark, base):
    return payments_with_average(_t(spark, base, "payment"))


PAYMENTS_WITH_AVERAGE_SQL = f"""
WITH {_PAY}, m AS (SELECT {_round_mean_sql('sum(amount)', 'count(amount)')} AS a FROM pay)
SELECT pay.*, m.a AS avg_payment_amount FROM pay, m
"""


def difference_from_max(payment: DataFrame) -> DataFrame:
    """Every payment with the largest payment minus its amount."""
    pays = unique_payments(payment)
    top = payment.agg(F.max("amount")).scalar()
    return pays.withColumn("difference", F.lit(top).cast("decimal(18,2)") - F.col("amount"))


def films_difference_from_max(spark, base):
    return difference_from_max(_t(spark, base, "payment"))


DIFFERENCE_FROM_MAX_SQL = f"""
WITH {_PAY}
SELECT pay.*, (SELECT max(amount) FROM pay) - amount AS difference FROM pay
"""


def customer_max_payments(payment: DataFrame) -> DataFrame:
    """Each customer's largest payments, ties kept, by customer."""
    return unique_payments(extreme_rows(payment, ["customer_id"], "amount")).orderBy("customer_id")


def films_customer_max_payments(spark, base):
    return customer_max_payments(_t(spark, base, "payment"))


CUSTOMER_MAX_PAYMENTS_SQL = f"""
WITH {_PAY}
SELECT * FROM pay p WHERE amount = (SELECT max(amount) FROM pay q WHERE q.customer_id = p.customer_id)
"""


def customer_totals(customers: DataFrame, payment: DataFrame) -> DataFrame:
    """Every customer's total payments (null without payments), largest first."""
    totals = customer_totals_frame(payment)
    return (
        customers.join(totals, "customer_id", "left")
        .select("customer_id", full_name().alias("full_name"), F.col("total").alias("total_payments"))
        .orderBy(F.desc_nulls_last("total_payments"))
    )


def films_customer_totals(spark, base):
    return customer_totals(_t(spark, base, "film_customer"), _t(spark, base, "payment"))


CUSTOMER_TOTALS_SQL = f"""
WITH {_PAY}, t AS (SELECT customer_id, sum(amount) AS total FROM pay GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, t.total AS total_payments
FROM film_customer c LEFT JOIN t ON c.customer_id = t.customer_id
"""


def customers_without_payments(customers: DataFrame, payment: DataFrame) -> DataFrame:
    """Customers who never paid, with their full name."""
    # Distinct ids are combined inside each map task, so a customer with a
    # large share of the payments sends one row per task, not all of them.
    payers = payment.select("customer_id").distinct()
    return customers.join(payers, "customer_id", "left_anti").select(
        "customer_id", full_name().alias("full_name")
    )


def films_customers_without_payments(spark, base):
    return customers_without_payments(_t(spark, base, "film_customer"), _t(spark, base, "payment"))


CUSTOMERS_WITHOUT_PAYMENTS_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name FROM film_customer
WHERE customer_id NOT IN (SELECT customer_id FROM payment WHERE customer_id IS NOT NULL)
"""


def district_revenue(payment: DataFrame, customers: DataFrame) -> DataFrame:
    """Total payments per customer district (known customers only), largest first."""
    totals = customer_totals_frame(payment)
    return (
        totals.join(customers.select("customer_id", "district"), "customer_id")
        .groupBy("district")
        .agg(F.sum("total").cast("decimal(28,2)").alias("total_payments"))
        .orderBy(F.desc("total_payments"))
    )


def films_district_revenue(spark, base):
    return district_revenue(_t(spark, base, "payment"), _t(spark, base, "film_customer"))


DISTRICT_REVENUE_SQL = f"""
WITH {_PAY}
SELECT c.district, sum(p.amount) AS total_payments FROM pay p JOIN film_customer c ON p.customer_id = c.customer_id
GROUP BY c.district
"""


def customer_history(film: DataFrame, inventory: DataFrame, rental: DataFrame, payment: DataFrame,
                     customer_id: int = 1) -> DataFrame:
    """Films a customer paid for, one row per payment, newest rental first."""
    pays = unique_payments(payment, F.col("customer_id") == customer_id).select("rental_id")
    return (
        pays.join(rental.select("rental_id", "rental_date", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id", "title"), "film_id")
        .select("title", "rental_date")
        .orderBy(F.desc("rental_date"))
    )


def films_customer_history(spark, base):
    return customer_history(
        _t(spark, base, "film"), _t(spark, base, "inventory"), _t(spark, base, "rental"), _t(spark, base, "payment")
    )


CUSTOMER_HISTORY_SQL = f"""
WITH {_PAY}
SELECT f.title, r.rental_date FROM pay p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
WHERE p.customer_id = 1
"""


def staff_high_value(payment: DataFrame, above: float = 50) -> DataFrame:
    """Payments above ``above`` taken by each staff member, most first."""
    return (
        unique_payments(payment, F.col("amount") > above)
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("high_value_payments"))
        .orderBy(F.desc("high_value_payments"))
    )


def films_staff_high_value(spark, base):
    return staff_high_value(_t(spark, base, "payment"))


STAFF_HIGH_VALUE_SQL = f"""
WITH {_PAY} SELECT staff_id, count(*) AS high_value_payments FROM pay WHERE amount > 50 GROUP BY staff_id
"""


def top_customers(customers: DataFrame, payment: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` known customers who paid the most; ties to the lower id."""
    totals = customer_totals_frame(payment)
    return (
        totals.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
        .select("customer_id", full_name().alias("full_name"), F.col("total").alias("total_rental_amount"))
        .orderBy(F.desc("total_rental_amount"), "customer_id")
        .limit(k)
    )


def films_top_customers(spark, base):
    return top_customers(_t(spark, base, "film_customer"), _t(spark, base, "payment"))


TOP_CUSTOMERS_SQL = f"""
WITH {_PAY}
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, sum(p.amount) AS total_rental_amount
FROM pay p JOIN film_customer c ON p.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name ORDER BY total_rental_amount DESC, c.customer_id LIMIT 5
"""


def first_payment_customers(customers: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per payment made at its customer's earliest payment time."""
    firsts = unique_payments(extreme_rows(payment.select("payment_id", "customer_id", "payment_date"), ["customer_id"],
                                          "payment_date", largest=False))
    return firsts.join(customers.select("customer_id", "first_name", "last_name"), "customer_id").select(
        "customer_id", full_name().alias("full_name")
    )


def films_first_payment_customers(spark, base):
    return first_payment_customers(_t(spark, base, "film_customer"), _t(spark, base, "payment"))


FIRST_PAYMENT_CUSTOMERS_SQL = f"""
WITH {_PAY}
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name
FROM pay p JOIN film_customer c ON p.customer_id = c.customer_id
WHERE p.payment_date = (SELECT min(payment_date) FROM pay q WHERE q.customer_id = p.customer_id)
"""


def first_payment_on(customers: DataFrame, payment: DataFrame, day: str = "2020-01-01") -> DataFrame:
    """Known customers whose first payment fell on ``day``."""
    firsts = payment.groupBy("customer_id").agg(F.min("payment_date").alias("first"))
    hit = firsts.where(_whole_days("first", day, day)).select("customer_id")
    return customers.join(hit, "customer_id", "left_semi").select("customer_id", full_name().alias("full_name"))


def films_first_payment_on(spark, base):
    return first_payment_on(_t(spark, base, "film_customer"), _t(spark, base, "payment"))


FIRST_PAYMENT_ON_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name FROM film_customer
WHERE customer_id IN (SELECT customer_id FROM payment GROUP BY customer_id
                      HAVING CAST(min(payment_date) AS DATE) = DATE '2020-01-01')
"""


def customer_summary(customers: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """One profile row per customer: rentals, payments, total paid, first payment, last rental."""
    rentals = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("last_rental")
    )
    pays = unique_payments(payment).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("total_paid"),
        F.min("payment_date").alias("first_payment"),
    )
    return (
        customers.select("customer_id", full_name().alias("full_name"))
        .join(rentals, "customer_id", "left")
        .join(pays, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            F.coalesce("rentals", F.lit(0)).alias("rentals"),
            F.coalesce("payments", F.lit(0)).alias("payments"),
            "total_paid",
            "first_payment",
            "last_rental",
        )
    )


def films_customer_summary(spark, base):
    return customer_summary(_t(spark, base, "film_customer"), _t(spark, base, "rental"), _t(spark, base, "payment"))


CUSTOMER_SUMMARY_SQL = f"""
WITH {_PAY},
r AS (SELECT customer_id, count(*) AS rentals, max(rental_date) AS last_rental FROM rental GROUP BY customer_id),
p AS (SELECT customer_id, count(*) AS payments, sum(amount) AS total_paid, min(payment_date) AS first_payment
      FROM pay GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, coalesce(r.rentals, 0) AS rentals,
       coalesce(p.payments, 0) AS payments, p.total_paid, p.first_payment, r.last_rental
FROM film_customer c LEFT JOIN r ON c.customer_id = r.customer_id LEFT JOIN p ON c.customer_id = p.customer_id
"""

# ---------------------------------------------------------------- rentals


def rentals_at(rental: DataFrame, at: str = "2020-01-01 00:00:00") -> DataFrame:
    """Rentals made at exactly the instant ``at``."""
    return rental.where(F.col("rental_date") == timestamp_literal(at)).agg(
        F.count(F.lit(1)).alias("films_rented_count")
    )


def films_rentals_at(spark, base):
    return rentals_at(_t(spark, base, "rental"))


RENTALS_AT_SQL = "SELECT count(*) AS films_rented_count FROM rental WHERE rental_date = TIMESTAMP '2020-01-01 00:00:00'"


def rentals_on_day(rental: DataFrame, day: str = "2020-01-01") -> DataFrame:
    """Rentals made at any time on ``day``."""
    return rental.where(_whole_days("rental_date", day, day)).agg(F.count(F.lit(1)).alias("films_rented_count"))


def films_rentals_on_day(spark, base):
    return rentals_on_day(_t(spark, base, "rental"))


RENTALS_ON_DAY_SQL = "SELECT count(*) AS films_rented_count FROM rental WHERE CAST(rental_date AS DATE) = DATE '2020-01-01'"


def pairwise_rental_gap(rental: DataFrame) -> DataFrame:
    """Mean signed day difference over all ordered pairs of a customer's rentals.

    Summed over ordered pairs (i, j), i != j, the differences d_j - d_i give
    (n - 1) * S - (n - 1) * S for S the sum of the n rental days, so the
    mean is computed from n and S per customer without listing the
    n * (n - 1) pairs (always 0).  Customers with one rental have no pair.
    """
    day = F.datediff(F.to_date("rental_date"), F.lit("1970-01-01").cast("date")).cast("long")
    per = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum(day).alias("s"))
    pairs = F.col("n") * (F.col("n") - 1)
    total = (F.col("n") - 1) * F.col("s") - (F.col("n") - 1) * F.col("s")
    return per.where(F.col("n") >= 2).select(
        "customer_id", (total.cast("double") / pairs.cast("double")).alias("avg_days_between_rentals")
    )


def films_pairwise_rental_gap(spark, base):
    return pairwise_rental_gap(_t(spark, base, "rental"))


PAIRWISE_RENTAL_GAP_SQL = """
SELECT a.customer_id, avg(CAST(CAST(b.rental_date AS DATE) - CAST(a.rental_date AS DATE) AS DOUBLE))
       AS avg_days_between_rentals
FROM rental a JOIN rental b ON a.customer_id = b.customer_id AND a.rental_id <> b.rental_id
GROUP BY a.customer_id
"""


def consecutive_rental_gap(rental: DataFrame) -> DataFrame:
    """Mean days between successive rentals: (last day - first day) / (rentals - 1)."""
    per = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.to_date("rental_date")).alias("first"),
        F.max(F.to_date("rental_date")).alias("last"),
    )
    return per.where(F.col("n") >= 2).select(
        "customer_id",
        (F.datediff("last", "first").cast("double") / (F.col("n") - 1).cast("double")).alias(
            "avg_days_between_rentals"
        ),
    )


def films_consecutive_rental_gap(spark, base):
    return consecutive_rental_gap(_t(spark, base, "rental"))


CONSECUTIVE_RENTAL_GAP_SQL = """
SELECT customer_id, CAST(max(CAST(rental_date AS DATE)) - min(CAST(rental_date AS DATE)) AS DOUBLE) / (count(*) - 1)
       AS avg_days_between_rentals
FROM rental GROUP BY customer_id HAVING count(*) >= 2
"""


def distinct_copies_rented(rental: DataFrame, start: str = "2020-01-01", end: str = "2020-01-31") -> DataFrame:
    """Distinct copies rented between two midnights inclusive (the later day itself is not covered)."""
    return rental.where(
        F.col("rental_date").between(timestamp_literal(f"{start} 00:00:00"), timestamp_literal(f"{end} 00:00:00"))
    ).agg(F.count_distinct("inventory_id").alias("distinct_films_rented"))


def films_distinct_copies_rented(spark, base):
    return distinct_copies_rented(_t(spark, base, "rental"))


DISTINCT_COPIES_RENTED_SQL = """
SELECT count(DISTINCT inventory_id) AS distinct_films_rented FROM rental
WHERE rental_date BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-01-31 00:00:00'
"""


def distinct_films_rented(rental: DataFrame, inventory: DataFrame, start: str = "2020-01-01",
                          end: str = "2020-01-31") -> DataFrame:
    """Distinct films rented on whole days from ``start`` to ``end``."""
    copies = rental.where(_whole_days("rental_date", start, end)).select("inventory_id").distinct()
    return copies.join(inventory.select("inventory_id", "film_id"), "inventory_id").agg(
        F.count_distinct("film_id").alias("distinct_films_rented")
    )


def films_distinct_films_rented(spark, base):
    return distinct_films_rented(_t(spark, base, "rental"), _t(spark, base, "inventory"))


DISTINCT_FILMS_RENTED_SQL = """
SELECT count(DISTINCT i.film_id) AS distinct_films_rented FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE CAST(r.rental_date AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
"""


def approx_daily_customers(payment: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct paying customers per day from mergeable HLL sketches.

    Sketches are built per task and merged, so no task holds a day's ids.
    With 2^14 buckets the relative standard error is about 0.8%; small
    counts are kept as exact coupon lists inside the sketch.
    """
    return (
        payment.groupBy(_day("payment_date").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"))
    )


def payment_approx_daily_customers(spark, base):
    return approx_daily_customers(_t(spark, base, "payment"))

# ---------------------------------------------------------------- stock and customers over time


def cohort_retention(payment: DataFrame) -> DataFrame:
    """Paying customers and revenue by month of first payment and months since then.

    Payments are first summed per customer and month, so a busy customer is
    one short series in the window that finds the first month.
    """
    month = (F.year("payment_date") * 12 + F.month("payment_date") - 1).alias("month")
    monthly = unique_payments(payment).groupBy("customer_id", month).agg(F.sum("amount").alias("paid"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (
        monthly.withColumn("cohort", first)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("paid").alias("revenue"))
    )
    # Every customer of a cohort paid in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    named = F.date_format(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)), "yyyy-MM")
    return cohorts.withColumn("cohort_size", size).select(
        named.alias("cohort_month"), "months_since", "cohort_size", "customers",
        percent_of("customers", "cohort_size").alias("retention_percent"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def films_cohort_retention(spark, base):
    return cohort_retention(_t(spark, base, "payment"))


COHORT_RETENTION_SQL = f"""
WITH {_PAY},
c AS (SELECT customer_id, date_trunc('month', min(payment_date)) AS first FROM pay GROUP BY 1),
n AS (SELECT first, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(c.first, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', c.first, date_trunc('month', p.payment_date)) AS INTEGER) AS months_since,
       any_value(n.cohort_size) AS cohort_size, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) * 100.0 / any_value(n.cohort_size) AS retention_percent, sum(p.amount) AS revenue
FROM pay p JOIN c USING (customer_id) JOIN n ON n.first = c.first GROUP BY 1, 2
"""


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, customers: DataFrame,
                    as_of: str = "2021-01-01 00:00:00") -> DataFrame:
    """Copies still out at ``as_of`` after their rental period, with whom to ask and what a new copy costs."""
    due = F.col("rental_date") + F.make_dt_interval("rental_duration")
    return (
        rental.where(F.col("return_date").isNull()).select("rental_id", "customer_id", "inventory_id", "rental_date")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id", "title", "rental_duration", "replacement_cost"), "film_id")
        .withColumn("due_at", due)
        .where(F.col("due_at") < timestamp_literal(as_of))
        .join(customers.select("customer_id", full_name().alias("full_name"), "phone"), "customer_id", "left")
        .select("rental_id", "customer_id", "full_name", "phone", "title", "due_at",
                elapsed("DAY", "due_at", timestamp_literal(as_of)).alias("days_overdue"), "replacement_cost")
    )


def films_overdue_rentals(spark, base):
    return overdue_rentals(_t(spark, base, "rental"), _t(spark, base, "inventory"), _t(spark, base, "film"),
                           _t(spark, base, "film_customer"))


OVERDUE_RENTALS_SQL = """
WITH o AS (SELECT r.rental_id, r.customer_id, f.title, r.rental_date + to_days(f.rental_duration) AS due_at, f.replacement_cost
           FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
           WHERE r.return_date IS NULL)
SELECT o.rental_id, o.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.phone, o.title, o.due_at,
       CAST(floor(epoch(TIMESTAMP '2021-01-01' - o.due_at) / 86400) AS INTEGER) AS days_overdue, o.replacement_cost
FROM o LEFT JOIN film_customer c ON o.customer_id = c.customer_id WHERE o.due_at < TIMESTAMP '2021-01-01'
"""


#: Films of one customer that travel in one row at most, on one side of the pairs.
FILM_BLOCK = 500
#: Rented films that are compared with each other at once, at most about.
GROUP_FILMS = 8_000_000


def rented_together(rental: DataFrame, inventory: DataFrame, top: int = 5, at_least: int = 2) -> DataFrame:
    """For each film the ``top`` others that most customers rented as well, by ``at_least`` customers or more.

    Pairs of films are never shuffled.  The films are dealt into parts, and for every two parts the customers' films
    of both meet in one group, where the pairs are counted.  So a film is sent once for each part that its customer has
    films of.  Each group passes on only the best companions of a film.  More rentals make more parts, not larger groups.

    Two films that ``at_least`` customers share are also shared by one who is
    not among the ``at_least - 1`` with the most films.  Those few, such as a
    house account that has rented everything, therefore give no pairs of their
    own; they are only looked up for the pairs that the others give.
    """
    lists = (
        rental.where("customer_id is not null").select("customer_id", "inventory_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("customer_id").agg(F.array_sort(F.collect_set("film_id")).alias("films"))
    )
    size = F.size("films")
    parts = lists.agg(F.greatest(F.lit(8), F.ceil(F.sum(size) * 4 / GROUP_FILMS)).cast("int").alias("parts"))
    busiest = (
        lists.select("customer_id", size.alias("size")).orderBy(F.desc("size"), "customer_id").limit(at_least - 1)
        .agg(F.collect_list("customer_id").alias("busiest"))
    )

    def part_of(film: Column) -> Column:
        return F.pmod(F.hash(film), F.col("parts"))

    blocks = F.transform(F.array_distinct(F.transform("films", part_of)), lambda part: F.struct(
        part.alias("part"), F.filter("films", lambda film: part_of(film) == part).alias("films")))
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size("b.films") - 1) / FILM_BLOCK).cast("int")),
                         lambda n: F.slice("b.films", n * FILM_BLOCK + 1, FILM_BLOCK))
    met = (
        lists.where(size > 1).withColumn("parts", parts.scalar()).withColumn("busiest", busiest.scalar())
        .select(F.when(F.array_contains("busiest", F.col("customer_id")), F.col("customer_id")).alias("busy"), blocks.alias("blocks"))
        .select("busy", "blocks", F.explode("blocks").alias("a")).select("busy", "a", F.explode("blocks").alias("b"))
        .where("a.part < b.part or a.part = b.part and size(a.films) > 1")
        .select(F.col("a.part").alias("one"), F.col("b.part").alias("two"), "busy", F.col("a.films").alias("left"), F.explode(pieces).alias("right"))
    )

    def count(group: pa.Table) -> pa.Table:
        """The best companions that the films of either part have in the other."""
        busy, left, right = (group[c].combine_chunks() for c in ("busy", "left", "right"))
        ids, codes = np.unique(np.concatenate([left.flatten().to_numpy(), right.flatten().to_numpy()]), return_inverse=True)
        sides = [(codes[:len(left.flatten())], left.value_lengths().to_numpy().astype(np.int64)),
                 (codes[len(left.flatten()):], right.value_lengths().to_numpy().astype(np.int64))]
        usual = busy.is_null().to_numpy(zero_copy_only=False)
        accounts = []
        for account in busy.drop_null().unique():
            rows = pc.fill_null(pc.equal(busy, account), False).to_numpy(zero_copy_only=False)
            has = np.zeros(len(ids), bool)
            for films, length in sides:
                has[films[np.repeat(rows, length)]] = True
            accounts.append(has)
        found = []
        for (own, owned), (films, length) in [sides] if group["one"][0] == group["two"][0] else [sides, sides[::-1]]:
            start = np.cumsum(length) - length
            row = np.repeat(np.arange(len(owned)), owned)
            film, row = own[usual[row]], row[usual[row]]
            order = np.argsort(film, kind="stable")
            wanted, first = np.unique(film[order], return_index=True)
            for one, rows in zip(wanted, np.split(row[order], first[1:]), strict=False):
                n = length[rows]
                at = np.arange(n.sum()) + np.repeat(start[rows] - (np.cumsum(n) - n), n)
                other, customers = np.unique(films[at], return_counts=True)
                for has in accounts:
                    if has[one]:
                        customers += has[other]
                kept = (other != one) & (customers >= at_least)
                other, customers = other[kept], customers[kept]
                best = np.lexsort((other, -customers))[:top]
                found.append((np.full(len(best), ids[one]), ids[other[best]], customers[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, "i8")] * 3
        return pa.table(dict(zip(("film_id", "other_film_id", "customers"), columns, strict=True)))

    best = Window.partitionBy("film_id").orderBy(F.desc("customers"), "other_film_id")
    return (
        met.groupBy("one", "two").applyInArrow(count, "film_id long, other_film_id long, customers long")
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
        .select("film_id", "position", "other_film_id", "customers")
    )


def films_rented_together(spark, base):
    return rented_together(_t(spark, base, "rental"), _t(spark, base, "inventory"))


RENTED_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT r.customer_id, i.film_id FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id),
p AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS customers
      FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT film_id, CAST(row_number() OVER w AS INTEGER) AS position, other_film_id, customers
FROM p WINDOW w AS (PARTITION BY film_id ORDER BY customers DESC, other_film_id)
QUALIFY row_number() OVER w <= 5
"""


def stock_return(film: DataFrame, inventory: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Copies, rentals, revenue and stock cost of every film.

    Payments are summed per rental, rentals per copy and copies per film, so
    that no join repeats an amount.
    """
    paid = unique_payments(payment, F.col("rental_id").isNotNull()).groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    per_copy = (
        rental.select("rental_id", "inventory_id", "rental_date").join(paid, "rental_id", "left")
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("paid").alias("revenue"), F.max("rental_date").alias("last_rental"))
    )
    per_film = (
        inventory.select("inventory_id", "film_id").join(per_copy, "inventory_id", "left")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"),
             F.max("last_rental").alias("last_rental"))
    )
    money = "decimal(28,2)"
    return (
        film.select("film_id", "title", "replacement_cost").join(per_film, "film_id", "left")
        .withColumn("copies", F.coalesce("copies", F.lit(0)))
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(money))
        .select(
            "film_id", "title", "copies", F.coalesce("rentals", F.lit(0)).alias("rentals"), "revenue",
            (F.col("copies") * F.col("replacement_cost")).cast(money).alias("stock_cost"),
            F.try_divide(F.col("revenue").cast("double"), F.col("copies").cast("double")).alias("revenue_per_copy"),
            "last_rental",
        )
    )


def films_stock_return(spark, base):
    return stock_return(_t(spark, base, "film"), _t(spark, base, "inventory"), _t(spark, base, "rental"),
                        _t(spark, base, "payment"))


STOCK_RETURN_SQL = f"""
WITH {_PAY},
c AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY 1),
r AS (SELECT i.film_id, count(*) AS rentals, max(r.rental_date) AS last_rental
      FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1),
m AS (SELECT i.film_id, sum(p.amount) AS revenue FROM pay p JOIN rental r ON p.rental_id = r.rental_id
      JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1)
SELECT f.film_id, f.title, coalesce(c.copies, 0) AS copies, coalesce(r.rentals, 0) AS rentals,
       coalesce(m.revenue, 0) AS revenue, coalesce(c.copies, 0) * f.replacement_cost AS stock_cost,
       CAST(coalesce(m.revenue, 0) AS DOUBLE) / NULLIF(c.copies, 0) AS revenue_per_copy, r.last_rental
FROM film f LEFT JOIN c ON f.film_id = c.film_id LEFT JOIN r ON f.film_id = r.film_id LEFT JOIN m ON f.film_id = m.film_id
"""


def payment_before_rental(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Every rental with the customer's last payment before it and the days since then.

    Payments are not made unique first: a repeated row changes nothing about the last one.
    """
    facts = payment.select("customer_id", "payment_id", "payment_date", "amount")
    rows = rental.select("rental_id", "customer_id", "rental_date")
    found = latest_before(rows, "rental_date", facts, "payment_date", ["customer_id"], "payment_id")
    return found.select(
        "rental_id", "customer_id", "rental_date", "latest.payment_id", "latest.payment_date", "latest.amount",
        F.date_diff(F.to_date("rental_date"), F.to_date("latest.payment_date")).alias("days_since"))


def films_payment_before_rental(spark, base):
    return payment_before_rental(_t(spark, base, "rental"), _t(spark, base, "payment"))


PAYMENT_BEFORE_RENTAL_SQL = """
WITH p AS (SELECT customer_id, payment_date, max(struct_pack(i := payment_id, a := amount)) AS last FROM payment GROUP BY 1, 2)
SELECT r.rental_id, r.customer_id, r.rental_date, p.last.i AS payment_id, p.payment_date, p.last.a AS amount,
       CAST(CAST(r.rental_date AS DATE) - CAST(p.payment_date AS DATE) AS INTEGER) AS days_since
FROM rental r ASOF LEFT JOIN p ON r.customer_id = p.customer_id AND r.rental_date > p.payment_date
"""


def revenue_subtotals(payment: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, payments and paying customers by city, country and month, with all subtotals.

    A customer lives in one city, so payers add up over places though not over months.  Counting
    one row for each customer and month, and one for each customer, therefore gives them exactly at every level.
    """
    per_month = unique_payments(payment).groupBy("customer_id", F.date_format("payment_date", "yyyy-MM").alias("month")).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    placed = per_month.join(customers.select("customer_id", "country", "city"), "customer_id")
    totals = placed.groupBy("customer_id", "country", "city").agg(
        F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    sums = (F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("payments").alias("payments"),
            F.count(F.lit(1)).alias("payers"))
    by_month = placed.groupingSets([["month", "country", "city"], ["month", "country"], ["month"]], "month", "country", "city")
    whole_time = totals.rollup("country", "city").agg(*sums).withColumn("month", F.lit(None).cast("string"))
    both = by_month.agg(*sums).unionByName(whole_time).where("payments > 0")
    return both.select("country", "city", "month", "revenue", "payments", "payers")


def films_revenue_subtotals(spark, base):
    return revenue_subtotals(_t(spark, base, "payment"), _t(spark, base, "film_customer"))


REVENUE_SUBTOTALS_SQL = f"""
WITH {_PAY}
SELECT c.country, c.city, strftime(p.payment_date, '%Y-%m') AS month, sum(p.amount) AS revenue, count(*) AS payments,
       count(DISTINCT p.customer_id) AS payers
FROM pay p JOIN film_customer c ON p.customer_id = c.customer_id
GROUP BY GROUPING SETS ((1, 2, 3), (1, 2), (1, 3), (1), (3), ()) HAVING count(*) > 0
"""


def stock_outs(inventory: DataFrame, rental: DataFrame, as_of: str = "2021-01-01 00:00:00") -> DataFrame:
    """How often and how long all copies of a film were out at once in a store, up to ``as_of``.

    A rental without a return ends at the copy's next rental or at ``as_of``.  Rentals of one copy that overlap
    or touch are joined into one absence; the running number of absences tells when no copy is left.
    """
    epoch = timestamp_literal("1970-01-01 00:00:00")
    end = elapsed("MICROSECOND", epoch, timestamp_literal(as_of))
    turns = Window.partitionBy("inventory_id").orderBy("from")
    # Rentals of one copy at one time all end before the next later one.
    later = F.min("from").over(
        Window.partitionBy("inventory_id").orderBy(F.desc("from")).rangeBetween(Window.unboundedPreceding, -1))
    spans = (
        rental.select("inventory_id", elapsed("MICROSECOND", epoch, "rental_date").alias("from"), elapsed("MICROSECOND", epoch, "return_date").alias("to"))
        .withColumn("to", F.least(F.coalesce("to", later, end), end)).where(F.col("to") > F.col("from"))
    )
    reached = F.max("to").over(turns.rowsBetween(Window.unboundedPreceding, -1))
    absences = (
        spans.withColumn("new", (F.coalesce(F.col("from") > reached, F.lit(True))).cast("int"))
        .withColumn("number", F.sum("new").over(turns.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("inventory_id", "number").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    )
    films = ["store_id", "film_id"]
    copies = inventory.select("inventory_id", *films)
    owned = copies.groupBy(*films).agg(F.count(F.lit(1)).alias("copies"))
    changes = absences.join(copies.join(owned, films), "inventory_id").select(*films, "copies", F.inline(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).cast("long").alias("change")),
        F.struct(F.col("to").alias("at"), F.lit(-1).cast("long").alias("change")))))
    # Ranges of 30 days: a film has few changes a day.
    missing = running_totals(changes, [*films, "copies"], "at", ["change"], F.expr("at div (30 * 86400000000)"))
    none_left, before = F.col("change") == F.col("copies"), F.col("change") - F.col("own_change") == F.col("copies")
    # Only the starts and ends of stock-outs count: the ends less the starts are the time out.
    time = F.when(none_left, -F.col("at")).otherwise(F.col("at")).cast("decimal(20,0)")
    gone = missing.where(none_left != before).groupBy(*films).agg(
        F.count_if(none_left).alias("stock_outs"), (F.sum(time).cast("long") / F.lit(3_600_000_000)).alias("hours_out"))
    return owned.join(gone, films, "left").select(
        *films, "copies", F.coalesce("stock_outs", F.lit(0)).alias("stock_outs"), F.coalesce("hours_out", F.lit(0.0)).alias("hours_out"))


def films_stock_outs(spark, base):
    return stock_outs(_t(spark, base, "inventory"), _t(spark, base, "rental"))


STOCK_OUTS_SQL = """
WITH n AS (SELECT a.inventory_id, a.rental_date AS f, least(coalesce(a.return_date,
             (SELECT min(b.rental_date) FROM rental b WHERE b.inventory_id = a.inventory_id AND b.rental_date > a.rental_date),
             TIMESTAMP '2021-01-01'), TIMESTAMP '2021-01-01') AS t FROM rental a),
x AS (SELECT i.store_id, i.film_id, i.inventory_id, n.f, n.t FROM n JOIN inventory i ON n.inventory_id = i.inventory_id WHERE n.t > n.f),
c AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY 1, 2),
m AS (SELECT store_id, film_id, f AS ts FROM x UNION SELECT store_id, film_id, t FROM x),
o AS (SELECT m.store_id, m.film_id, m.ts, count(DISTINCT x.inventory_id) AS missing
      FROM m LEFT JOIN x ON x.store_id = m.store_id AND x.film_id = m.film_id AND x.f <= m.ts AND m.ts < x.t GROUP BY 1, 2, 3),
g AS (SELECT o.*, (missing = copies) AS gone, lead(ts) OVER w AS until, lag((missing = copies), 1, false) OVER w AS before
      FROM o JOIN c ON o.store_id = c.store_id AND o.film_id = c.film_id WINDOW w AS (PARTITION BY o.store_id, o.film_id ORDER BY ts))
SELECT c.store_id, c.film_id, c.copies, count(*) FILTER (WHERE gone AND NOT before) AS stock_outs,
       coalesce(sum(epoch(until - ts) / 3600) FILTER (WHERE gone), 0) AS hours_out
FROM c LEFT JOIN g ON g.store_id = c.store_id AND g.film_id = c.film_id GROUP BY 1, 2, 3
"""
