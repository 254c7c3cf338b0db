"""Airline operations: flight status, routes, durations, ticket sales,
boarding and seat occupancy.

Boarding passes and ticket legs are the large tables; they are always
aggregated to one row per flight (or per leg) before they meet the flights
table, so a join never multiplies rows that are only counted afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import elapsed, money_ratio, percent_of, same_text_ci
from tablewright.operators import running_totals
from tablewright.session import fresh_dir
from tablewright.sources import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def unique_legs(ticket_flights: DataFrame) -> DataFrame:
    """One row per ticket leg (ticket_no, flight_id); repeated rows are copies."""
    return ticket_flights.dropDuplicates(["ticket_no", "flight_id"])


_LEGS = "legs AS (SELECT DISTINCT * FROM ticket_flights)"


def status_summary(flights: DataFrame) -> DataFrame:
    """Flights in each status (exact text)."""
    return flights.groupBy("status").agg(F.count(F.lit(1)).alias("flight_count"))


def flights_status_summary(spark, base):
    return status_summary(_t(spark, base, "flights"))


STATUS_SUMMARY_SQL = "SELECT status, count(*) AS flight_count FROM flights GROUP BY status"


def passengers_by_aircraft(boarding_passes: DataFrame, flights: DataFrame) -> DataFrame:
    """Named boarding passes per aircraft type; passes of unknown flights form a null group."""
    per_flight = boarding_passes.groupBy("flight_id").agg(F.count("passenger_name").alias("n"))
    return (
        per_flight.join(flights.select("flight_id", "aircraft_code"), "flight_id", "left")
        .groupBy("aircraft_code")
        .agg(F.sum("n").alias("passenger_count"))
        .orderBy(F.desc("passenger_count"))
    )


def flights_passengers_by_aircraft(spark, base):
    return passengers_by_aircraft(_t(spark, base, "boarding_passes"), _t(spark, base, "flights"))


PASSENGERS_BY_AIRCRAFT_SQL = """
SELECT f.aircraft_code, count(b.passenger_name) AS passenger_count
FROM boarding_passes b LEFT JOIN flights f ON b.flight_id = f.flight_id GROUP BY f.aircraft_code
"""


def cancellation_rate(flights: DataFrame, status: str = "Cancelled") -> DataFrame:
    """Cancelled flights, all flights and the cancelled share in percent."""
    return flights.agg(
        F.count_if(same_text_ci("status", status)).alias("cancelled_flights"),
        F.count(F.lit(1)).alias("total_flights"),
    ).withColumn("cancellation_rate", percent_of("cancelled_flights", "total_flights"))


def flights_cancellation_rate(spark, base):
    return cancellation_rate(_t(spark, base, "flights"))


CANCELLATION_RATE_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE lower(status) = 'cancelled') AS cancelled_flights,
                  count(*) AS total_flights FROM flights)
SELECT cancelled_flights, total_flights,
       CAST(cancelled_flights AS DOUBLE) / NULLIF(CAST(total_flights AS DOUBLE), 0) * 100 AS cancellation_rate FROM c
"""


def average_duration(flights: DataFrame) -> DataFrame:
    """Mean scheduled flight time in whole elapsed minutes."""
    minutes = F.timestamp_diff("MINUTE", F.col("scheduled_departure"), F.col("scheduled_arrival"))
    return flights.agg(F.avg(minutes.cast("double")).alias("avg_time_minutes"))


def flights_average_duration(spark, base):
    return average_duration(_t(spark, base, "flights"))


AVERAGE_DURATION_SQL = """
SELECT avg(CAST(trunc(epoch(scheduled_arrival - scheduled_departure) / 60) AS DOUBLE)) AS avg_time_minutes FROM flights
"""


def route_frequency(flights: DataFrame) -> DataFrame:
    """Flights per directed route (A to B differs from B to A), busiest first."""
    return (
        flights.groupBy("departure_airport", "arrival_airport")
        .agg(F.count(F.lit(1)).alias("flight_frequency"))
        .orderBy(F.desc("flight_frequency"))
    )


def flights_route_frequency(spark, base):
    return route_frequency(_t(spark, base, "flights"))


ROUTE_FREQUENCY_SQL = """
SELECT departure_airport, arrival_airport, count(*) AS flight_frequency FROM flights
GROUP BY departure_airport, arrival_airport
"""


def revenue_per_passenger(boarding_passes: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Fare of the boarded leg, once per pass, over the number of named passes."""
    legs = unique_legs(ticket_flights).select("ticket_no", "flight_id", "amount")
    joined = boarding_passes.select("ticket_no", "flight_id", "passenger_name").join(
        legs, ["ticket_no", "flight_id"], "left"
    )
    return joined.agg(
        F.try_divide(F.sum("amount").cast("double"), F.count("passenger_name").cast("double")).alias(
            "avg_revenue_per_passenger"
        )
    )


def flights_revenue_per_passenger(spark, base):
    return revenue_per_passenger(_t(spark, base, "boarding_passes"), _t(spark, base, "ticket_flights"))


REVENUE_PER_PASSENGER_SQL = f"""
WITH {_LEGS}
SELECT CAST(sum(l.amount) AS DOUBLE) / NULLIF(count(b.passenger_name), 0) AS avg_revenue_per_passenger
FROM boarding_passes b LEFT JOIN legs l ON b.ticket_no = l.ticket_no AND b.flight_id = l.flight_id
"""


def monthly_sales(ticket_flights: DataFrame) -> DataFrame:
    """Ticket legs sold per 'YYYY-MM' month of sale (null month first)."""
    return (
        unique_legs(ticket_flights)
        .groupBy(F.date_format("sale_date", "yyyy-MM").alias("sale_month"))
        .agg(F.count("ticket_no").alias("ticket_sales"))
        .orderBy(F.asc_nulls_first("sale_month"))
    )


def flights_monthly_sales(spark, base):
    return monthly_sales(_t(spark, base, "ticket_flights"))


MONTHLY_SALES_SQL = f"""
WITH {_LEGS}
SELECT strftime(sale_date, '%Y-%m') AS sale_month, count(ticket_no) AS ticket_sales FROM legs GROUP BY 1
"""


def aircraft_capacity(seats: DataFrame) -> DataFrame:
    """aircraft_code, capacity: seats summed over the distinct fare classes of each aircraft."""
    return (
        seats.dropDuplicates(["aircraft_code", "fare_conditions"])
        .groupBy("aircraft_code")
        .agg(F.sum("capacity").alias("capacity"))
    )


def occupancy(flights: DataFrame, boarding_passes: DataFrame, seats: DataFrame) -> DataFrame:
    """Named passengers per flight as a percentage of the aircraft's capacity, highest first."""
    named = boarding_passes.groupBy("flight_id").agg(F.count("passenger_name").alias("passenger_count"))
    return (
        flights.select("flight_id", "aircraft_code")
        .join(named, "flight_id", "left")
        .join(aircraft_capacity(seats), "aircraft_code", "left")
        .select(
            "flight_id",
            F.coalesce("passenger_count", F.lit(0)).alias("passenger_count"),
            "capacity",
        )
        .withColumn("occupancy_rate", percent_of("passenger_count", "capacity"))
        .orderBy(F.desc_nulls_last("occupancy_rate"))
    )


def flights_occupancy(spark, base):
    return occupancy(_t(spark, base, "flights"), _t(spark, base, "boarding_passes"), _t(spark, base, "seats"))


OCCUPANCY_SQL = """
WITH cap AS (SELECT aircraft_code, CAST(sum(capacity) AS BIGINT) AS capacity
             FROM (SELECT DISTINCT aircraft_code, fare_conditions, capacity FROM seats) GROUP BY aircraft_code),
n AS (SELECT flight_id, count(passenger_name) AS passenger_count FROM boarding_passes GROUP BY flight_id)
SELECT f.flight_id, coalesce(n.passenger_count, 0) AS passenger_count, cap.capacity,
       CAST(coalesce(n.passenger_count, 0) AS DOUBLE) / NULLIF(CAST(cap.capacity AS DOUBLE), 0) * 100 AS occupancy_rate
FROM flights f LEFT JOIN n ON f.flight_id = n.flight_id LEFT JOIN cap ON f.aircraft_code = cap.aircraft_code
"""


def top_origins(flights: DataFrame) -> DataFrame:
    """Departing flights per airport, busiest first."""
    return (
        flights.groupBy("departure_airport")
        .agg(F.count(F.lit(1)).alias("flight_count"))
        .orderBy(F.desc("flight_count"))
    )


def flights_top_origins(spark, base):
    return top_origins(_t(spark, base, "flights"))


TOP_ORIGINS_SQL = "SELECT departure_airport, count(*) AS flight_count FROM flights GROUP BY departure_airport"


def route_revenue(flights: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Flights, legs sold and fare revenue per directed route, highest revenue first."""
    per_flight = unique_legs(ticket_flights).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("revenue")
    )
    return (
        flights.select("flight_id", "departure_airport", "arrival_airport")
        .join(per_flight, "flight_id", "left")
        .groupBy("departure_airport", "arrival_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.coalesce(F.sum("legs"), F.lit(0)).alias("legs_sold"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("revenue"))
    )


def flights_route_revenue(spark, base):
    return route_revenue(_t(spark, base, "flights"), _t(spark, base, "ticket_flights"))


ROUTE_REVENUE_SQL = f"""
WITH {_LEGS},
l AS (SELECT flight_id, count(*) AS legs, sum(amount) AS revenue FROM legs GROUP BY flight_id)
SELECT f.departure_airport, f.arrival_airport, count(*) AS flights, CAST(coalesce(sum(l.legs), 0) AS BIGINT) AS legs_sold,
       sum(l.revenue) AS revenue
FROM flights f LEFT JOIN l ON f.flight_id = l.flight_id GROUP BY 1, 2
"""

# Statuses of a flight that has left the gate.
FLOWN_STATUSES = ("Departed", "Arrived")


def check_boarding(boarding_passes: DataFrame, flights: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Every pass with the first failing check, or a null reason.

    Checks in order: 'unknown_flight' (no such flight), 'no_ticket_leg' (no
    ticket leg with its ticket and flight), 'not_flown' (flight not departed
    or arrived, or without a status).
    """
    legs = ticket_flights.select("ticket_no", "flight_id").distinct().withColumn("__leg", F.lit(True))
    fl = flights.select("flight_id", "status", F.lit(True).alias("__flight"))
    j = (
        boarding_passes.select("ticket_no", "flight_id", "boarding_no")
        .join(fl, "flight_id", "left")
        .join(legs, ["ticket_no", "flight_id"], "left")
    )
    reason = (
        F.when(F.col("__flight").isNull(), F.lit("unknown_flight"))
        .when(F.col("__leg").isNull(), F.lit("no_ticket_leg"))
        .when(F.col("status").isNull() | ~F.col("status").isin(*FLOWN_STATUSES), F.lit("not_flown"))
    )
    return j.select("ticket_no", "flight_id", "boarding_no", reason.alias("reason"))


def boarding_check(boarding_passes: DataFrame, flights: DataFrame, ticket_flights: DataFrame,
                   target: str) -> DataFrame:
    """Write clean passes and a quarantine with reasons below ``target``; return all checked passes.

    The checked passes are written once, and both outputs are split from
    that written copy, so the joins run once.
    """
    spark = boarding_passes.sparkSession
    check_boarding(boarding_passes, flights, ticket_flights).write.parquet(f"{target}/checked")
    checked = spark.read.parquet(f"{target}/checked")
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{target}/clean")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{target}/quarantine")
    return checked


def flights_boarding_check(spark, base):
    return boarding_check(
        _t(spark, base, "boarding_passes"), _t(spark, base, "flights"), _t(spark, base, "ticket_flights"),
        fresh_dir(spark, "boarding_check"),
    )


BOARDING_CHECK_SQL = """
SELECT b.ticket_no, b.flight_id, b.boarding_no,
  CASE WHEN f.flight_id IS NULL THEN 'unknown_flight'
       WHEN NOT EXISTS (SELECT 1 FROM ticket_flights t WHERE t.ticket_no = b.ticket_no AND t.flight_id = b.flight_id)
         THEN 'no_ticket_leg'
       WHEN f.status IS NULL OR f.status NOT IN ('Departed', 'Arrived') THEN 'not_flown' END AS reason
FROM boarding_passes b LEFT JOIN flights f ON b.flight_id = f.flight_id
"""


def fare_class_mix(boarding_passes: DataFrame, ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Boarded passes per directed route and fare class, with the class's share of the route.

    Passes are matched to their ticket leg for the fare class (passes
    without a leg count under a null class) and to their flight for the
    route (passes of unknown flights are left out).  Passes are counted per
    flight and class before the flight join.
    """
    legs = unique_legs(ticket_flights).select("ticket_no", "flight_id", "fare_conditions")
    per_flight = (
        boarding_passes.select("ticket_no", "flight_id")
        .join(legs, ["ticket_no", "flight_id"], "left")
        .groupBy("flight_id", "fare_conditions")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_route = (
        per_flight.join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id")
        .groupBy("departure_airport", "arrival_airport", "fare_conditions")
        .agg(F.sum("n").alias("passes"))
    )
    route_total = F.sum("passes").over(Window.partitionBy("departure_airport", "arrival_airport"))
    return per_route.withColumn("share_percent", percent_of("passes", route_total)).orderBy(
        "departure_airport", "arrival_airport", F.desc("passes")
    )


def flights_fare_class_mix(spark, base):
    return fare_class_mix(_t(spark, base, "boarding_passes"), _t(spark, base, "ticket_flights"), _t(spark, base, "flights"))


FARE_CLASS_MIX_SQL = f"""
WITH {_LEGS},
p AS (SELECT f.departure_airport, f.arrival_airport, l.fare_conditions, count(*) AS passes
      FROM boarding_passes b LEFT JOIN legs l ON b.ticket_no = l.ticket_no AND b.flight_id = l.flight_id
      JOIN flights f ON b.flight_id = f.flight_id GROUP BY 1, 2, 3)
SELECT departure_airport, arrival_airport, fare_conditions, passes,
       CAST(passes AS DOUBLE) / NULLIF(CAST(sum(passes) OVER (PARTITION BY departure_airport, arrival_airport) AS DOUBLE), 0)
         * 100 AS share_percent
FROM p
"""


def fare_levels(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs sold and fare levels per directed route and fare class.

    Fares are summarised per flight and class first (sum, count, min, max),
    then per route, so the flight join sees one row per flight and class.
    Legs of unknown flights are left out; null fares are skipped.
    """
    per_flight = (
        unique_legs(ticket_flights)
        .groupBy("flight_id", "fare_conditions")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count("amount").alias("priced"),
            F.sum("amount").alias("total"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
    )
    per_route = (
        per_flight.join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id")
        .groupBy("departure_airport", "arrival_airport", "fare_conditions")
        .agg(
            F.sum("legs").alias("legs_sold"),
            F.sum("priced").alias("priced"),
            F.sum("total").alias("total"),
            F.min("low").alias("min_fare"),
            F.max("high").alias("max_fare"),
        )
    )
    return per_route.select(
        "departure_airport", "arrival_airport", "fare_conditions", "legs_sold",
        money_ratio("total", "priced").alias("avg_fare"), "min_fare", "max_fare",
    )


def flights_fare_levels(spark, base):
    return fare_levels(_t(spark, base, "ticket_flights"), _t(spark, base, "flights"))


FARE_LEVELS_SQL = f"""
WITH {_LEGS},
r AS (SELECT f.departure_airport, f.arrival_airport, l.fare_conditions, count(*) AS legs_sold,
             count(l.amount) AS priced, sum(l.amount) AS total, min(l.amount) AS min_fare, max(l.amount) AS max_fare
      FROM legs l JOIN flights f ON l.flight_id = f.flight_id GROUP BY 1, 2, 3)
SELECT departure_airport, arrival_airport, fare_conditions, legs_sold,
       CASE WHEN priced > 0 THEN
         CAST(sign(CAST(total * 100 AS HUGEINT)) * floor((2 * abs(CAST(total * 100 AS HUGEINT)) + priced) / (2 * priced)) / 100
              AS DECIMAL(18,2)) END AS avg_fare,
       min_fare, max_fare
FROM r
"""


def booking_curve(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs sold and their mean fare by fare class and calendar days before departure, with running shares.

    Legs are counted per flight, class and day of sale before they meet the
    flights; the running sums go over one row per class and day.
    """
    sold = (
        unique_legs(ticket_flights).where(F.col("sale_date").isNotNull())
        .groupBy("flight_id", "fare_conditions", F.to_date("sale_date").alias("sold_on"))
        .agg(F.count(F.lit(1)).alias("legs"), F.count("amount").alias("priced"), F.sum("amount").alias("total"))
    )
    days = F.datediff("scheduled_departure", "sold_on").alias("days_before")
    per_day = (
        sold.join(flights.select("flight_id", "scheduled_departure"), "flight_id")
        .groupBy("fare_conditions", days)
        .agg(F.sum("legs").alias("legs_sold"), F.sum("priced").alias("priced"), F.sum("total").alias("total"))
    )
    whole = Window.partitionBy("fare_conditions")
    so_far = whole.orderBy(F.desc("days_before")).rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("legs_so_far", F.sum("legs_sold").over(so_far)).select(
        "fare_conditions", "days_before", "legs_sold",
        F.try_divide(F.col("total").cast("double"), F.col("priced").cast("double")).alias("mean_fare"),
        "legs_so_far", percent_of("legs_so_far", F.sum("legs_sold").over(whole)).alias("sold_percent"),
    )


def flights_booking_curve(spark, base):
    return booking_curve(_t(spark, base, "ticket_flights"), _t(spark, base, "flights"))


BOOKING_CURVE_SQL = f"""
WITH {_LEGS},
d AS (SELECT l.fare_conditions, CAST(CAST(f.scheduled_departure AS DATE) - CAST(l.sale_date AS DATE) AS INTEGER)
             AS days_before, l.amount
      FROM legs l JOIN flights f ON l.flight_id = f.flight_id WHERE l.sale_date IS NOT NULL),
g AS (SELECT fare_conditions, days_before, count(*) AS legs_sold,
             CAST(sum(amount) AS DOUBLE) / NULLIF(count(amount), 0) AS mean_fare FROM d GROUP BY 1, 2)
SELECT *, CAST(sum(legs_sold) OVER (PARTITION BY fare_conditions ORDER BY days_before DESC) AS BIGINT) AS legs_so_far,
       sum(legs_sold) OVER (PARTITION BY fare_conditions ORDER BY days_before DESC) * 100.0
         / sum(legs_sold) OVER (PARTITION BY fare_conditions) AS sold_percent
FROM g
"""


def punctuality(flights: DataFrame, late_from: int = 15) -> DataFrame:
    """Mean delays in minutes, and the share of arrivals less than ``late_from`` minutes late, per directed route.

    Flights that have not landed are left out; early ones have negative delays.
    """
    late = elapsed("MINUTE", "scheduled_arrival", "actual_arrival")
    return (
        flights.where(F.col("actual_arrival").isNotNull())
        .groupBy("departure_airport", "arrival_airport")
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.avg(elapsed("MINUTE", "scheduled_departure", "actual_departure")).alias("mean_departure_delay"),
            F.avg(late).alias("mean_arrival_delay"),
            percent_of(F.count_if(late < late_from), F.count(F.lit(1))).alias("on_time_percent"),
        )
    )


def flights_punctuality(spark, base):
    return punctuality(_t(spark, base, "flights"))


PUNCTUALITY_SQL = """
WITH d AS (SELECT departure_airport, arrival_airport,
                  trunc(epoch(actual_departure - scheduled_departure) / 60) AS left_late,
                  trunc(epoch(actual_arrival - scheduled_arrival) / 60) AS came_late
           FROM flights WHERE actual_arrival IS NOT NULL)
SELECT departure_airport, arrival_airport, count(*) AS landed, avg(left_late) AS mean_departure_delay,
       avg(came_late) AS mean_arrival_delay, count(*) FILTER (WHERE came_late < 15) * 100.0 / count(*) AS on_time_percent
FROM d GROUP BY 1, 2
"""


def in_air(flights: DataFrame) -> DataFrame:
    """The most flights from each airport that were in the air at once on each day, and when that was first so.

    A flight is in the air from its actual departure up to, but not at, its actual
    arrival.  Departures add one and landings take one away; the running total of these changes is the number in the
    air.  A flight over midnight also marks the start of each further day, with no change, so that
    the day is counted even if nothing else happens on it.
    """
    flown = flights.where("actual_arrival > actual_departure").select("departure_airport", "actual_departure", "actual_arrival")
    left, landed = F.to_date("actual_departure"), F.to_date(F.col("actual_arrival") - F.expr("INTERVAL '0.000001' SECOND"))
    midnights = F.transform(
        F.when(landed > left, F.sequence(F.date_add(left, 1), landed)).otherwise(F.array().cast("array<date>")),
        lambda day: F.struct(day.cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change")))
    ends = F.array(*(F.struct(F.col(c).alias("at"), F.lit(n).cast("long").alias("change"))
                     for c, n in (("actual_departure", 1), ("actual_arrival", -1))))
    changes = flown.select("departure_airport", F.inline(F.concat(ends, midnights)))
    totals = running_totals(changes, ["departure_airport"], "at", ["change"], F.to_date("at"))
    return (
        totals.where("change > 0").groupBy("departure_airport", F.to_date("at").alias("day"))
        .agg(F.max("change").alias("peak"), F.min_by("at", F.struct(-F.col("change"), "at")).alias("peak_at"))
    )


def flights_in_air(spark, base):
    return in_air(_t(spark, base, "flights"))


IN_AIR_SQL = """
WITH f AS (SELECT departure_airport, actual_departure AS d, actual_arrival AS a FROM flights WHERE actual_arrival > actual_departure),
days AS (SELECT DISTINCT departure_airport, CAST(unnest(generate_series(date_trunc('day', d), a - INTERVAL 1 MICROSECOND,
                INTERVAL 1 DAY)) AS TIMESTAMP) AS m FROM f),
moments AS (SELECT departure_airport, m AS t FROM days UNION SELECT departure_airport, d FROM f),
n AS (SELECT m.departure_airport, m.t, count(*) AS n FROM moments m JOIN f
      ON f.departure_airport = m.departure_airport AND f.d <= m.t AND m.t < f.a GROUP BY 1, 2)
SELECT departure_airport, CAST(t AS DATE) AS day, n AS peak, t AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY departure_airport, CAST(t AS DATE) ORDER BY n DESC, t) = 1
"""


def connections(flights: DataFrame, max_legs: int = 3, min_change: int = 45) -> DataFrame:
    """Earliest arrival from every airport at every other on each day, with up to ``max_legs`` flights.

    The first flight leaves on ``travel_day``, each further one at least
    ``min_change`` minutes after the arrival before it, and the last arrives before the next day ends.

    Journeys grow by one flight at a time.  After each step only the earliest arrival at each airport is kept: whoever
    arrives later with as many flights can catch nothing more.  So journeys never number more than pairs of airports on a day.
    """
    day = F.to_date("scheduled_departure")
    legs = flights.where((F.col("scheduled_arrival") > F.col("scheduled_departure")) & (F.coalesce("status", F.lit("")) != "Cancelled"))
    legs = legs.select(
        F.col("departure_airport").alias("at"), day.alias("on"), F.col("scheduled_departure").alias("leaves_at"),
        F.col("arrival_airport").alias("destination"), F.col("scheduled_arrival").alias("arrives_at"), "flight_id")
    in_time = F.col("arrives_at") < F.date_add("travel_day", 2).cast("timestamp_ntz")
    places = ["origin", "travel_day", "destination"]

    def earliest(journeys: DataFrame) -> DataFrame:
        found = journeys.where(in_time & (F.col("destination") != F.col("origin"))).groupBy(*places).agg(
            F.min(F.struct("arrives_at", "legs", "flight_ids")).alias("best"))
        return found.select(*places, "best.*")

    reached = earliest(legs.select(F.col("at").alias("origin"), F.col("on").alias("travel_day"), "destination", "arrives_at",
                                   F.lit(1).alias("legs"), F.array("flight_id").alias("flight_ids")))
    found = reached
    for number in range(2, max_legs + 1):
        # The next flight leaves on the day of arrival or, at the latest, on the day after the first one.
        ready = F.col("arrives_at") + F.make_dt_interval(mins=F.lit(min_change))
        waiting = reached.select("origin", "travel_day", F.col("destination").alias("at"), ready.alias("ready_at"), "flight_ids",
                                 F.explode(F.array("travel_day", F.date_add("travel_day", 1))).alias("on"))
        onward = waiting.where(F.col("on") >= F.to_date("ready_at")).join(legs, ["at", "on"]).where("leaves_at >= ready_at")
        reached = earliest(onward.select("origin", "travel_day", "destination", "arrives_at", F.lit(number).alias("legs"),
                                         F.concat("flight_ids", F.array("flight_id")).alias("flight_ids")))
        found = found.unionByName(reached)
    return earliest(found)


def flights_connections(spark, base):
    return connections(_t(spark, base, "flights"))


# All columns but flight_ids: several journeys can be equally good.
EARLIEST_ARRIVALS_SQL = """
WITH f AS (SELECT departure_airport AS o, arrival_airport AS d, scheduled_departure AS l, scheduled_arrival AS a
           FROM flights WHERE status <> 'Cancelled' AND scheduled_arrival > scheduled_departure AND arrival_airport <> departure_airport),
one AS (SELECT o, CAST(l AS DATE) AS day, d, a, 1 AS legs FROM f),
two AS (SELECT DISTINCT one.o, day, f.d, f.a, 2 AS legs FROM one JOIN f
        ON f.o = one.d AND f.d <> one.o AND f.l >= one.a + INTERVAL 45 MINUTE AND f.a < day + INTERVAL 2 DAY),
three AS (SELECT two.o, day, f.d, f.a, 3 AS legs FROM two JOIN f
          ON f.o = two.d AND f.d <> two.o AND f.l >= two.a + INTERVAL 45 MINUTE AND f.a < day + INTERVAL 2 DAY)
SELECT o AS origin, day AS travel_day, d AS destination, a AS arrives_at, legs
FROM (FROM one UNION ALL FROM two UNION ALL FROM three) WHERE a < day + INTERVAL 2 DAY
QUALIFY row_number() OVER (PARTITION BY o, day, d ORDER BY a, legs) = 1
"""
