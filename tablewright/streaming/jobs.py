"""Streaming jobs: report upsert, weekly case totals, payment load and store revenue."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import parse_count
from tablewright.operators import bag_difference, latest_per_key
from tablewright.operators.versions import changes, commit_version, current_parts, last_tag, read_changes, read_current
from tablewright.session import fresh_dir
from tablewright.sources import read_stream, read_table

REPORT_COLUMNS = (
    "iso_code string, continent string, location string, date timestamp_ntz, population double, "
    "total_cases double, new_cases double, total_deaths bigint, new_deaths bigint, reported_at timestamp_ntz"
)


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle`` on every micro-batch of everything available now, then stop.

    The checkpoint records which input files each batch read, so a restarted
    run resumes after the last completed batch.
    """
    def cached(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times (labels, merge); keep it for the
        # batch's duration.  A lost executor's blocks are re-read from the files.
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    q = (
        stream.writeStream.foreachBatch(cached)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


MONTH = "__month"


def _month(c: str):
    """Partition label of a row: the month of ``c`` as 'YYYY-MM' ('unknown' without a date)."""
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit("unknown"))


def _labels(df: DataFrame) -> list[str]:
    """The months in ``df``, of which its time span has few."""
    return sorted(r[0] for r in df.select(MONTH).distinct().collect())


def _fresh_batch(spark: SparkSession, root: str, batch_id: int, stream: str) -> bool:
    """False when this stream already committed this batch (a replay after a restart)."""
    done = last_tag(spark, root, stream)
    return done is None or batch_id > done


# ---------------------------------------------------------------- report upsert


def typed_reports(batch: DataFrame) -> DataFrame:
    """Death reports with the location trimmed and the death counts read as integers."""
    return batch.select(
        "iso_code",
        "continent",
        F.rtrim("location").alias("location"),
        "date",
        "population",
        "total_cases",
        "new_cases",
        parse_count("total_deaths").alias("total_deaths"),
        parse_count("new_deaths").alias("new_deaths"),
        "reported_at",
    )


def upsert_reports(spark: SparkSession, source_base: str, root: str, files_per_batch: int | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """Merge arriving death reports into a table of one current row per location and day.

    A row replaces the stored one only if its ``reported_at`` is later, so
    late-arriving older reports and exact repeats change nothing.  The target
    is kept in monthly partitions of the report date, and each batch reads
    and rewrites only the months it touches.  Returns the final target.
    """
    checkpoint = checkpoint or f"{root}/_checkpoint"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not _fresh_batch(spark, root, batch_id, checkpoint):
            return
        incoming = typed_reports(batch).withColumn(MONTH, _month("date"))
        months = _labels(incoming)
        if not months:
            return
        # Only the months this batch touches are read back and rewritten.
        prev = read_current(spark, root, REPORT_COLUMNS, parts=months)
        both = incoming if prev is None else prev.withColumn(MONTH, _month("date")).unionByName(incoming)
        merged = latest_per_key(both, ["location", "date"], "reported_at")
        commit_version({"": merged}, root, tag=batch_id, writer=checkpoint, partitions={"": (MONTH, months)})

    stream = read_stream(spark, source_base, "covid_deaths", files_per_batch)
    _run(stream, checkpoint, merge)
    out = read_current(spark, root, REPORT_COLUMNS)
    return out if out is not None else spark.createDataFrame([], REPORT_COLUMNS)


def covid_report_upsert(spark: SparkSession, base: str) -> DataFrame:
    return upsert_reports(spark, base, fresh_dir(spark, "covid_report_upsert"))


# ---------------------------------------------------------------- weekly cases

CURRENT_COLUMNS = "continent string, location string, date timestamp_ntz, new_cases double, reported_at timestamp_ntz"
WEEKLY_COLUMNS = "continent string, week_start date, new_cases double, report_days bigint"


def _week(c: str):
    """The Monday (as a date) of the week holding ``c``."""
    return F.date_trunc("week", c).cast("date")


def weekly_totals(current: DataFrame) -> DataFrame:
    """New cases and reported location-days per continent and Monday-starting week."""
    return (
        current.where(F.col("continent").isNotNull())
        .groupBy("continent", _week("date").alias("week_start"))
        .agg(F.sum("new_cases").alias("new_cases"), F.count(F.lit(1)).alias("report_days"))
    )


def weekly_cases_stream(spark: SparkSession, source_base: str, root: str, files_per_batch: int | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Weekly new cases per continent, kept current as revisions arrive.

    Each batch merges its reports into the table of current reports (latest
    ``reported_at`` per location and day, kept in monthly partitions of which
    only the touched ones are rewritten) and recomputes only the weeks it
    touched, for every continent, so a revision that moves a day's counts -
    or its continent - updates weeks emitted long before.  The weekly table
    itself has one row per continent and week and is rewritten whole.
    """
    checkpoint = checkpoint or f"{root}/_checkpoint"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not _fresh_batch(spark, root, batch_id, checkpoint):
            return
        incoming = batch.select(
            "continent", F.rtrim("location").alias("location"), "date", "new_cases", "reported_at"
        ).withColumn(MONTH, _month("date"))
        weeks = sorted(r[0] for r in incoming.select(_week("date")).distinct().collect() if r[0] is not None)
        if not weeks:
            return
        # Every month holding a day of a touched week is read back and rewritten.
        months = sorted(
            {(w + dt.timedelta(days=d)).strftime("%Y-%m") for w in weeks for d in range(7)}
            | set(_labels(incoming))
        )
        stored = current_parts(spark, root, "current", months)
        # Months written: those the batch brings plus those already holding rows.
        months = sorted(set(_labels(incoming)) | set(stored))
        both = incoming
        if stored:
            prev = spark.read.schema(CURRENT_COLUMNS).parquet(*stored.values())
            both = prev.withColumn(MONTH, _month("date")).unionByName(incoming)
        current = latest_per_key(both, ["location", "date"], "reported_at")
        touched = spark.createDataFrame([(w,) for w in weeks], "week_start date")
        fresh = weekly_totals(current.where(_week("date").isin(weeks)))
        old = read_current(spark, root, WEEKLY_COLUMNS, name="weekly")
        kept = None if old is None else old.join(touched, "week_start", "left_anti")
        weekly = fresh if kept is None else kept.unionByName(fresh)
        commit_version({"current": current, "weekly": weekly}, root, tag=batch_id, writer=checkpoint,
                       partitions={"current": (MONTH, months)})

    stream = read_stream(spark, source_base, "covid_deaths", files_per_batch)
    _run(stream, checkpoint, merge)
    out = read_current(spark, root, WEEKLY_COLUMNS, name="weekly")
    return out if out is not None else spark.createDataFrame([], WEEKLY_COLUMNS)


def covid_weekly_cases_stream(spark: SparkSession, base: str) -> DataFrame:
    return weekly_cases_stream(spark, base, fresh_dir(spark, "covid_weekly_cases"))


# ---------------------------------------------------------------- payment load

PAYMENT_COLUMNS = (
    "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount decimal(18,2), "
    "payment_date timestamp_ntz, last_update timestamp_ntz"
)
QUARANTINE_COLUMNS = PAYMENT_COLUMNS + ", reason string"


def classify_payments(batch: DataFrame, customers: DataFrame, rentals: DataFrame) -> DataFrame:
    """Payments with ``reason``: 'unknown_customer', 'unknown_rental' or null for a good row.

    Only the ids asked for are looked up, so a small batch moves neither table.
    """
    def known(table: DataFrame, key: str, mark: str) -> DataFrame:
        asked = batch.select(key).distinct()
        return table.select(key).join(asked, key, "left_semi").distinct().withColumn(mark, F.lit(True))

    j = batch.join(known(customers, "customer_id", "__c"), "customer_id", "left")
    j = j.join(known(rentals, "rental_id", "__r"), "rental_id", "left")
    reason = (
        F.when(F.col("__c").isNull(), F.lit("unknown_customer"))
        .when(F.col("rental_id").isNotNull() & F.col("__r").isNull(), F.lit("unknown_rental"))
    )
    cols = [c.split()[0] for c in PAYMENT_COLUMNS.split(", ")]
    return j.select(*cols, reason.alias("reason"))


def _good(checked: DataFrame) -> DataFrame:
    return latest_per_key(checked.where(F.col("reason").isNull()).drop("reason"), ["payment_id"], "last_update")


def _bad(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).distinct()


def _checked(spark: SparkSession, root: str) -> DataFrame:
    found = read_changes(spark, root, QUARANTINE_COLUMNS, "checked")
    return found if found is not None else spark.createDataFrame([], QUARANTINE_COLUMNS)


def loaded_payments(spark: SparkSession, root: str) -> DataFrame:
    """The clean payments loaded into ``root``: the latest row of each payment id."""
    return _good(_checked(spark, root))


def quarantined_payments(spark: SparkSession, root: str) -> DataFrame:
    """The payments refused by loads into ``root``, each once, with the reason."""
    return _bad(_checked(spark, root))


def load_payments(spark: SparkSession, source_base: str, root: str, files_per_batch: int | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Load raw payments into a clean table of one row per payment id, quarantining bad rows.

    A batch only adds its own checked rows.  Readers take, among rows sharing a payment id, the one with the latest
    ``last_update``, so a correction replaces a row wherever that lies, and a replayed batch or a rerun over the
    same input changes nothing.  From time to time a batch merges all rows so far.  Good and bad
    rows are committed together.  Returns the final clean table.
    """
    checkpoint = checkpoint or f"{root}/_checkpoint"
    customers = read_table(spark, source_base, "film_customer")
    rentals = read_table(spark, source_base, "rental")

    def merged(checked: DataFrame) -> DataFrame:
        return _good(checked).withColumn("reason", F.lit(None).cast("string")).unionByName(_bad(checked))

    def add(batch: DataFrame, batch_id: int) -> None:
        if _fresh_batch(spark, root, batch_id, checkpoint):
            rows = classify_payments(batch, customers, rentals)
            tables, parts = changes(rows, root, QUARANTINE_COLUMNS, "checked", merged)
            commit_version(tables, root, tag=batch_id, writer=checkpoint, partitions=parts)

    _run(read_stream(spark, source_base, "payment", files_per_batch), checkpoint, add)
    return loaded_payments(spark, root)


def films_payment_load(spark: SparkSession, base: str) -> DataFrame:
    return load_payments(spark, base, fresh_dir(spark, "payment_load"))


def reconcile_payments(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Payments that the raw and the loaded table do not hold equally often: missing, extra, changed or repeated."""
    return bag_difference(raw, loaded, "payment_id").withColumnsRenamed(
        {"left_rows": "raw_rows", "right_rows": "loaded_rows"})


def films_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    loaded = load_payments(spark, base, fresh_dir(spark, "payment_reconciliation"))
    return reconcile_payments(read_table(spark, base, "payment"), loaded)


# ---------------------------------------------------------------- store revenue

REVENUE_COLUMNS = "store_id int, day date, revenue decimal(28,2), payments bigint"
COUNTED_COLUMNS = "payment_id bigint, rental_id bigint, amount decimal(18,2), payment_date timestamp_ntz"


def store_revenue(payments: DataFrame, rentals: DataFrame, copies: DataFrame) -> DataFrame:
    """Revenue and number of ``payments`` per store and day; without a known rental and copy the store is null.

    Only the rentals asked for meet the copies, so a small batch moves neither
    table; payments without a rental skip the joins.
    """
    rented = payments.where(F.col("rental_id").isNotNull())
    stores = (
        rentals.select("rental_id", "inventory_id").join(rented.select("rental_id").distinct(), "rental_id")
        .join(copies.select("inventory_id", "store_id"), "inventory_id").select("rental_id", "store_id")
    )
    other = payments.where(F.col("rental_id").isNull()).withColumn("store_id", F.lit(None).cast("int"))
    return (
        rented.join(stores, "rental_id", "left").unionByName(other)
        .groupBy("store_id", F.to_date("payment_date").alias("day"))
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )


def daily_revenue_stream(spark: SparkSession, source_base: str, root: str, files_per_batch: int | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Revenue and payment count per store and payment day, from a payment stream.

    Payments not counted before are added to the days they belong to, however late they arrive.  The ids of counted
    payments are kept sorted in one table, to which a batch adds its own; of the
    others it reads only those between its lowest and highest id.  Nothing is held in streaming state.  Ids and revenue are
    committed together, so a restart neither loses nor double counts.
    """
    checkpoint = checkpoint or f"{root}/_checkpoint"
    rentals = read_table(spark, source_base, "rental")
    copies = read_table(spark, source_base, "inventory")
    columns = [c.split()[0] for c in COUNTED_COLUMNS.split(", ")]

    def by_id(ids: DataFrame) -> DataFrame:
        return ids.repartitionByRange("payment_id").sortWithinPartitions("payment_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not _fresh_batch(spark, root, batch_id, checkpoint):
            return
        arrived = batch.select(*columns).dropDuplicates(["payment_id"])
        counted = read_changes(spark, root, "payment_id bigint", "counted")
        if counted is not None:
            low, high = batch.agg(F.min("payment_id"), F.max("payment_id")).first()
            near = F.col("payment_id").isNull() | F.col("payment_id").between(low, high)
            counted = counted.where(near)
            arrived = arrived.join(counted, arrived["payment_id"].eqNullSafe(counted["payment_id"]), "left_anti")
        # Written once: ids and revenue come from the same rows.
        folder = f"{root}/arrived/{batch_id}-{uuid.uuid4().hex[:8]}"
        arrived.write.parquet(folder)
        fresh = spark.read.schema(COUNTED_COLUMNS).parquet(folder)
        revenue = store_revenue(fresh, rentals, copies)
        earlier = read_current(spark, root, REVENUE_COLUMNS, name="revenue")
        if earlier is not None:
            revenue = earlier.unionByName(revenue).groupBy("store_id", "day").agg(
                F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("payments").alias("payments"))
        ids, parts = changes(by_id(fresh.select("payment_id")), root, "payment_id bigint", "counted", by_id)
        commit_version({"revenue": revenue} | ids, root, tag=batch_id, writer=checkpoint, partitions=parts)

    _run(read_stream(spark, source_base, "payment", files_per_batch), checkpoint, merge)
    out = read_current(spark, root, REVENUE_COLUMNS, name="revenue")
    return out if out is not None else spark.createDataFrame([], REVENUE_COLUMNS)


def films_daily_revenue_stream(spark: SparkSession, base: str) -> DataFrame:
    return daily_revenue_stream(spark, base, fresh_dir(spark, "daily_revenue"))


# ---------------------------------------------------------------- SQL of the final states

REPORT_UPSERT_SQL = """
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
  CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\\.0)?')
       THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
  CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\\.0)?')
       THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths,
  reported_at
FROM (SELECT * EXCLUDE (location), rtrim(location) AS location FROM covid_deaths)
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
"""

WEEKLY_CASES_STREAM_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT * EXCLUDE (location), rtrim(location) AS location FROM covid_deaths)
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1)
SELECT continent, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(new_cases) AS new_cases,
       count(*) AS report_days
FROM cur WHERE continent IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_LOAD_SQL = """
SELECT p.* FROM payment p
WHERE p.customer_id IN (SELECT customer_id FROM film_customer)
  AND (p.rental_id IS NULL OR p.rental_id IN (SELECT rental_id FROM rental))
QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY p.last_update DESC) = 1
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH counted AS (
  SELECT * EXCLUDE (side), count(*) FILTER (side = 'raw') AS raw_rows, count(*) FILTER (side = 'loaded') AS loaded_rows
  FROM (SELECT *, 'raw' AS side FROM payment UNION ALL SELECT *, 'loaded' FROM ({PAYMENT_LOAD_SQL})) GROUP BY ALL),
sides AS (
  SELECT *, sum(raw_rows) OVER k AS raw_of_id, sum(loaded_rows) OVER k AS loaded_of_id
  FROM counted WINDOW k AS (PARTITION BY payment_id))
SELECT * EXCLUDE (raw_of_id, loaded_of_id),
  CASE WHEN loaded_of_id = 0 THEN 'missing' WHEN raw_of_id = 0 THEN 'extra'
       WHEN raw_rows > 0 AND loaded_rows > 0 THEN 'repeated' ELSE 'changed' END AS difference
FROM sides WHERE raw_rows <> loaded_rows
"""

DAILY_REVENUE_STREAM_SQL = """
WITH pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
st AS (SELECT r.rental_id, i.store_id FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id)
SELECT st.store_id, CAST(p.payment_date AS DATE) AS day, sum(p.amount) AS revenue, count(*) AS payments
FROM pay p LEFT JOIN st ON p.rental_id = st.rental_id GROUP BY 1, 2
"""
