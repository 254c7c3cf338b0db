"""Property-sale cleaning: standardise dates, fill missing addresses from
other sales of the parcel, split addresses, recode flags, remove repeat
entries, impute missing prices with the lower median and report outliers.

Each step is a DataFrame -> DataFrame function; :func:`clean` chains them in
the order in which each step's input depends on the previous one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import mean_money, parse_sale_date, split_first, split_from_right
from tablewright.operators import (
    interpolated_quantiles,
    lower_median,
    number_within_group,
    running_totals,
    write_range_clustered,
)
from tablewright.operators.layout import default_files
from tablewright.session import fresh_dir
from tablewright.sources import SCHEMAS, read_table

PRICE = "sale_price"
PRICE_TYPE = "decimal(18,2)"
# Columns that identify one sale entered more than once.
DUPLICATE_KEYS = ("parcel_id", "property_address", "sale_price", "sale_date", "legal_reference")
# The same once dates are read from their spellings.
CLEANED_KEYS = ("parcel_id", "property_address", "sale_price", "sale_date_converted", "legal_reference")
# Raw columns dropped once their cleaned forms exist.
RAW_COLUMNS = ("owner_address", "tax_district", "property_address", "sale_date")


def _sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "housing_sales")


def _one_value(spark: SparkSession, name: str, value, type_: str) -> DataFrame:
    """A one-row result holding a value computed by distributed passes."""
    return spark.range(1).select(F.lit(value).cast(type_).alias(name))


# ---------------------------------------------------------------- dates


def standardize_date(sales: DataFrame, column: str = "sale_date") -> DataFrame:
    """Add ``sale_date_converted``: the sale date read from its several spellings, time dropped."""
    return sales.withColumn("sale_date_converted", parse_sale_date(column))


def housing_standardize_date(spark: SparkSession, base: str) -> DataFrame:
    return standardize_date(_sales(spark, base))


_DATE_SQL = (
    "CAST(coalesce(try_strptime(trim(sale_date), '%B %d, %Y'), try_strptime(trim(sale_date), '%Y-%m-%d'), "
    "try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S')) AS DATE)"
)
STANDARDIZE_DATE_SQL = f"SELECT *, {_DATE_SQL} AS sale_date_converted FROM housing_sales"


def by_parcel(sales: DataFrame) -> DataFrame:
    """Every sale, parcel by parcel."""
    return sales.orderBy("parcel_id")


def housing_by_parcel(spark: SparkSession, base: str) -> DataFrame:
    return by_parcel(_sales(spark, base))


BY_PARCEL_SQL = "SELECT * FROM housing_sales"

# ---------------------------------------------------------------- addresses


def address_candidates(sales: DataFrame) -> DataFrame:
    """Each sale lacking an address paired with every other sale of its parcel.

    Only sales without an address enter the left side of the equi-join, so
    the output grows with (sales lacking an address) x (sales of the same
    parcel), which is what the listing asks for, and no more.
    """
    a = sales.where(F.col("property_address").isNull()).select("unique_id", "parcel_id", "property_address")
    b = sales.select(
        F.col("unique_id").alias("donor_unique_id"),
        F.col("parcel_id").alias("donor_parcel_id"),
        F.col("property_address").alias("donor_address"),
    )
    pairs = a.join(b, (a.parcel_id == b.donor_parcel_id) & (a.unique_id != b.donor_unique_id))
    return pairs.select(
        "unique_id",
        "parcel_id",
        "property_address",
        "donor_unique_id",
        "donor_parcel_id",
        "donor_address",
        F.coalesce("property_address", "donor_address").alias("filled_address"),
    )


def housing_address_candidates(spark: SparkSession, base: str) -> DataFrame:
    return address_candidates(_sales(spark, base))


ADDRESS_CANDIDATES_SQL = """
SELECT a.unique_id, a.parcel_id, a.property_address, b.unique_id AS donor_unique_id,
       b.parcel_id AS donor_parcel_id, b.property_address AS donor_address,
       coalesce(a.property_address, b.property_address) AS filled_address
FROM housing_sales a JOIN housing_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""


def fill_from_group(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Fill a null ``value`` from the row of the same ``key`` with the lowest ``order`` that has one.

    Rows that already have a value pass through without a shuffle.  Donors
    are found with a partially aggregated ``min_by`` per key (one row per key
    leaves each map task, however hot the key), and only the rows lacking a
    value are joined to them.  Row count and column order are unchanged.
    """
    donors = (
        df.where(F.col(value).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(value, order).alias("__donor"))
    )
    have = df.where(F.col(value).isNotNull())
    lack = (
        df.where(F.col(value).isNull())
        .join(donors, key, "left")
        .withColumn(value, F.col("__donor"))
        .select(*df.columns)
    )
    return have.unionByName(lack)


def fill_address(sales: DataFrame) -> DataFrame:
    """Fill each missing property address from the lowest-id other sale of the parcel that has one."""
    return fill_from_group(sales, "parcel_id", "property_address", "unique_id")


def housing_fill_address(spark: SparkSession, base: str) -> DataFrame:
    return fill_address(_sales(spark, base))


FILL_ADDRESS_SQL = """
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM housing_sales WHERE property_address IS NOT NULL GROUP BY parcel_id
)
SELECT s.* REPLACE (coalesce(s.property_address, d.donor) AS property_address)
FROM housing_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id
"""


def address_preview(sales: DataFrame) -> DataFrame:
    """The raw property and owner address texts of every sale."""
    return sales.select("property_address", "owner_address")


def housing_address_preview(spark: SparkSession, base: str) -> DataFrame:
    return address_preview(_sales(spark, base))


ADDRESS_PREVIEW_SQL = "SELECT property_address, owner_address FROM housing_sales"


def split_property_address(sales: DataFrame) -> DataFrame:
    """Split the property address at its first comma into street and city (leading space kept)."""
    street, city = split_first("property_address", ",")
    return sales.withColumns({"property_split_address": street, "property_split_city": city})


def housing_split_property_address(spark: SparkSession, base: str) -> DataFrame:
    return split_property_address(_sales(spark, base))


SPLIT_PROPERTY_ADDRESS_SQL = """
SELECT *,
  CASE WHEN strpos(property_address, ',') > 0
       THEN substr(property_address, 1, strpos(property_address, ',') - 1) ELSE property_address END
    AS property_split_address,
  CASE WHEN strpos(property_address, ',') > 0
       THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city
FROM housing_sales
"""


def split_owner_address(sales: DataFrame) -> DataFrame:
    """Split the owner address into street, city and state, counting from the right.

    The text is cut at every comma and period; with more than four parts
    all three outputs are null, and missing or empty parts are null.
    """
    street, city, state = split_from_right("owner_address", r"[,.]", 3, 4)
    return sales.withColumns(
        {"owner_split_address": street, "owner_split_city": city, "owner_split_state": state}
    )


def housing_split_owner_address(spark: SparkSession, base: str) -> DataFrame:
    return split_owner_address(_sales(spark, base))


SPLIT_OWNER_ADDRESS_SQL = """
WITH p AS (SELECT *, regexp_split_to_array(owner_address, '[,.]') AS parts FROM housing_sales)
SELECT * EXCLUDE (parts),
  CASE WHEN len(parts) <= 4 AND len(parts) >= 3 THEN nullif(parts[len(parts) - 2], '') END AS owner_split_address,
  CASE WHEN len(parts) <= 4 AND len(parts) >= 2 THEN nullif(parts[len(parts) - 1], '') END AS owner_split_city,
  CASE WHEN len(parts) <= 4 THEN nullif(parts[len(parts)], '') END AS owner_split_state
FROM p
"""

# ---------------------------------------------------------------- flags


def vacant_counts(sales: DataFrame) -> DataFrame:
    """How often each exact spelling of the sold-as-vacant flag occurs (the null row counts 0)."""
    return (
        sales.groupBy("sold_as_vacant")
        .agg(F.count("sold_as_vacant").alias("value_count"))
        .orderBy("value_count")
    )


def housing_vacant_counts(spark: SparkSession, base: str) -> DataFrame:
    return vacant_counts(_sales(spark, base))


VACANT_COUNTS_SQL = """
SELECT sold_as_vacant, count(sold_as_vacant) AS value_count FROM housing_sales GROUP BY sold_as_vacant
"""


def recode_flag(c: Column | str) -> Column:
    """'Y' becomes 'Yes' and 'N' becomes 'No' (any case, trailing spaces ignored); other values stay."""
    c = F.col(c) if isinstance(c, str) else c
    key = F.upper(F.rtrim(c))
    return F.when(key == "Y", F.lit("Yes")).when(key == "N", F.lit("No")).otherwise(c)


def recode_vacant(sales: DataFrame) -> DataFrame:
    """Spell the sold-as-vacant flag out: Y becomes Yes and N becomes No, other values stay."""
    return sales.withColumn("sold_as_vacant", recode_flag("sold_as_vacant"))


def housing_recode_vacant(spark: SparkSession, base: str) -> DataFrame:
    return recode_vacant(_sales(spark, base))


RECODE_VACANT_SQL = """
SELECT * REPLACE (CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes'
                       WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No'
                       ELSE sold_as_vacant END AS sold_as_vacant)
FROM housing_sales
"""

# ---------------------------------------------------------------- duplicates


def _first_entries(sales: DataFrame, keys, id_column: str = "unique_id") -> DataFrame:
    """The lowest id of each group of equal ``keys`` (null keys equal)."""
    return sales.groupBy(*keys).agg(F.min(id_column).alias(id_column)).select(id_column)


def find_duplicates(sales: DataFrame, keys=DUPLICATE_KEYS) -> DataFrame:
    """Repeat entries: every sale numbered 2 or more within its group, by property address.

    The first entry of each group leaves before the numbering, so only the
    repeats themselves are sorted and stored.
    """
    repeats = sales.join(_first_entries(sales, keys), "unique_id", "left_anti")
    numbered = number_within_group(repeats, list(keys), "unique_id").withColumn("row_num", F.col("row_num") + 1)
    return numbered.orderBy(F.asc_nulls_first("property_address"))


def housing_find_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return find_duplicates(_sales(spark, base))


FIND_DUPLICATES_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                    legal_reference ORDER BY unique_id) AS INTEGER) AS row_num
  FROM housing_sales) WHERE row_num > 1
"""


def drop_duplicates(sales: DataFrame, keys=DUPLICATE_KEYS, id_column: str = "unique_id") -> DataFrame:
    """Keep only the lowest id of each group of equal ``keys`` (null keys equal).

    The first id per group comes from a partially aggregated ``groupBy``, so
    even a group holding a large share of all rows is reduced inside each map
    task; rows are then kept by a semi join on the (evenly spread) id.
    """
    return sales.join(_first_entries(sales, keys, id_column), id_column, "left_semi")


def housing_drop_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return drop_duplicates(_sales(spark, base))


DROP_DUPLICATES_SQL = """
SELECT * FROM housing_sales WHERE unique_id IN (
  SELECT min(unique_id) FROM housing_sales
  GROUP BY parcel_id, property_address, sale_price, sale_date, legal_reference)
"""


def null_audit(sales: DataFrame) -> DataFrame:
    """Sales missing a price, a (non-blank) sale date or a property address."""
    return sales.where(
        F.col("sale_price").isNull()
        | F.col("sale_date").isNull()
        | (F.trim("sale_date") == "")
        | F.col("property_address").isNull()
    )


def housing_null_audit(spark: SparkSession, base: str) -> DataFrame:
    return null_audit(_sales(spark, base))


NULL_AUDIT_SQL = """
SELECT * FROM housing_sales
WHERE sale_price IS NULL OR sale_date IS NULL OR trim(sale_date) = '' OR property_address IS NULL
"""

# ---------------------------------------------------------------- prices


def median_price(sales: DataFrame) -> DataFrame:
    """The exact lower median price: position ceil(n / 2) of the sorted non-null prices."""
    return _one_value(sales.sparkSession, "median_sale_price", lower_median(sales, PRICE), PRICE_TYPE)


def housing_median_price(spark: SparkSession, base: str) -> DataFrame:
    return median_price(_sales(spark, base))


MEDIAN_PRICE_SQL = """
WITH p AS (SELECT sale_price, row_number() OVER (ORDER BY sale_price) AS rn, count(*) OVER () AS n
           FROM housing_sales WHERE sale_price IS NOT NULL)
SELECT any_value(sale_price) AS median_sale_price FROM (SELECT 1) LEFT JOIN p ON rn = CAST(ceil(n / 2.0) AS BIGINT)
"""


def impute_price(sales: DataFrame) -> DataFrame:
    """Replace null prices with the lower median of the non-null prices."""
    median = lower_median(sales, PRICE)
    return sales.withColumn(PRICE, F.coalesce(F.col(PRICE), F.lit(median).cast(PRICE_TYPE)))


def housing_impute_price(spark: SparkSession, base: str) -> DataFrame:
    return impute_price(_sales(spark, base))


IMPUTE_PRICE_SQL = f"""
WITH p AS (SELECT sale_price, row_number() OVER (ORDER BY sale_price) AS rn, count(*) OVER () AS n
           FROM housing_sales WHERE sale_price IS NOT NULL),
m AS (SELECT sale_price AS med FROM p WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT s.* REPLACE (coalesce(s.sale_price, (SELECT med FROM m)) AS sale_price) FROM housing_sales s
"""


def price_fences(sales: DataFrame, k: float = 1.5) -> tuple:
    """(q1, q3, iqr): interpolated quartiles of the price and the fence width (q3 - q1) * k."""
    q1, q3 = interpolated_quantiles(sales, PRICE, [0.25, 0.75])
    iqr = None if q1 is None else (q3 - q1) * k
    return q1, q3, iqr


def iqr(sales: DataFrame, k: float = 1.5) -> DataFrame:
    """Price quartiles and the fence width, with ``k`` already applied."""
    q1, q3, width = price_fences(sales, k)
    return sales.sparkSession.range(1).select(
        F.lit(q1).cast("double").alias("q1"),
        F.lit(q3).cast("double").alias("q3"),
        F.lit(width).cast("double").alias("iqr"),
    )


def housing_iqr(spark: SparkSession, base: str) -> DataFrame:
    return iqr(_sales(spark, base))


IQR_SQL = """
WITH q AS (SELECT quantile_cont(CAST(sale_price AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(sale_price AS DOUBLE), 0.75) AS q3 FROM housing_sales)
SELECT q1, q3, (q3 - q1) * 1.5 AS iqr FROM q
"""


def outliers(sales: DataFrame, k: float = 1.5) -> DataFrame:
    """Sales priced strictly outside [q1 - iqr, q3 + iqr]; they are reported, not removed."""
    q1, q3, width = price_fences(sales, k)
    if q1 is None:
        return sales.where(F.lit(False))
    price = F.col(PRICE).cast("double")
    return sales.where((price < F.lit(q1 - width)) | (price > F.lit(q3 + width)))


def housing_outliers(spark: SparkSession, base: str) -> DataFrame:
    return outliers(_sales(spark, base))


OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(CAST(sale_price AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(sale_price AS DOUBLE), 0.75) AS q3 FROM housing_sales),
f AS (SELECT q1, q3, (q3 - q1) * 1.5 AS iqr FROM q)
SELECT s.* FROM housing_sales s, f
WHERE CAST(s.sale_price AS DOUBLE) < f.q1 - f.iqr OR CAST(s.sale_price AS DOUBLE) > f.q3 + f.iqr
"""


def interpolated_median(sales: DataFrame) -> DataFrame:
    """The usual median price: the mean of the two middle prices for an even count."""
    (m,) = interpolated_quantiles(sales, PRICE, [0.5])
    return _one_value(sales.sparkSession, "median_sale_price", m, "double")


def housing_interpolated_median(spark: SparkSession, base: str) -> DataFrame:
    return interpolated_median(_sales(spark, base))


INTERPOLATED_MEDIAN_SQL = "SELECT median(CAST(sale_price AS DOUBLE)) AS median_sale_price FROM housing_sales"

# Relative rank accuracy of the sketches behind the approximate jobs: 1e-4.
APPROX_ACCURACY = 10_000


def approx_median_price(sales: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """An approximate median price from a mergeable quantile sketch, in one pass."""
    return sales.agg(F.percentile_approx(PRICE, 0.5, accuracy).cast(PRICE_TYPE).alias("median_sale_price"))


def housing_approx_median_price(spark: SparkSession, base: str) -> DataFrame:
    return approx_median_price(_sales(spark, base))


def approx_price_quartiles(sales: DataFrame, k: float = 1.5, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate price quartiles and the fence width (q3 - q1) * k, in one pass."""
    qs = sales.agg(F.percentile_approx(PRICE, [0.25, 0.75], accuracy).alias("q"))
    q1, q3 = F.col("q").getItem(0).cast(PRICE_TYPE), F.col("q").getItem(1).cast(PRICE_TYPE)
    return qs.select(
        q1.alias("q1"), q3.alias("q3"), ((q3 - q1).cast("double") * F.lit(k)).alias("iqr")
    )


def housing_approx_price_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_price_quartiles(_sales(spark, base))

def price_trend(sales: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Sales, mean price and approximate median price per month of sale.

    Sale dates are read from their spellings and repeat entries are removed
    first; sales without a readable date are left out.  The median comes from
    a mergeable sketch per month (rank error at most 1 / ``accuracy`` of the
    month's prices), so a month holding most sales is never sorted in one
    task.
    """
    dated = drop_duplicates(standardize_date(sales), CLEANED_KEYS).where(F.col("sale_date_converted").isNotNull())
    return (
        dated.groupBy(F.date_format("sale_date_converted", "yyyy-MM").alias("sale_month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            mean_money(PRICE).alias("avg_price"),
            F.percentile_approx(PRICE, 0.5, accuracy).cast(PRICE_TYPE).alias("median_price"),
        )
        .orderBy("sale_month")
    )


def housing_price_trend(spark: SparkSession, base: str) -> DataFrame:
    return price_trend(_sales(spark, base))


def resale_gains(sales: DataFrame) -> DataFrame:
    """Price change and days between each sale of a parcel and the one before it.

    Sales without a readable date or a price are left out, and a sale entered
    more than once counts once, so a parcel's window holds its real sales only.
    """
    dated = standardize_date(sales).where(F.col("sale_date_converted").isNotNull() & F.col(PRICE).isNotNull())
    once = dated.groupBy(*CLEANED_KEYS).agg(F.min("unique_id").alias("unique_id"))
    order = Window.partitionBy("parcel_id").orderBy("sale_date_converted", "unique_id")
    before = F.lag(F.struct("unique_id", "sale_date_converted", PRICE)).over(order)
    return once.withColumn("before", before).where("before is not null").select(
        "unique_id",
        "parcel_id",
        F.col("sale_date_converted").alias("sold_on"),
        F.col("before.unique_id").alias("previous_id"),
        F.datediff("sale_date_converted", "before.sale_date_converted").alias("days_held"),
        (F.col(PRICE) - F.col(f"before.{PRICE}")).cast(PRICE_TYPE).alias("price_change"),
        F.try_divide(F.col(PRICE).cast("double"), F.col(f"before.{PRICE}").cast("double")).alias("price_ratio"),
    )


def housing_resale_gains(spark: SparkSession, base: str) -> DataFrame:
    return resale_gains(_sales(spark, base))


RESALE_GAINS_SQL = f"""
WITH s AS (SELECT parcel_id, property_address, sale_price, {_DATE_SQL} AS sold_on, legal_reference,
                  min(unique_id) AS unique_id FROM housing_sales GROUP BY 1, 2, 3, 4, 5),
p AS (SELECT *, lag(unique_id) OVER w AS previous_id, lag(sold_on) OVER w AS earlier, lag(sale_price) OVER w AS paid
      FROM s WHERE sold_on IS NOT NULL AND sale_price IS NOT NULL
      WINDOW w AS (PARTITION BY parcel_id ORDER BY sold_on, unique_id))
SELECT unique_id, parcel_id, sold_on, previous_id, CAST(sold_on - earlier AS INTEGER) AS days_held,
       sale_price - paid AS price_change, CAST(sale_price AS DOUBLE) / NULLIF(CAST(paid AS DOUBLE), 0) AS price_ratio
FROM p WHERE previous_id IS NOT NULL
"""


def comparable_sales(sales: DataFrame, days: int = 90, share: int = 10) -> DataFrame:
    """Each dated sale with the number and the mean price of similar sales around it.

    Similar are sales of other parcels in the same tax district, at most ``days`` earlier or later, whose total
    value differs from this sale's by at most one part in ``share`` of it.

    No two sales are ever paired.  Days are joined into blocks of 1, 2, 4 and so on, of which a few make up
    any period.  In each block, running totals by value tell how many sales there are up to either end of
    the wanted values, and their prices; the difference is the answer.  Where a parcel was sold
    again within ``days``, its sales are counted in the same way and taken off; elsewhere only the sale itself is.
    """
    # Each span of time overlaps half of the next, so that two sales up to ``days`` apart share one.
    span = F.floor(F.unix_date("sale_date_converted") / (days + 1))
    resold = (
        standardize_date(sales).where("sale_date_converted is not null and tax_district is not null")
        .select("tax_district", "parcel_id", F.explode(F.array(span, span + 1)).alias("span"))
        .groupBy("tax_district", "parcel_id", "span").agg(F.count(F.lit(1)).alias("entries"))
        .where("entries > 1").select("tax_district", "parcel_id", F.lit(True).alias("resold")).distinct()
    )
    dated = drop_duplicates(standardize_date(sales), CLEANED_KEYS).where("sale_date_converted is not null")
    district = F.struct("tax_district", F.lit("").alias("parcel_id"), F.lit(1).alias("sign"))
    parcel = F.struct("tax_district", "parcel_id", F.lit(-1).alias("sign"))
    once = dated.where("tax_district is not null and total_value is not null").join(resold, ["tax_district", "parcel_id"], "left").select(
        "unique_id", PRICE, F.col("sale_date_converted").alias("sold_on"), F.unix_date("sale_date_converted").alias("day"),
        F.col("total_value").alias("value"),
        F.when(F.col("resold"), F.array(district, parcel)).otherwise(F.array(district)).alias("groups"),
        F.expr("resold is null and parcel_id is not null").alias("alone"))
    # Written once: the sales are read several times below.
    folder = fresh_dir(sales.sparkSession, "comparable_sales")
    once.write.mode("append").parquet(folder)
    once = sales.sparkSession.read.schema(once.schema).parquet(folder)
    top = (2 * days + 1).bit_length()
    block = ["tax_district", "parcel_id", "sign", "level", "block"]
    priced = once.where(F.col(PRICE).isNotNull()).select("day", "value", PRICE, F.inline("groups"))
    known = priced.select("*", F.posexplode(F.array(*(F.shiftright("day", n) for n in range(top)))).alias("level", "block")).select(
        *block, "value", F.lit(1).cast("long").alias("count"), F.col(PRICE).alias("total"))

    def ends(level: int) -> list[Column]:
        """The blocks that a period takes at a level: the first if it is odd, and the one before the end if the end is odd."""
        first = F.shiftright(F.col("day") - days + (1 << level) - 1, level)
        end = F.shiftright(F.col("day") + days + 1, level)
        odd = [(first, first % 2 != 0), (end - 1, end % 2 != 0)]
        return [F.when((first < end) & taken, F.struct(F.lit(level).alias("level"), at.alias("block"))) for at, taken in odd]

    margin = F.expr(f"abs(value) div {share}")
    bounds = F.array(F.struct((F.col("value") + margin).alias("value"), F.lit(1).alias("side")),
                     F.struct((F.col("value") - margin - 1).alias("value"), F.lit(-1).alias("side")))
    asked = (
        once.select("unique_id", "groups", F.explode(bounds).alias("bound"),
                    F.array_compact(F.array(*(e for n in range(top) for e in ends(n)))).alias("blocks"))
        .select("unique_id", "bound", "blocks", F.inline("groups"))
        .select("unique_id", "bound.*", "tax_district", "parcel_id", "sign", F.inline("blocks"))
    )
    # Each bound is a row without a sale that keeps what it is asked for.
    bounds = asked.select(*block, "value", F.lit(0).cast("long").alias("count"), F.lit(0).cast(PRICE_TYPE).alias("total"),
                          "unique_id", (F.col("sign") * F.col("side")).alias("weight"))
    # Shorter blocks hold fewer sales, so their ranges of values are wider.
    part = F.expr(f"value div shiftleft(16384L, {top - 1} - level)")
    totals = running_totals(known.unionByName(bounds, allowMissingColumns=True), block, "value", ["count", "total"], part,
                            ["unique_id", "weight"])
    itself = once.where(F.col("alone") & F.col(PRICE).isNotNull()).select(
        "unique_id", F.lit(-1).cast("long").alias("count"), (-F.col(PRICE)).alias("total"))
    found = (
        totals.where("weight is not null")
        .select("unique_id", (F.col("weight") * F.col("count")).alias("count"), (F.col("weight") * F.col("total")).alias("total"))
        .unionByName(itself).groupBy("unique_id").agg(F.sum("count").alias("comparables"), F.sum("total").alias("total"))
    )
    mean = F.try_divide(F.col("total").cast("double"), F.col("comparables").cast("double"))
    # Size estimates leave out how often each sale asks: unhinted, this join could send all answers through the driver.
    return once.join(found.hint("merge"), "unique_id", "left").select(
        "unique_id", "sold_on", PRICE, "comparables", mean.alias("mean_price"),
        F.try_divide(F.col(PRICE).cast("double"), mean).alias("price_ratio"))


def housing_comparable_sales(spark: SparkSession, base: str) -> DataFrame:
    return comparable_sales(_sales(spark, base))


COMPARABLE_SALES_SQL = f"""
WITH s AS (SELECT *, {_DATE_SQL} AS sold_on FROM housing_sales
           QUALIFY row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sold_on, legal_reference
                                      ORDER BY unique_id) = 1),
a AS (SELECT * FROM s WHERE sold_on IS NOT NULL AND tax_district IS NOT NULL AND total_value IS NOT NULL),
m AS (SELECT a.unique_id, count(*) AS n, CAST(sum(b.sale_price) AS DOUBLE) / count(*) AS mean
      FROM a JOIN a b ON a.tax_district = b.tax_district AND a.parcel_id <> b.parcel_id AND b.sale_price IS NOT NULL
       AND abs(a.sold_on - b.sold_on) <= 90 AND abs(a.total_value - b.total_value) * 10 <= a.total_value GROUP BY 1)
SELECT a.unique_id, a.sold_on, a.sale_price, coalesce(m.n, 0) AS comparables, m.mean AS mean_price,
       CAST(a.sale_price AS DOUBLE) / NULLIF(m.mean, 0) AS price_ratio
FROM a LEFT JOIN m ON a.unique_id = m.unique_id
"""


def price_levels(pairs: list[tuple[int, int, int, float]]) -> dict[int, float | None]:
    """Price levels of months that fit pairs of sales best, by least squares.

    ``pairs`` lists earlier month, later month, number of pairs and the sum of their log price ratios.  The
    first month has level 0; months that no chain of pairs links to it have none.
    """
    months = sorted({m for pair in pairs for m in pair[:2]})
    if not months:
        return {}
    linked, size = {months[0]}, 0
    while size < len(linked):
        size = len(linked)
        linked |= {m for pair in pairs if linked & set(pair[:2]) for m in pair[:2]}
    place = {m: n for n, m in enumerate(m for m in months if m in linked)}
    weights, changes = np.zeros((size, size)), np.zeros(size)
    for earlier, later, count, change in pairs:
        if earlier in linked:
            a, b = place[earlier], place[later]
            weights[[a, b], [a, b]] += count
            weights[[a, b], [b, a]] -= count
            changes[[a, b]] += -change, change
    levels = np.append(0.0, np.linalg.solve(weights[1:, 1:], changes[1:]))
    return {m: float(levels[place[m]]) if m in linked else None for m in months}


def price_index(sales: DataFrame) -> DataFrame:
    """Monthly price index from successive sales of the same parcels; the first month has 100.

    Each pair of sales says how much prices rose between two months.  The index fits all pairs as well as can be, so
    it does not move because other kinds of parcels are sold.  Pairs are summed up by their two months, so what is solved
    for grows with the calendar and not with the sales.
    """
    dated = standardize_date(sales).where(F.col("sale_date_converted").isNotNull() & (F.col(PRICE) > 0))
    once = dated.groupBy(*CLEANED_KEYS).agg(F.min("unique_id").alias("unique_id"))
    month = F.year("sale_date_converted") * 12 + F.month("sale_date_converted") - 1
    order = Window.partitionBy("parcel_id").orderBy("sale_date_converted", "unique_id")
    sold = once.select(month.alias("later"), F.log(F.col(PRICE).cast("double")).alias("price"),
                       F.lag(month).over(order).alias("earlier"), F.lag(F.log(F.col(PRICE).cast("double"))).over(order).alias("paid"))
    sums = sold.where("earlier <> later").groupBy("earlier", "later").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("price") - F.col("paid")).alias("change"))
    found = [tuple(r) for r in sums.orderBy("earlier", "later").collect()]
    rows = [(f"{m // 12:04d}-{m % 12 + 1:02d}", sum(n for a, b, n, _ in found if m in (a, b)), None if level is None else float(100 * np.exp(level)))
            for m, level in price_levels(found).items()]
    return sales.sparkSession.createDataFrame(rows, "sale_month string, pairs long, price_index double")


def housing_price_index(spark: SparkSession, base: str) -> DataFrame:
    return price_index(_sales(spark, base))


# ---------------------------------------------------------------- layout


def drop_columns(sales: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Drop the raw address, district and sale-date columns."""
    return sales.drop(*columns)


def housing_drop_columns(spark: SparkSession, base: str) -> DataFrame:
    return drop_columns(_sales(spark, base))


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (owner_address, tax_district, property_address, sale_date) FROM housing_sales"


def write_sorted_copies(sales: DataFrame, target: str, files: int | None = None) -> dict[str, str]:
    """Write one copy of the sales per lookup key: parcel, sale date and price.

    The parcel and price copies are range-partitioned and sorted by their
    key, so a point or range lookup reads only the files and row groups
    whose min/max statistics can hold it.  The sale date exists only as text
    in several spellings, which statistics cannot order, so the date copy is
    stored in one folder per month of the date read from the text (named
    ``sale_month=YYYY-MM``; unreadable dates in the default folder), sorted
    by that date, ``sale_day``, inside; a date-range lookup names the months it
    needs and skips every other folder, and other days within a file.  Row values are unchanged in all copies.
    """
    paths = {name: f"{target}/{name}" for name in ("by_parcel", "by_sale_date", "by_price")}
    write_range_clustered(sales, paths["by_parcel"], [F.col("parcel_id")], files=files, spread=["unique_id"])
    write_range_clustered(sales, paths["by_price"], [F.col(PRICE)], files=files, spread=["unique_id"])
    day = parse_sale_date("sale_date")
    n = files or default_files(sales)
    (
        sales.withColumn("sale_month", F.date_format(day, "yyyy-MM"))
        .withColumn("sale_day", day)
        .repartitionByRange(n, F.asc_nulls_first("sale_day"), "unique_id")
        .sortWithinPartitions("sale_month", F.asc_nulls_first("sale_day"))
        .write.mode("errorifexists")
        .partitionBy("sale_month")
        .parquet(paths["by_sale_date"])
    )
    return paths


def read_sales_copy(spark: SparkSession, path: str) -> DataFrame:
    """Read a sorted copy back with the sales columns only."""
    return spark.read.parquet(path).select(*read_table_columns())


def read_table_columns() -> list[str]:
    return [c.split()[0] for c in SCHEMAS["housing_sales"].split(", ")]


def layout(sales: DataFrame, target: str) -> DataFrame:
    """Write the three sorted copies and return the parcel-ordered copy read back."""
    paths = write_sorted_copies(sales, target)
    return sales.sparkSession.read.schema(sales.schema).parquet(paths["by_parcel"])


def housing_layout(spark: SparkSession, base: str) -> DataFrame:
    return layout(_sales(spark, base), fresh_dir(spark, "housing_layout"))


LAYOUT_SQL = "SELECT * FROM housing_sales"

# ---------------------------------------------------------------- whole run


def clean(sales: DataFrame, target: str) -> DataFrame:
    """Run the whole cleaning, write the cleaned table and the outlier report below ``target``.

    Steps, in an order where each depends on the one before: dates are read
    (so the duplicate key ignores the time of day), missing addresses are
    filled (the split and the duplicate key need them), addresses are split
    and flags recoded, repeat entries removed (before the median is taken),
    missing prices set to the lower median, outliers reported on the imputed
    prices while the raw columns still exist, and the raw columns dropped.

    The filled and the deduplicated table are each written once and read back,
    so no later step repeats the fill or deduplication shuffles.  Returns the
    cleaned table read back.
    """
    spark = sales.sparkSession
    df = standardize_date(sales)
    df = fill_address(df)
    df = split_property_address(df)
    df = split_owner_address(df)
    df = recode_vacant(df)
    df.write.parquet(f"{target}/filled")
    drop_duplicates(spark.read.parquet(f"{target}/filled"), CLEANED_KEYS).write.parquet(f"{target}/deduplicated")
    deduped = spark.read.parquet(f"{target}/deduplicated")
    imputed = impute_price(deduped)
    outliers(imputed).write.parquet(f"{target}/outliers")
    drop_columns(imputed).write.parquet(f"{target}/cleaned")
    return spark.read.parquet(f"{target}/cleaned")


def housing_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean(_sales(spark, base), fresh_dir(spark, "housing_clean"))


CLEAN_SQL = f"""
WITH d AS (SELECT *, {_DATE_SQL} AS sale_date_converted FROM housing_sales),
donors AS (SELECT parcel_id, arg_min(property_address, unique_id) AS donor
           FROM housing_sales WHERE property_address IS NOT NULL GROUP BY parcel_id),
f AS (SELECT d.* REPLACE (coalesce(d.property_address, donors.donor) AS property_address)
      FROM d LEFT JOIN donors ON d.parcel_id = donors.parcel_id),
s AS (SELECT *,
  CASE WHEN strpos(property_address, ',') > 0
       THEN substr(property_address, 1, strpos(property_address, ',') - 1) ELSE property_address END
    AS property_split_address,
  CASE WHEN strpos(property_address, ',') > 0
       THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city,
  regexp_split_to_array(owner_address, '[,.]') AS parts FROM f),
o AS (SELECT * EXCLUDE (parts),
  CASE WHEN len(parts) <= 4 AND len(parts) >= 3 THEN nullif(parts[len(parts) - 2], '') END AS owner_split_address,
  CASE WHEN len(parts) <= 4 AND len(parts) >= 2 THEN nullif(parts[len(parts) - 1], '') END AS owner_split_city,
  CASE WHEN len(parts) <= 4 THEN nullif(parts[len(parts)], '') END AS owner_split_state
  FROM s),
r AS (SELECT * REPLACE (CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes'
                             WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No'
                             ELSE sold_as_vacant END AS sold_as_vacant) FROM o),
k AS (SELECT * FROM r WHERE unique_id IN (SELECT min(unique_id) FROM r
      GROUP BY parcel_id, property_address, sale_price, sale_date_converted, legal_reference)),
p AS (SELECT sale_price, row_number() OVER (ORDER BY sale_price) AS rn, count(*) OVER () AS n
      FROM k WHERE sale_price IS NOT NULL),
m AS (SELECT sale_price AS med FROM p WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT unique_id, parcel_id, land_use, coalesce(sale_price, (SELECT med FROM m)) AS sale_price,
       legal_reference, sold_as_vacant, owner_name, acreage, land_value, building_value, total_value,
       year_built, bedrooms, full_bath, half_bath, sale_date_converted, property_split_address,
       property_split_city, owner_split_address, owner_split_city, owner_split_state
FROM k
"""
