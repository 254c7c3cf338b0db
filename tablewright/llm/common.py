"""Steps that several of the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import fresh_dir

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Most rows that go to Python at once where rows hold whole texts.
BATCH = 500
#: A hash is cut into 2 ** RANGE_BITS ranges of equal width.
RANGE_BITS = 12


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One parquet table below ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def without(df: DataFrame, new: list[str], used: list[str]) -> DataFrame:
    """``df`` without the columns that ``new`` ones replace and without names that start with an underscore.

    The operators name their working columns with an underscore.  Columns in ``used`` stay.
    """
    names = {n.lower() for n in new}
    return df.select(*(F.col(f"`{c}`") for c in df.columns
                       if c in used or not (c.lower() in names or c.startswith("_"))))


def carrying(docs: DataFrame, used: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` after ``step``, which sees only the columns ``used``; all others come through as they are, whatever their names."""
    rest = [c for c in docs.columns if c not in used]
    kept = F.struct(*(F.col(f"`{c}`") for c in rest)) if rest else F.lit(None)
    done = step(docs.select(*(c for c in docs.columns if c in used), kept.alias("others")))
    return done.select(*(F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that survive a lost executor instead of
    repeating the work behind ``df``.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, key: str, count: int, total: int) -> DataFrame:
    """``count`` of the ``total`` rows of ``df`` at most, chosen by a hash of ``key``.

    Only the rows with the lowest hashes compete, some four times as many as are
    wanted, so what the tasks send to the caller does not grow with their number.
    """
    mark = F.xxhash64(key)
    if 4 * count < total:
        df = df.filter(mark < F.lit(4 * count * 2 ** 64 // total - 2 ** 63))
    return df.orderBy(mark, key).limit(count)


def small_batches(spark: SparkSession) -> None:
    """Let this session send at most ``BATCH`` rows at once to Python, from now on; a lower setting stays.

    Both sides hold a batch as a whole, and its texts may be long.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH:
        spark.conf.set(name, str(BATCH))


def slices(batches: Iterator[pa.RecordBatch], rows: int = BATCH) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task makes of long texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def identified(docs: DataFrame, text: str, key: str) -> DataFrame:
    """What tells documents apart - a hash of id and text, and the id, null last - with the id as it is and the text."""
    return docs.select(
        F.xxhash64(key, text).alias("_key"), F.coalesce(F.col(key).cast("long"), F.lit(2 ** 63 - 1)).alias("_id"),
        F.col(key).alias("_own"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))


def hash_range(key: Column) -> Column:
    """The range (an int that grows with the key) of a 64-bit hash."""
    return F.shiftright(key, 64 - RANGE_BITS).cast("int")


def number_within(df: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in column ``out``.

    Rows follow a hash of ``order``, cut into ranges: each range is numbered by
    itself and starts after the rows of the ranges before it, so that no task
    needs a whole group.  ``df`` is read twice and must give the same rows
    each time.
    """
    keyed = df.withColumn("_key", F.xxhash64(*order)).withColumn("_range", hash_range(F.col("_key")))
    counts = keyed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_range").orderBy("_key", *order)
    return (
        keyed.join(starts, [group, "_range"])
        .withColumn(out, F.col("_start") + F.row_number().over(inside) - 1)
        .drop("_key", "_range", "_start")
    )
