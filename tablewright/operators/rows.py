"""Row selection within groups: latest report, first entry, extremes with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import work_root

_RANK = "__rank"


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group of ``keys`` under ``order``.

    NULL keys form a group of their own.  ``row_number() == 1`` lets Spark
    plan a group limit that already keeps one row per key inside each map
    task, before the shuffle, so a key holding a large share of the rows is
    cut down where it is read rather than in one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The current row of each key: the one with the greatest ``version``.

    Ties on the version are broken by the remaining columns, so the choice is
    deterministic; exact repeats collapse to one row.
    """
    rest = [c for c in df.columns if c not in keys and c != version]
    order = [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    return first_per_group(df, keys, order)


def number_within_group(df: DataFrame, keys: Sequence[str], order: str, name: str = "row_num") -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order`` ascending (NULL keys group together).

    ``order`` must be unique.  A window partitioned by the group keys would
    number a group holding a large share of the rows in a single task.
    Instead the rows are sorted globally by (keys, order); the range
    partitioner splits a hot group across many partitions.  Each row's
    global position is its partition's offset (from per-partition counts,
    one small row per partition) plus its index inside the partition, and
    its number is that position minus the position of its group's first
    row, which a partially aggregated ``groupBy`` finds.
    """
    ordered = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], F.col(order).asc_nulls_first())
    tagged = ordered.withColumn("__mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("__mid", 33).alias("__part"),
        F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("__local"),
    )
    # The ids depend on how the sorted rows are split into tasks, which
    # adaptive execution may choose differently for each reader of the sort;
    # a checkpoint in the shared folder fixes one split for all of them.
    work_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: a bounded table, safe to broadcast.
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    placed = tagged.join(F.broadcast(offsets), "__part").withColumn("__pos", F.col("__off") + F.col("__local"))
    group = [F.col(k).alias(f"__g{i}") for i, k in enumerate(keys)]
    firsts = placed.groupBy(*group).agg(F.min("__pos").alias("__first"))
    cond = [F.col(k).eqNullSafe(F.col(f"__g{i}")) for i, k in enumerate(keys)]
    return placed.join(firsts, cond).select(
        *df.columns, (F.col("__pos") - F.col("__first") + 1).cast("int").alias(name)
    )


def extreme_rows(df: DataFrame, keys: Sequence[str], value: str, largest: bool = True) -> DataFrame:
    """Rows whose ``value`` equals the largest (or smallest) of their group, ties kept.

    Rows with a NULL key or value never match, as with an equality test in a
    correlated subquery.  The extreme is found with a partially aggregated
    ``groupBy`` and joined back on the group key *and* the value, so a hot
    group's rows are spread over the join partitions by their values instead
    of landing in one window task.
    """
    agg = F.max(value) if largest else F.min(value)
    known = F.col(value).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    best = df.where(known).groupBy(*keys).agg(agg.alias(value))
    return df.join(best, on=[*keys, value], how="left_semi").select(*df.columns)
