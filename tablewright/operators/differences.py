"""What sets two tables apart, row by row and with multiplicity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY, _LEFT, _RIGHT = "__key", "__in_left", "__in_right"


def bag_difference(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Each distinct row that ``left`` and ``right`` do not hold equally often, with both counts.

    ``difference`` is 'missing' if ``right`` lacks the row's ``key``, 'extra' if ``left`` lacks it,
    'repeated' if both have the very row, and otherwise 'changed'.  Nulls equal each other, in keys
    too.  Both tables have the columns of ``left``.  Equal rows are counted before they are
    shuffled, so repeats of one row never meet in a task.
    """
    columns = left.columns
    rows = left.select(*columns, F.lit(1).alias("left_rows"), F.lit(0).alias("right_rows")).unionByName(
        right.select(*columns, F.lit(0).alias("left_rows"), F.lit(1).alias("right_rows")))
    counted = rows.groupBy(*columns).agg(F.sum("left_rows").alias("left_rows"), F.sum("right_rows").alias("right_rows"))
    sides = rows.groupBy(F.col(key).alias(_KEY)).agg(
        F.max("left_rows").alias(_LEFT), F.max("right_rows").alias(_RIGHT))
    kind = (
        F.when(F.col(_RIGHT) == 0, "missing").when(F.col(_LEFT) == 0, "extra")
        .when((F.col("left_rows") > 0) & (F.col("right_rows") > 0), "repeated").otherwise("changed")
    )
    apart = counted.where(F.col("left_rows") != F.col("right_rows"))
    return apart.join(sides, F.col(key).eqNullSafe(F.col(_KEY))).select(
        *columns, "left_rows", "right_rows", kind.alias("difference"))
