"""Exact order statistics that scale past what one task can hold.

Spark's exact ``percentile`` and ``percentile_disc`` merge a map of every
distinct value into a single task.  Here values are found by narrowing, all
wanted ranks together: mergeable quantile sketches give cuts around each rank,
and one counting pass shows on which cut, or between which, the rank lies.
Cuts are values of the column, so every round settles a rank or leaves fewer
values for it.  Only a few numbers per rank reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_V = "__v"
SKETCH_ACCURACY = 10_000


def _between(low, high) -> Column:
    """Whether the value lies strictly between two bounds; None is no bound."""
    inside = F.lit(True)
    if low is not None:
        inside &= F.col(_V) > F.lit(low)
    if high is not None:
        inside &= F.col(_V) < F.lit(high)
    return inside


def order_statistics(df: DataFrame, column: str, ranks: Sequence[int], total: int | None = None,
                     accuracy: int = SKETCH_ACCURACY) -> list:
    """The ``rank``-th smallest non-null values of ``column`` (from 1), exactly; None outside 1..n."""
    values = df.select(F.col(column).alias(_V)).where(F.col(_V).isNotNull())
    size = total if total is not None else values.count()
    found: dict = {}
    # Per rank: the open interval that holds it, its rank in there and the number of values in there.
    sought = {r: (None, None, r, size) for r in ranks if 1 <= r <= size}
    while sought:
        near = 2.0 / accuracy
        sketches = values.agg(*(
            F.percentile_approx(F.when(_between(low, high), F.col(_V)),
                                [max(k / n - near, 0.0), k / n, min(k / n + near, 1.0)], accuracy).alias(f"r{r}")
            for r, (low, high, k, n) in sought.items()
        )).first()
        cuts = {r: sorted(set(sketches[f"r{r}"])) for r in sought}
        counts = values.agg(*(
            F.array(*(c for a, b in zip([low, *cuts[r]], cuts[r])
                      for c in (F.count_if(_between(a, b)), F.count_if(F.col(_V) == F.lit(b))))).alias(f"r{r}")
            for r, (low, _, _, _) in sought.items()
        )).first()
        for r, (low, high, k, n) in list(sought.items()):
            del sought[r]
            for a, b, between, on in zip([low, *cuts[r]], cuts[r], counts[f"r{r}"][::2], counts[f"r{r}"][1::2]):
                if k <= between:
                    sought[r] = (a, b, k, between)
                    break
                if k <= between + on:
                    found[r] = b
                    break
                k, n = k - between - on, n - between - on
            else:
                sought[r] = (cuts[r][-1], high, k, n)
    return [found.get(r) for r in ranks]


def kth_smallest(df: DataFrame, column: str, rank: int, total: int | None = None, accuracy: int = SKETCH_ACCURACY):
    """The ``rank``-th smallest non-null value of ``column`` (from 1), exactly; None outside 1..n."""
    return order_statistics(df, column, [rank], total, accuracy)[0]


def _count(df: DataFrame, column: str) -> int:
    return df.agg(F.count(column)).first()[0]


def lower_median(df: DataFrame, column: str):
    """The value at position ceil(n / 2) of the sorted non-null values (never a mean)."""
    n = _count(df, column)
    return kth_smallest(df, column, math.ceil(n / 2), total=n) if n else None


def interpolated_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> list:
    """Quantiles interpolated at position p * (n - 1) of the sorted values, as floats.

    The same rule as Spark's ``percentile`` and SQL ``PERCENTILE_CONT``: the
    value at that position, or the straight-line mix of its two neighbours.
    """
    n = _count(df, column)
    if not n:
        return [None for _ in probabilities]
    positions = sorted({f(p * (n - 1)) for p in probabilities for f in (math.floor, math.ceil)})
    values = dict(zip(positions, order_statistics(df, column, [pos + 1 for pos in positions], total=n)))
    out = []
    for p in probabilities:
        x = p * (n - 1)
        lo, hi = math.floor(x), math.ceil(x)
        a, b = float(values[lo]), float(values[hi])
        out.append(a + (b - a) * (x - lo) if hi != lo else a)
    return out
