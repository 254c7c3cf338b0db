"""Running totals and last-known values along a sorted column, without a task that holds a whole group.

A group such as a busy airport or a house account can hold a large share of all
rows.  Its rows are cut into ranges of the sorted column.  Each range is summed up by
itself; what came before is carried into it from the ranges' totals, of which there are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY, _PART = "__key", "__part"


def running_totals(changes: DataFrame, keys: Sequence[str], at: str, amounts: Sequence[str], part: Column,
                   carried: Sequence[str] = ()) -> DataFrame:
    """For each group and value of ``at`` the totals of ``amounts`` up to and with it, and as ``own_<amount>`` what it adds itself.

    ``part`` gives the range that a row falls in: it must not fall as ``at`` rises.  Rows with equal keys
    and ``at`` become one; with ``carried`` columns, every row stays and keeps these.  Null keys form groups of their own.
    """
    rows = changes.select(F.struct(*keys).alias(_KEY), part.alias(_PART), at, *amounts, *carried)
    if not carried:
        # Dealt by range first, the rows are merged, summed up and counted on where they lie.
        rows = rows.repartition(_KEY, _PART).groupBy(_KEY, _PART, at).agg(*(F.sum(a).alias(a) for a in amounts))
    earlier = Window.partitionBy(_KEY).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(_KEY, _PART).agg(*(F.sum(a).alias(a) for a in amounts))
        .select(_KEY, _PART, *(F.sum(a).over(earlier).alias(f"__before_{a}") for a in amounts))
    )
    inside = Window.partitionBy(_KEY, _PART).orderBy(at)
    own = [f"own_{a}" for a in amounts]
    within = rows.select(_KEY, _PART, at, *carried, *(F.col(a).alias(o) for a, o in zip(amounts, own, strict=True)),
                         *(F.sum(a).over(inside).alias(a) for a in amounts))
    totals = ((F.col(a) + F.coalesce(f"__before_{a}", F.lit(0))).alias(a) for a in amounts)
    # Every range has its entry; a left join leaves both readers of merged rows alike, so they are worked out once.
    # Joined by merging, not broadcast: small groups have as many ranges as moments, and the window needs the same shuffle.
    return within.join(before.hint("merge"), [_KEY, _PART], "left").select(f"{_KEY}.*", at, *carried, *own, *totals)


def latest_before(rows: DataFrame, at: str, facts: DataFrame, fact_at: str, keys: Sequence[str], order: str,
                  name: str = "latest") -> DataFrame:
    """Add to each of ``rows`` the latest of ``facts`` with the same ``keys`` and an earlier time, as a struct ``name``.

    Facts at the very time of a row are not before it.  Of facts at one time, the one with the greatest
    ``order`` counts.  The struct holds ``fact_at``, ``order`` and the other columns of ``facts``; it is null where there is none.
    Repeated facts change nothing.  Groups are cut by calendar day.
    """
    rest = [c for c in facts.columns if c not in (*keys, fact_at, order)]
    kind, moment, fact, row = "__kind", "__at", "__fact", "__row"
    asked = rows.select(*keys, F.col(at).alias(moment), F.lit(0).alias(kind), F.struct(*rows.columns).alias(row))
    known = facts.select(*keys, F.col(fact_at).alias(moment), F.lit(1).alias(kind), F.struct(fact_at, order, *rest).alias(fact))
    events = asked.unionByName(known, allowMissingColumns=True)
    events = events.withColumn(_KEY, F.struct(*keys)).withColumn(_PART, F.to_date(moment))
    # The latest fact is the greatest one, as its time comes first.
    earlier = Window.partitionBy(_KEY).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy(_KEY, _PART).agg(F.max(fact).alias(fact)).select(
        _KEY, _PART, F.max(fact).over(earlier).alias("__before"))
    inside = Window.partitionBy(_KEY, _PART).orderBy(moment, kind)
    found = events.withColumn(name, F.max(fact).over(inside)).where(F.col(row).isNotNull())
    return found.join(before, [_KEY, _PART], "left").select(f"{row}.*", F.coalesce(name, "__before").alias(name))
