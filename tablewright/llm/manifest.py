"""A manifest of a data set as a Merkle tree, and proofs that rows belong to it.

The rows of a tree are its leaves, in a stated order.  Every eight successive
nodes have one parent, whose digest covers theirs, up to one root.  The store
keeps a record of every inner node, found by its digest, with the digests of its children.

A proof is read from the top: a request follows the digits of its leaf's number
from record to record and collects the children that it passes by.  Turned
around, they are what it takes to compute the root from the leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.common import without, written

#: A node has 2 ** BITS children at most.
BITS = 3
#: Characters of a digest.
HEX = 64
PATH = "array<struct<before:string,after:string>>"


def digest(*fields: Column) -> Column:
    """SHA-256 of some values: each as its length in UTF-8 bytes, a colon and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``number``, from 0 by ``order`` (nulls first) within each ``tree``, and ``count``, the rows of the tree.

    The rows are sorted over all tasks and written; the rows of a tree in one task
    follow those in the tasks before it, so no task needs a whole tree.
    """
    by = [F.asc_nulls_first(c) for c in ("tree", *order)]
    stored = written(
        rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    stored = stored.withColumn("_task", F.shiftright("_at", 33))
    whole = Window.partitionBy("tree")
    parts = stored.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        "tree", "_task", F.sum("_rows").over(whole).alias("count"),
        (F.sum("_rows").over(whole.orderBy("_task")) - F.col("_rows") - F.col("_first")).alias("_start"))
    return written(stored.join(parts, ["tree", "_task"]).select(
        *rows.columns, (F.col("_start") + F.col("_at")).alias("number"), "count"), "numbered-rows")


def build(leaves: DataFrame) -> list[DataFrame]:
    """The store of the trees over ``leaves`` (tree, number, count, digest): a table for each height, leaves first.

    The tables hold ``digest``, the joined digests of its ``children``, and the place in the tree: ``tree``, ``number`` and
    ``count``, the number of the tree's nodes at that height.
    """
    level = leaves.select("tree", "number", "count", "digest", F.lit("").alias("children"))
    most, store = level.agg(F.max("count")).first()[0] or 0, [level]
    while most > 1:
        most = (most + (1 << BITS) - 1) >> BITS
        nodes = F.array_sort(F.collect_list(F.struct("number", "digest")))
        level = written(
            level.filter("count > 1").groupBy("tree", F.shiftright("number", BITS).alias("parent"))
            .agg(F.shiftright(F.max("count") + (1 << BITS) - 1, BITS).alias("count"), nodes.alias("nodes"))
            .withColumn("children", F.array_join("nodes.digest", ""))
            .select("tree", F.col("parent").alias("number"), "count", F.sha2("children", 256).alias("digest"), "children"),
            "manifest-nodes",
        )
        store.append(level)
    return store


def roots(store: list[DataFrame]) -> DataFrame:
    """``tree``, ``digest`` and ``height`` of the root of every tree."""
    tops = [level.filter("count = 1").select("tree", "digest", F.lit(n).alias("height")) for n, level in enumerate(store)]
    out = tops[0]
    for other in tops[1:]:
        out = out.unionByName(other)
    return written(out, "manifest-roots")


def _met(rows: DataFrame, level: DataFrame) -> DataFrame:
    """Find the records of the nodes that ``rows`` have reached."""
    return rows.join(level.select("digest", "children").distinct(), "digest")


def _down(rows: DataFrame, number: str, height: int) -> DataFrame:
    """Go on to the child above or at leaf ``number``, noting the other children in ``path``."""
    digit = F.shiftright(number, BITS * height).bitwiseAND((1 << BITS) - 1).cast("int")
    passed = F.struct(F.substring("children", F.lit(1), HEX * digit).alias("before"),
                      F.substring("children", HEX * (digit + 1) + 1, F.length("children")).alias("after"))
    return rows.withColumn("path", F.concat("path", F.array(passed))).withColumn(
        "digest", F.substring("children", HEX * digit + 1, F.lit(HEX))).drop("children")


def prove(store: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``root`` and ``path`` to ``requests`` (tree, number and others), given the store and its ``roots``.

    ``path`` lists, from the leaf upwards, the digests ``before`` and ``after`` the
    node among its parent's children.  Leaves with one parent travel as one request.
    Records near the roots are few, so Spark sends them to all tasks; further down, no record is met by many requests.
    """
    names = [c for c in requests.columns if c != "tree"]
    runs = written(
        requests.groupBy("tree", F.shiftright("number", BITS).alias("run"))
        .agg(F.collect_list(F.struct(*names)).alias("leaves"))
        .join(tops, "tree").withColumn("root", F.col("digest")).withColumn("path", F.array().cast(PATH)),
        "proof-requests",
    )
    rows = runs.filter(F.col("height") == len(store) - 1)
    for height in range(len(store) - 1, 1, -1):
        rows = _down(_met(rows, store[height]), "run", height - 2)
        rows = rows.unionByName(runs.filter(F.col("height") == height - 1))
    out = runs.filter("height = 0").withColumn("leaf", F.explode("leaves")).drop("leaves")
    if len(store) > 1:
        single = _met(rows, store[1]).withColumn("leaf", F.explode("leaves")).drop("leaves")
        out = out.unionByName(_down(single, "leaf.number", 0))
    return out.select("tree", "leaf.*", "root", F.reverse("path").alias("path"))


def certify(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with a digest in column ``leaf``.

    The rows of each ``group`` form a tree, by ``order`` and then by digest.  The roots of the groups, by group,
    are the leaves of one last tree, whose root covers the whole table.  ``path`` leads from the leaf to ``root``.
    Null groups and orders count as values before all others.  Repeated rows are leaves each.  An empty table gives an
    empty result.  Columns named like the new ones, or with a leading underscore, go.
    """
    plain = without(rows, ["subroot", "root", "path"], [leaf, group, order])
    leaves = numbered(plain.select(F.struct(group).alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"),
                                   F.struct("*").alias("row")), ["place", "digest"])
    store = build(leaves)
    tops = roots(store)
    groups = numbered(tops.select(F.struct(F.lit(0)).alias("tree"), "digest", F.col("tree").alias("group")), ["group"])
    upper = build(groups)
    above = prove(upper, roots(upper), groups.select("tree", "number", "group")).select(
        F.col("group").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("above"))
    found = prove(store, tops, leaves.select("tree", "number", "row")).join(written(above, "manifest-groups"), "tree")
    return found.select("row.*", F.col("root").alias("subroot"), F.col("whole").alias("root"),
                        F.concat("path", "above").alias("path"))


def folded(leaf: str, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: str = "path") -> Column:
    """The digests in a path as one text, from the leaf upwards."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
