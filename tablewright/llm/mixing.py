"""Mix sources to target weights, counted in words.

Documents get hash-random keys and are sorted by them within their source.
Prefix sums of the word counts show where a source reaches its target: the
documents before that point are taken once more than those after it, and the
document on it is taken in part, so each source gives its target to the word.

The keys are hashes, so ranges of equal width hold about equally many
documents.  The prefix sums run over the ranges first; only the one range per
source in which the target falls has to be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.common import WORD, hash_range, without, written


def level(sizes: DataFrame, total: float) -> float | None:
    """The words per unit of weight at which the capped targets add up to ``total``.

    ``sizes`` has one row per source with ``weight`` and ``cap``.  Sources whose
    cap is reached give their excess to the others by weight, until none is
    above its cap.  None: every source is at its cap.
    """
    found = 0.0
    while True:
        above = F.col("cap") <= F.col("weight") * found
        full, free = sizes.agg(
            F.coalesce(F.sum(F.when(above, F.col("cap"))), F.lit(0.0)),
            F.sum(F.when(~above, F.col("weight"))),
        ).first()
        if not free:
            return None
        raised = (total - full) / free
        if raised <= found * (1 + 1e-12):
            return found
        found = raised


def mix(docs: DataFrame, weigh, share: float = 1.5, repeats: float = 2.0, seed: int = 11,
        text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (all in words) to every document.

    ``weigh`` takes the table of sources (columns ``source`` and ``source_size``)
    and adds a positive ``weight``.  Together the sources give ``share`` times
    all words, none more than ``repeats`` times its own.  ``taken`` counts
    repeats; it is a multiple of ``size`` but for at most one document per source.

    A null text has size 0 and gives nothing; a null source is a source of its
    own.  Repeated rows count each; equal keys are ordered by size.  An empty
    table gives an empty result.  Input columns named like the new ones, or with a leading underscore, go.
    """
    sized = (
        without(docs, ["size", "source_size", "target", "taken"], [text, source, key])
        .withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("_source", F.struct(F.col(source).alias("source")))
        .withColumn("_key", F.xxhash64(F.lit(seed), key))
        .withColumn("_range", hash_range(F.col("_key")))
    )
    ranges = written(sized.groupBy("_source", "_range").agg(F.sum("size").alias("words")), "mix-ranges")
    sizes = written(
        weigh(ranges.groupBy("_source").agg(F.sum("words").alias("source_size")).select("_source.source", "source_size"))
        .withColumn("cap", F.col("source_size") * F.lit(float(repeats))),
        "mix-sources",
    )
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    reached = level(sizes, total * share)
    target = F.col("cap") if reached is None else F.least("cap", F.col("weight") * F.lit(reached))
    targets = (
        sizes.withColumn("target", target)
        .withColumn("_rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.floor(F.col("target")) - F.col("_rounds") * F.col("source_size"))
        .select(F.struct("source").alias("_source"), "source_size", "target", "_rounds", "_rest")
    )
    upto = Window.partitionBy("_source").orderBy("_range")
    reach = (
        ranges.withColumn("_end", F.sum("words").over(upto))
        .join(targets, "_source")
        .filter(F.col("_end") > F.col("_rest"))
        .groupBy("_source")
        .agg(F.min(F.struct("_range", (F.col("_end") - F.col("words")).alias("before"))).alias("_cut"))
    )
    planned = sized.join(written(targets.join(reach, "_source", "left"), "mix-plan"), "_source")
    cut = F.col("_range") == F.col("_cut._range")
    before = F.col("_cut").isNull() | (F.col("_range") < F.col("_cut._range"))
    sure = planned.filter(F.col("_cut").isNull() | ~cut).withColumn("_more", F.when(before, F.col("size")).otherwise(0))
    inside = Window.partitionBy("_source").orderBy("_key", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("_rest") - F.col("_cut.before") - F.sum("size").over(inside) + F.col("size")
    split = planned.filter(cut).withColumn("_more", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    return (
        sure.unionByName(split)
        .withColumn("taken", (F.col("_rounds") * F.col("size") + F.col("_more")).cast("long"))
        .drop("_source", "_key", "_range", "_rounds", "_rest", "_cut", "_more")
    )


def draw(mixed: DataFrame) -> DataFrame:
    """The mixed documents themselves: a row for each time a document is taken.

    Documents are drawn whole.  One taken in part is drawn the nearest number of
    times, at least once, so a source gives its target to within one document.
    Documents without words are not drawn.
    """
    times = F.greatest(F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))
    return mixed.filter("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).drop("_copy")
