"""Find credentials in texts and tell live-looking ones from copied examples.

Patterns give candidates.  Over the whole corpus, each candidate value is then
counted by the documents and the owners that hold it: an example from a manual is
copied by many owners, a real credential stays with one.  Values that look like
keys but stand in no telling context are reported only if they stay with one owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.common import written

#: Kind, pattern, the group that holds the value, and the least length of that value; in order of precedence.
#: Kinds up to ``BASE`` are always reported.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    ("key", r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z0-9])[A-Za-z0-9+/_-]{32,}", 0, 32),
)
BASE = 3


def _matches(kind: int, pattern: str) -> Column:
    """The matches in ``_text`` in order, each with the length of the gap before it, and a last gap without one."""
    zipped = F.arrays_zip(F.split("_text", pattern).alias("gap"),
                          F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)).alias("match"))
    rows = F.transform(zipped, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("at"), F.length(m["gap"]).alias("gap"), m["match"].alias("match")))
    none = F.array().cast("array<struct<kind:int,at:int,gap:int,match:string>>")
    return F.when(F.col("_text").rlike(pattern), rows).otherwise(none)


def candidates(docs: DataFrame, text: str, key: str, owner: str) -> DataFrame:
    """A row per match: document, owner, kind (a number), start, end (code points) and a hash of the value.

    The pieces between the matches of a text and the matches themselves add up to their places.
    """
    found = [_matches(n, pattern) for n, (_, pattern, _, _) in enumerate(KINDS)]
    rows = docs.select(F.col(key).alias("_id"), F.col(owner).alias("owner"), F.col(text).alias("_text"))
    spread = rows.select("_id", "owner", F.xxhash64("_text").alias("_mark"), F.explode(F.concat(*found)).alias("m"))
    spread = spread.select("_id", "owner", "_mark", "m.*").filter("match is not null").distinct()
    upto = Window.partitionBy("_id", "owner", "_mark", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("match")).over(upto)
    value, long_enough = F.lit(None).cast("string"), F.lit(False)
    for n, (_, pattern, group, least) in enumerate(KINDS):
        part = F.regexp_extract("match", pattern, group) if group else F.col("match")
        value = F.when(F.col("kind") == n, part).otherwise(value)
        long_enough = long_enough | ((F.col("kind") == n) & (F.length("value") >= least))
    return (
        spread.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
        .withColumn("value", value).filter(long_enough)
        .select("_id", "_mark", "owner", "kind", "start", "end", F.sha2("value", 256).alias("value"))
    )


def find_secrets(docs: DataFrame, owners: int = 3, text: str = "text", key: str = "doc_id",
                 owner: str = "source") -> DataFrame:
    """``key``, ``spans``, ``live`` and ``copied`` of every document.

    ``spans`` is an array of (start, kind, end, live, own, documents) by start, then kind as
    listed in ``KINDS``; places are code points, the end exclusive.  A value
    held by fewer than ``owners`` owners is live-looking, others are copied
    examples.  How many documents hold it does not change that, as one owner may use a real
    credential in many places; ``documents`` tells it from a value found once.  ``live`` and ``copied`` count the document's spans of either sort.  Values
    of the last kind are reported only where they stay with one owner and touch no other span.  A null
    text has no spans; a null owner is an owner of its own; repeated rows get the same result each and count
    once; an empty table gives an empty result.  Other columns are ignored.
    """
    found = written(candidates(docs, text, key, owner), "secret-candidates")
    held = (
        found.select("value", "owner", "_id").distinct()
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("documents"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("documents").alias("documents"))
    )
    span = F.struct("start", "kind", "end", (F.col("owners") < owners).alias("live"), (F.col("owners") == 1).alias("own"),
                    "documents")
    spans = F.array_sort(F.collect_set(span))
    listed = found.join(held, "value").groupBy("_id", "_mark").agg(spans.alias("all"))
    base = F.filter("all", lambda s: s["kind"] < BASE)
    added = F.filter("all", lambda s: (s["kind"] >= BASE) & s["own"] & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    listed = written(
        listed.withColumn("base", base).select("_id", "_mark", F.array_sort(F.concat("base", added)).alias("spans")),
        "secret-spans",
    )
    rows = docs.select(F.col(key).alias("_own"), F.xxhash64(text).alias("_text"))
    same = F.col("_own").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_mark"))
    joined = rows.join(listed, same, "left").withColumn("spans", F.coalesce("spans", F.array().cast(
        listed.schema["spans"].dataType)))
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return joined.select(F.col("_own").alias(key), "spans", live.alias("live"),
                         (F.size("spans") - live).alias("copied"))
