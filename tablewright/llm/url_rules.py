"""Allow and block rules for hosts and paths, matched in one sorted sweep.

Written with its labels reversed, a host is a prefix of all its subdomains, so
a rule's host covers one interval of keys, and intervals are nested or apart.
Urls and interval ends are sorted together; a sweep over them keeps the open
intervals as a stack, from the widest to the narrowest, and each url meets
just the rules of the hosts above it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.common import without

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Ends a label in a key, so that a host is no prefix of one that only starts alike; the next character ends its interval.
STOP, AFTER = "\x01", "\x02"


def host(url: Column) -> Column:
    """The part after the first ``://``, in lower case; empty without one."""
    found = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _key(name: str) -> Column:
    return F.array_join(F.reverse(F.split(name, r"\.")), STOP)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and
    all subdomains if the url's path starts with the rule's.  The longest
    fitting rule (host and path together, then host) decides; ``rule`` is its host and path, or null
    where none fits and ``default`` holds.  A null url, or one without ``://``,
    has an empty host and path and meets no rule.  Repeated rows stay; rules without a host are
    ignored; columns named like the new ones, or with a leading underscore, go.

    The sweep runs in several shares of the urls, each with all rules, so a
    frequent host is spread over tasks.
    """
    shares = 2 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = rules.filter("host != ''").select(
        F.col("host"), F.struct(
            F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"), F.col("path"), F.col("verdict"), F.col("host"),
        ).alias("rule"))
    hosts = parts.groupBy("host").agg(F.collect_set("rule").alias("_rules"))
    depth = hosts.agg(F.max(F.size(F.split(_key("host"), STOP)))).first()[0] or 0
    copies = hosts.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    opened = copies.select("_share", F.concat(_key("host"), F.lit(STOP)).alias("_key"), F.lit(1).alias("_step"), "_rules")
    closed = copies.select("_share", F.concat(_key("host"), F.lit(AFTER)).alias("_key"), F.lit(-1).alias("_step"))
    urls = (
        without(pages, ["host", "path", "rule", "verdict"], [url])
        .withColumn("host", host(F.col(url))).withColumn("path", path(F.col(url)))
        .withColumn("_share", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shares)).cast("int"))
        .withColumn("_key", F.concat(_key("host"), F.lit(STOP)))
        .withColumn("_step", F.lit(0)).withColumn("_url", F.lit(True))
    )
    events = urls.unionByName(opened, allowMissingColumns=True).unionByName(closed, allowMissingColumns=True)
    turn = F.when(F.col("_step") < 0, 0).when(F.col("_step") > 0, 1).otherwise(2)
    sweep = Window.partitionBy("_share").orderBy("_key", turn).rowsBetween(Window.unboundedPreceding, 0)
    level = events.withColumn("_level", F.sum("_step").over(sweep))
    stack = [
        F.last(F.when((F.col("_step") > 0) & (F.col("_level") == n), F.col("_rules")), ignorenulls=True).over(sweep)
        for n in range(1, depth + 1)
    ]
    met = level.select("*", *(s.alias(f"_open{n}") for n, s in enumerate(stack, 1))).filter("_url")
    def fitting(rule: Column) -> Column:
        # A host may hold the characters that end a label in a key.
        below = (F.col("host") == rule["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), rule["host"]))
        return below & F.startswith(F.col("path"), rule["path"])

    fits = [
        F.when(F.col("_level") >= n, F.filter(f"_open{n}", fitting))
        for n in range(1, depth + 1)
    ]
    longest = F.greatest(*(F.array_max(f) for f in [*fits, fits[0]])) if fits else F.lit(None)
    found = met.withColumn("_rule", longest)
    rule = (F.col("_rule.rule"), F.col("_rule.verdict")) if fits else (F.lit(None).cast("string"),) * 2
    return found.select(*(c for c in urls.columns if c == url or not c.startswith("_")), rule[0].alias("rule"),
                        F.coalesce(rule[1], F.lit(default)).alias("verdict"))
