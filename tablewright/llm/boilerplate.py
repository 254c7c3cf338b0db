"""Remove lines that repeat across the pages of a site.

A line's share is the number of the site's pages that contain it over the
number of all its pages.  Menus, footers and notices have a large share; text
does not.  Few lines of a site can have a large share, so they travel to the
pages as one short list per site and the page texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import without, written


def _mark(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def repeated_lines(pages: DataFrame, site: str, text: str, share: float, least: int) -> DataFrame:
    """Per ``site`` the hashes of the lines on at least ``least`` and over ``share`` of its pages."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    marks = pages.select(F.struct(site).alias("_site"), F.array_distinct(F.transform(lines, _mark)).alias("marks"))
    totals = marks.groupBy("_site").agg(F.count(F.lit(1)).alias("pages"))
    return (
        marks.select("_site", F.explode("marks").alias("mark"))
        .groupBy("_site", "mark").agg(F.count(F.lit(1)).alias("on"))
        .filter(F.col("on") >= least)
        .join(totals, "_site")
        .filter(F.col("on") > F.col("pages") * share)
        .groupBy("_site").agg(F.collect_list("mark").alias("_repeated"))
    )


def drop_repeated_lines(pages: DataFrame, site: str = "source", text: str = "text", share: float = 0.02,
                        least: int = 3) -> DataFrame:
    """Drop the lines of ``text`` found on over ``share`` (and at least ``least``) of the pages of their ``site``.

    Adds ``lines`` (before) and ``dropped_lines``.  Lines are compared without
    surrounding spaces; blank ones stay.  A line counts once per page, repeated
    rows count each.  Pages without a site form one site.  A null text stays
    null and has 0 lines; a text of repeated lines only becomes empty.  An
    empty table gives an empty result.  Columns named like the new ones, or with a leading underscore, go.
    """
    plain = without(pages, ["lines", "dropped_lines"], [site, text])
    found = written(repeated_lines(plain, site, text, share, least), "repeated-lines")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_repeated", _mark(x)))
    dropped = F.col("_repeated").isNotNull() & F.col(text).isNotNull()
    return (
        plain.withColumn("_site", F.struct(site)).join(found, "_site", "left")
        .withColumn("_kept", F.when(dropped, kept).otherwise(lines))
        .withColumn("lines", F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)))
        .withColumn("dropped_lines", F.when(dropped, F.col("lines") - F.size("_kept")).otherwise(0))
        .withColumn(text, F.when(F.col("dropped_lines") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text)))
        .drop("_site", "_repeated", "_kept")
    )
