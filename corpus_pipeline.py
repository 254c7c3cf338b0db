"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage reads what the one before it
has written to the shared work folder, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import boilerplate, jobs, language, mixing, packing, simhash
from tablewright.llm.common import carrying, read, written

#: A text less like every known language than this is no prose in any of them.
LEAST_LIKENESS = 0.15


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents written in a language that the labelled documents show."""
    known = language.profiles(docs)
    kept = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LIKENESS)
    return carrying(docs, ["text"], lambda texts: language.identify(texts, known).filter(kept))


def without_boilerplate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the lines that repeat across a source; all documents stay."""
    return _resized(carrying(docs, ["source", "text"], boilerplate.drop_repeated_lines))


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.deduplicate(docs, jobs.SHINGLE, jobs.RADIUS)


def weighted_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return carrying(docs, ["doc_id", "source", "text"], lambda rows: mixing.draw(mixing.mix(rows, jobs.by_rank)))


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences: the token ids of every piece and where they go."""
    return packing.pack(packing.pieces(docs, jobs.vocabulary(), jobs.SEQUENCE, planar=True), jobs.SEQUENCE, planar="ids")


def _resized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near copies", without_copies),
    ("mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``base``."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), f"stage-{name.replace(' ', '-')}")
    return docs
