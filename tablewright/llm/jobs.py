"""One job per operator over the stored tables, each a function of (spark, base folder).

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm import (
    approx_search, boilerplate, exact_search, language, manifest, mixing, packing, passages, ranked_search, secrets,
    simhash, url_rules, warc,
)
from tablewright.llm.common import read
from tablewright.session import fresh_dir

#: Every so many vectors one is a query.
QUERY_STEP = 50
NEIGHBOURS = 5
#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
SHINGLE, RADIUS = 3, 2
SEQUENCE = 2048
#: Plain tokens with their ids, and the whole tokenizer.
TOKENIZER_FILES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: Words in the shortest passage that is removed where it repeats.
PASSAGE = 13
#: Documents that are listed for an item.
BEST = 10
#: Host, path and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
CRAWL_DATE = "2024-01-01T00:00:00Z"


def by_rank(sources: DataFrame) -> DataFrame:
    """Weigh the sources 5, 2, 1 and so on in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*map(F.lit, WEIGHTS))
    return sources.withColumn("weight", F.get(weights, place % len(WEIGHTS)).cast("double"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document go into a mix of 1.5 times all words with weighted sources."""
    docs = read(spark, base, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, by_rank).select("doc_id", "size", "source_size", "target", "taken", "source")


def _is_query(vec_id: Column) -> Column:
    return vec_id % QUERY_STEP == 0


def largest_products(spark: SparkSession, base: str) -> DataFrame:
    """The 5 largest inner products of every 50th vector with all others, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.when(
        F.abs(x) < F.lit(float("inf")), F.floor(F.lit(256) * x.cast("double")).cast("double")))
    vectors = read(spark, base, "embeddings").select("vec_id", steps.alias("embedding"))
    found = exact_search.top_products(vectors, _is_query, NEIGHBOURS)
    return found.withColumn("score", F.col("score").try_cast("long"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, base, "documents"), SHINGLE, RADIUS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def vocabulary(folder: str | None = None) -> tuple[str, ...]:
    """The tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return tuple(Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8") for name in TOKENIZER_FILES)


def packed(docs: DataFrame, tokenizer: tuple[str, ...]) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    cut = packing.pieces(docs, tokenizer, SEQUENCE)
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 2048 tokens."""
    return packed(read(spark, base, "documents"), vocabulary())


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """About the 5 nearest neighbours by cosine of every 50th vector."""
    return approx_search.nearest(read(spark, base, "embeddings"), _is_query, NEIGHBOURS)


def lines_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that repeat across its source."""
    docs = read(spark, base, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_repeated_lines(docs)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    found = url_rules.judge(read(spark, base, "pages").select("page_id", "url"), rules)
    return found.select("page_id", "host", "path", "rule", "verdict", "url")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from about two thirds of the labelled ones."""
    docs = read(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = language.profiles(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), known).drop("text")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as web archives, read them back and list the records."""
    folder = f"{fresh_dir(spark, 'archives')}/warc"
    warc.write_archives(warc.mark_revisits(read(spark, base, "pages")), folder, CRAWL_DATE)
    return warc.read_archives(spark, folder).drop("payload")


def _listed(spans: str, last: int) -> Column:
    kinds = F.array(*(F.lit(kind) for kind, *_ in secrets.KINDS))
    kept = F.filter(spans, lambda s: s["kind"] < last)
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts by kind, places, how many look live or copied.

    ``documents`` lists how many documents hold the value of each of the ``spans``, in their order.
    """
    found = secrets.find_secrets(read(spark, base, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
        for n, (kind, *_) in enumerate(secrets.KINDS[:secrets.BASE])
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("spans", secrets.BASE), 256).alias("base_sha256"),
                        _listed("spans", len(secrets.KINDS)).alias("spans"), "live", "copied",
                        F.array_join(F.transform("spans", lambda s: s["documents"].cast("string")), ",").alias("documents"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has, as a checksum of its text."""
    found = passages.drop_repeated_passages(read(spark, base, "documents"), PASSAGE)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def verified_documents(spark: SparkSession, base: str) -> DataFrame:
    """Certify every document in a manifest by language, then prove it again after some texts lost their capitals.

    The changed texts are those of every third document by a checksum of its id; their proofs fail
    unless they have no capitals.
    """
    docs = read(spark, base, "documents")
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text, changed = F.col("text"), F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select(
        "doc_id", "lang", manifest.digest(*row, text).alias("leaf"),
        manifest.digest(*row, F.when(changed, lower).otherwise(text)).alias("shown"),
    )
    return manifest.certify(leaves, "leaf", "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(), 256).alias("proof_sha256"),
        manifest.folded("shown").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their terms."""
    return ranked_search.search(read(spark, base, "documents"), read(spark, base, "benchmark"), BEST)
