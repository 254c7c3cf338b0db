"""The best documents for each of some queries, by weighted terms, through bit-sliced Bloom signatures.

A document's signature has some bits set for each of its terms, and some more for
each term that it repeats.  Documents of like size form a block, whose signatures
are stored in slices: one bitmap over the documents for each bit.  The slices of
a term, taken together, show every document that may have it.  Weighted and
summed over the terms of a query, they give a score that no document exceeds.

A search first scores the documents with the highest bounds.  What they reach excludes
all documents whose bound is lower; the rest are scored exactly, from their whole texts.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.common import identified, slices, written

#: ASCII letters and digits, and all other characters beyond ASCII, form terms; only A-Z become lower case.
OTHER = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)
LETTERS = bytes.maketrans((string.ascii_uppercase + OTHER).encode(), (string.ascii_lowercase + " " * len(OTHER)).encode())
#: Bytes of text that are split into terms at once.
STEP = 1 << 20
#: Bits in a signature for each entry, and how many of them an entry sets.
WIDTH, SET = 24, 6
#: Documents in one block, bits in one block, and signature entries that a task gathers before it forms blocks.
BLOCK, BITS, GATHERED = 512, 1 << 26, 1 << 21
#: Tells the entry of a repeated term from that of the term itself.
AGAIN = np.uint64(0x9E3779B97F4A7C15)
#: Queries that go to the tasks at once.
QUERIES = 4096


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    plain, found, at = text.translate(LETTERS), Counter(), 0
    while at < len(plain):
        end = plain.find(b" ", at + STEP)
        end = len(plain) if end < 0 else end
        found.update(plain[at:end].split())
        at = end
    return found


def frequencies(rows: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all terms with repeats, and for each of ``wanted`` the documents that hold it."""
    def count(batches):
        held: Counter = Counter()
        docs = total = 0
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                terms = term_counts(text)
                docs, total = docs + bool(terms), total + terms.total()
                held.update(wanted & terms.keys())
        names = [b" docs", b" total", *held]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array([docs, total, *held.values()], pa.int64())],
                                         names=["term", "count"])

    sums = rows.select("_text").mapInArrow(count, "term binary, count long").groupBy("term").agg(F.sum("count").alias("count"))
    found = {bytes(r["term"]): r["count"] for r in sums.collect()}
    return found.pop(b" docs", 0), found.pop(b" total", 0), found


def _hashes(terms) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def _bits(entries: np.ndarray, width: int) -> np.ndarray:
    """The bits that each entry sets, one row for each of ``SET``."""
    step = (entries >> np.uint64(32)) | np.uint64(1)
    return np.stack([((entries & np.uint64(2 ** 32 - 1)) + np.uint64(n) * step) % np.uint64(width) for n in range(SET)]).astype(np.int64)


def signatures(rows: DataFrame) -> DataFrame:
    """The index: blocks of documents (``keys``, ``ids``, ``lengths`` in terms, ``most`` repeats of one) and their ``slices``."""
    def blocks(docs: list[tuple]) -> Iterator[tuple]:
        docs.sort(key=lambda d: len(d[4]))
        at = len(docs)
        while at:
            width = WIDTH * len(docs[at - 1][4])
            start = max(0, at - max(8, min(BLOCK, BITS // width // 8 * 8)))
            part = docs[start:at]
            held = np.zeros((width, -(-len(part) // 8) * 8), bool)
            for n, doc in enumerate(part):
                held[_bits(doc[4], width), n] = True
            yield (*(np.array(c, np.int64).tobytes() for c in list(zip(*part))[:4]), np.packbits(held, axis=1).tobytes())
            at = start

    def run(batches):
        def packed(docs):
            for block in blocks(docs):
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in block],
                                                 names=["keys", "ids", "lengths", "most", "slices"])

        docs, size = [], 0
        for batch in slices(batches):
            for key, own, text in zip(*(batch.column(n).to_pylist() for n in range(3))):
                terms = term_counts(text)
                if terms:
                    entries, again = _hashes(terms), np.fromiter(terms.values(), np.int64, len(terms)) > 1
                    docs.append((key, own, terms.total(), max(terms.values()), np.append(entries, entries[again] ^ AGAIN)))
                    size += len(docs[-1][4])
                if size > GATHERED:
                    yield from packed(docs)
                    docs, size = [], 0
        yield from packed(docs)

    return rows.select("_key", "_id", "_text").mapInArrow(
        run, "keys binary, ids binary, lengths binary, most binary, slices binary")


class Scorer:
    """The scoring rule for a set of queries, given the counts of the whole corpus."""

    def __init__(self, queries: list[set[bytes]], docs: int, total: int, held: dict[bytes, int]) -> None:
        self.docs, self.total = docs, total
        self.weights = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for t, n in held.items()}
        self.queries = [[t for t in q if self.weights.get(t)] for q in queries]
        self.terms = sorted({t for q in self.queries for t in q})

    def part(self, times, length):
        """What a term that occurs ``times`` in a text of ``length`` terms gives for each unit of its weight."""
        return 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * length * self.docs // self.total))

    def exact(self, query: int, terms: Counter, length: int) -> int:
        return sum(self.weights[t] * self.part(terms[t], length) for t in self.queries[query] if t in terms)

    def bounds(self) -> "Bounds":
        return Bounds(self)


class Bounds:
    """Upper bounds of the scores of all documents in a block."""

    def __init__(self, scorer: Scorer) -> None:
        place = {t: n for n, t in enumerate(scorer.terms)}
        self.scorer, self.entries = scorer, _hashes(scorer.terms)
        self.asked = np.array([n for n, q in enumerate(scorer.queries) if q], np.int64)
        pairs = [(place[t], scorer.weights[t]) for n in self.asked for t in scorer.queries[n]]
        self.place, self.weight = np.array(pairs, np.int64).reshape(-1, 2).T
        self.start = np.cumsum([0, *(len(scorer.queries[n]) for n in self.asked)])[:-1]

    def _sums(self, slices_: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Per query and document the weights of the entries that the document may have."""
        held = np.bitwise_and.reduce(slices_[_bits(entries, len(slices_))], axis=0)
        out = np.empty((len(self.start), 8 * held.shape[1]), np.int64)
        for at in range(0, held.shape[1], 8):
            some = np.unpackbits(held[:, at:at + 8], axis=1)[self.place]
            out[:, 8 * at:8 * at + some.shape[1]] = np.add.reduceat(some * self.weight[:, None], self.start, axis=0)
        return out

    def __call__(self, lengths: np.ndarray, most: np.ndarray, packed: bytes) -> np.ndarray:
        """A row for each of the queries ``asked``, a column for each document."""
        slices_ = np.frombuffer(packed, np.uint8).reshape(-1, -(-len(lengths) // 8))
        once = self.scorer.part(1, lengths)
        more = self.scorer.part(most, lengths) - once
        return (self._sums(slices_, self.entries)[:, :len(lengths)] * once
                + self._sums(slices_, self.entries ^ AGAIN)[:, :len(lengths)] * more)


def _bounded(index: DataFrame, scorer: Scorer, least: np.ndarray, k: int | None) -> DataFrame:
    """``_key``, ``_id``, ``query`` and ``bound`` of the documents whose bound is above 0 and at least ``least``.

    With ``k``, only the ``k`` highest bounds of every query in each block.
    """
    def run(batches):
        bounds = scorer.bounds()
        for batch in batches:
            for keys, ids, lengths, most, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if not len(bounds.asked):
                    continue
                keys, ids, lengths, most = (np.frombuffer(c, np.int64) for c in (keys, ids, lengths, most))
                found = bounds(lengths, most, packed)
                chosen = found >= np.maximum(least[bounds.asked], 1)[:, None]
                if k and k < len(keys):
                    chosen &= found >= np.partition(found, len(keys) - k, axis=1)[:, len(keys) - k][:, None]
                query, doc = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (keys[doc], ids[doc], bounds.asked[query].astype(np.int32), found[query, doc])],
                    names=["_key", "_id", "query", "bound"])

    return index.mapInArrow(run, "_key long, _id long, query int, bound long")


def _scored(rows: DataFrame, pairs: DataFrame, scorer: Scorer) -> DataFrame:
    """``query``, ``_id``, ``_own`` and the exact ``score`` of pairs of a document and a query."""
    asked = pairs.groupBy("_key", "_id").agg(F.collect_set("query").alias("queries"))
    kind = rows.schema["_own"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches):
            at, query, score = [], [], []
            for n, (text, queries) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                terms = term_counts(text)
                length = terms.total()
                at += [n] * len(queries)
                query += queries
                score += [scorer.exact(q, terms, length) for q in queries]
            at = pa.array(at, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int32()), batch.column(0).take(at), batch.column(1).take(at), pa.array(score, pa.int64())],
                names=["query", "_id", "_own", "score"])

    found = rows.join(asked, ["_key", "_id"]).select("_id", "_own", "_text", "queries")
    return found.mapInArrow(run, f"query int, _id long, _own {kind}, score long").filter("score > 0")


def _best(scored: DataFrame, order: list, k: int) -> DataFrame:
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
           query: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each of ``queries`` (``query``, ``text``).

    A term that n of all N documents hold weighs floor(1000 ln((2N + 2) / (2n + 1))).  A document gives
    for each unit of weight floor(10^9 t / (1000 t + 8 m)), where t counts the term in the document
    and m is 10 plus 90 times the document's length over the mean length.  Documents without a term do not count.

    Returns ``query``, ``rank`` (from 1), ``key`` and ``score``; equal scores go by ``key``, null last.  A
    query that no document meets, or with a null text, has no rows.  Repeated documents are ranked each;
    repeated queries count once.  An empty table gives an empty result; other columns are ignored.
    Queries pass through the caller, 4096 at a time.
    """
    rows = identified(docs, text, key)
    index = written(signatures(rows), "signatures")
    kinds = f"query {queries.schema[query].dataType.simpleString()}, rank int, key {docs.schema[key].dataType.simpleString()}, score long"
    asked = written(queries.select(F.col(query).alias("name"), F.col(text).cast("binary").alias("text")).dropna(subset="text").distinct(),
                    "queries")
    blocks = max(1, -(-asked.count() // QUERIES))
    found = asked.sparkSession.createDataFrame([], kinds)
    for n in range(blocks):
        some = asked.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == n).collect()
        wanted = [set(term_counts(bytes(r["text"]))) for r in some]
        scorer = Scorer(wanted, *frequencies(rows, set().union(*wanted)))
        high = _best(_bounded(index, scorer, np.zeros(len(some), np.int64), k), [F.desc("bound"), "_id", "_key"], k)
        least = np.zeros(len(some), np.int64)
        for row in _scored(rows, high, scorer).groupBy("query").agg(F.count("score").alias("n"), F.min("score").alias("least")).collect():
            least[row["query"]] = row["least"] if row["n"] >= k else 0
        pairs = _bounded(index, scorer, least, None)
        best = written(_best(_scored(rows, pairs, scorer), [F.desc("score"), "_id"], k), "best-documents")
        names = best.sparkSession.createDataFrame([(i, r["name"]) for i, r in enumerate(some)],
                                                  f"query int, name {queries.schema[query].dataType.simpleString()}")
        found = found.unionByName(best.join(names, "query").select(F.col("name").alias("query"), "rank", F.col("_own").alias("key"), "score"))
    return found.select(F.col("query").alias(query), "rank", F.col("key").alias(key), "score")
