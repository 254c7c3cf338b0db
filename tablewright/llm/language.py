"""Language identification by n-gram rank profiles.

The most frequent letter n-grams of a text come in much the same order
throughout a language.  A profile ranks them for each language over all
labelled texts; a text goes to the language whose ranks are the least out of
place with its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm.common import slices, small_batches, without

#: Places in a profile.
PLACES = 300
#: About how many characters of a text, or of a task's training texts, are counted at once.
STEP = 1 << 20
#: Stands for everything between two words.
GAP = ord(" ")
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or a gap for what is no letter."""
    table = np.full(sys.maxunicode + 1, GAP, dtype=np.uint64)
    for point in range(sys.maxunicode + 1):
        if (char := chr(point)).isalpha():
            table[point] = ord(char.lower()[0])
    return table


def parts(text: str) -> Iterator[str]:
    """``text`` in steps that end with whole words, so that it has the n-grams of its parts."""
    at = 0
    while at < len(text):
        end = at + STEP
        while end < len(text) and text[end].isalpha():
            end += 1
        yield text[at:end]
        at = end


def grams(text: str) -> np.ndarray:
    """All letters, pairs and triples in the words of ``text``, with a gap before and after each word.

    A number stands for an n-gram: three code points of 21 bits.
    """
    points = np.full(len(text) + 2, GAP, dtype=np.uint64)
    points[1:-1] = letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    points = points[np.append(True, (points[1:] != GAP) | (points[:-1] != GAP))]
    pairs = points[:-1] | points[1:] << np.uint64(21)
    triples = pairs[:-1] | points[2:] << np.uint64(42)
    return np.concatenate([points[points != GAP], pairs, triples[points[1:-1] != GAP]])


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, in ascending order, and how often each occurs."""
    codes = np.sort(codes)
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.diff(np.append(first, len(codes)))


def top(codes: np.ndarray, counts: np.ndarray, places: int) -> np.ndarray:
    """The most frequent n-grams in order, ties by n-gram."""
    if len(codes) > places:
        least = np.partition(counts, len(counts) - places)[len(counts) - places]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:places]


def profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", places: int = PLACES) -> dict[str, np.ndarray]:
    """The ``places`` most frequent n-grams of each language, over all texts with a language.

    Rows with a null text or language are left out.  What reaches the caller is
    ``places`` numbers per language.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()

    def count(batches):
        held: dict[str, list[np.ndarray]] = {}
        size = 0

        def flush():
            for name, parts in held.items():
                codes, counts = counted(np.concatenate(parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "count"],
                )
            held.clear()

        for batch in slices(batches):
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in parts(value.as_py()):
                    codes = grams(part)
                    held.setdefault(name, []).append(codes)
                    size += len(codes)
                    if size > 2 * STEP:
                        yield from flush()
                        size = 0
        yield from flush()

    order = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    counts = rows.mapInArrow(count, "lang string, gram long, count long").groupBy("lang", "gram").agg(
        F.sum("count").alias("count"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= places)
    found: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        found.setdefault(row["lang"], []).append(row["gram"])
    return {name: np.array(codes, dtype=np.uint64) for name, codes in found.items()}


class Judge:
    """Tells the language of texts by the out-of-place distance to each profile."""

    def __init__(self, known: dict[str, np.ndarray], places: int) -> None:
        self.names, self.places = sorted(known), places
        self.codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *known.values()]))
        self.ranks = np.full((len(self.names), len(self.codes) + 1), places, dtype=np.int64)
        for n, name in enumerate(self.names):
            self.ranks[n, np.searchsorted(self.codes, known[name])] = np.arange(len(known[name]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and how near its profile is: 1 for the same order, 0 for nothing in common."""
        found = [counted(grams(part)) for part in parts(text or "")]
        if not self.names or not sum(len(codes) for codes, _ in found):
            return UNKNOWN, 0.0
        codes, counts = found[0]
        if len(found) > 1:
            codes, at = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
        own = top(codes, counts, self.places)
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        at = np.where(self.codes[at] == own, at, len(self.codes))
        ranks = self.ranks[:, at]
        away = np.where(ranks < self.places, np.abs(ranks - np.arange(len(own))), self.places).sum(axis=1)
        best = int(away.argmin())
        return self.names[best], float(1 - away[best] / (self.places * len(own)))


def identify(docs: DataFrame, known: dict[str, np.ndarray], text: str = "text", places: int = PLACES) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0; so is every text where
    nothing has been learned.  Equally near languages go to the first by name.  Repeated rows
    stay; an empty table gives an empty result.  Columns named like the new ones are replaced.
    """
    small_batches(docs.sparkSession)
    plain = without(docs, ["lang_pred", "score"], [text])

    def run(batches):
        judge = Judge(known, places)
        for batch in slices(batches):
            found = [judge(value.as_py()) for value in batch.column(text)]
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    schema = StructType(list(plain.schema))
    return plain.mapInArrow(run, schema.add("lang_pred", "string").add("score", "double"))
