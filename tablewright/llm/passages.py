"""Remove passages that an earlier document already has, found through difference-cover anchors.

Two documents share a passage if they have the same window of words.  Not every
window is compared: each document marks only short runs of words that start at
certain places modulo a period.  The places form a difference cover, that is,
whatever the offset between two equal windows, one run inside them is marked in
both.  Marks found twice are extended: all windows around them are compared in full.

Marks travel in packed arrays.  A task first settles what its own documents
show, so a passage that a third of all documents share costs one entry a task.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import identified, slices

#: Longest period of a cover; longer windows are marked at the density of this one.
PERIOD = 21
#: Bytes of text that are split into words at once.
STEP = 1 << 20
#: Marks that a task gathers before it sends them, and about how many one task compares.
GATHERED, COMPARED = 1 << 20, 1 << 21
#: Place of a mark that is sent for others to compare with and needs no answer.
SILENT = 2 ** 32 - 1
#: Columns of packed marks.
PACKET = {"to": pa.int32(), "done": pa.bool_()} | {n: pa.binary() for n in ("keys", "ids", "counts", "marks", "places")}
SPACE = re.compile(rb"[\x20\x09-\x0D]")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def cover(period: int) -> list[int]:
    """The fewest places modulo ``period`` among whose differences is every number below it."""
    for size in range(1, period + 1):
        for rest in itertools.combinations(range(1, period), size - 1):
            places = (0, *rest)
            if len({(a - b) % period for a in places for b in places}) == period:
                return list(places)
    return [0]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text."""
    parts, at = [np.zeros(0, np.uint64)], 0
    while at < len(text):
        gap = SPACE.search(text, at + STEP)
        end = gap.start() if gap else len(text)
        words = text[at:end].split()
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        at = end
    return np.concatenate(parts)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` successive words."""
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for n in range(length):
        out *= FACTOR
        out += hashes[n:n + len(out)]
    out ^= out >> np.uint64(32)
    return out * FACTOR


def _order(marks: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by mark and id, and where in it each mark begins."""
    order = np.lexsort((ids, marks))
    return order, np.append(True, marks[order][1:] != marks[order][:-1])[:len(marks)]


def shared(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a mark stands at more than one place."""
    return ~(first & np.append(first[1:], True))


def later(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same mark."""
    return ids > ids[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]


def _packets(to: np.ndarray, owner: np.ndarray, keys: np.ndarray, ids: np.ndarray, places: np.ndarray,
             marks: np.ndarray | None = None, done: bool = False) -> list[tuple]:
    """Places (and marks) of the documents ``owner``, packed into a row for each value of ``to``."""
    order = np.lexsort((places, owner, to))
    out = []
    for part in np.split(order, np.flatnonzero(np.diff(to[order])) + 1) if len(order) else []:
        own, counts = np.unique(owner[part], return_counts=True)
        out.append((int(to[part[0]]), done, keys[own].tobytes(), ids[own].tobytes(), counts.astype("<u4").tobytes(),
                    b"" if marks is None else marks[part].tobytes(), places[part].astype("<u4").tobytes()))
    return out


def _unpacked(table: pa.Table, marks: str) -> list[np.ndarray]:
    """Key and id of the packed documents, the document of each place, the places and their marks."""
    keys, ids, counts, places, found = (
        np.frombuffer(b"".join(table.column(n).to_pylist()), t)
        for n, t in (("keys", "<i8"), ("ids", "<i8"), ("counts", "<u4"), ("places", "<u4"), ("marks", marks)))
    return [keys, ids, np.repeat(np.arange(len(keys)), counts), places, found]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(PACKET)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, PACKET.values())], names=list(PACKET))


def matches(marked: DataFrame, mark: Callable[..., tuple[np.ndarray, np.ndarray]], rule: Callable, bits: int,
            tasks: int) -> DataFrame:
    """``_key``, ``_id`` and ``places`` (packed 32-bit numbers) of the marks that meet ``rule``.

    ``mark`` takes the values of a row of ``marked`` after ``_key`` and ``_id`` and gives its marks
    and their places.  ``rule`` is ``shared`` or ``later``.  Marks are dealt to ``tasks`` groups, within which
    ``bits`` (32 or 64) of them are compared.
    """
    kind = f"<u{bits // 8}"

    def asked(docs: list[tuple[int, int]], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """What some documents have found, packed by the group that it goes to."""
        keys, ids = np.array(docs, np.int64).T
        owner = np.repeat(np.arange(len(docs)), [len(m) for m, _ in found])
        marks, places = (np.concatenate(side) for side in zip(*found))
        order, first = _order(marks, ids[owner])
        owner, marks, places = owner[order], marks[order], places[order]
        known = rule(ids[owner], first)
        group = ((marks >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64)
        marks, told = marks.astype(kind), first & known
        # What is known already goes to any group; one entry of each mark still informs the others.
        anywhere = np.full(known.sum(), keys[0] % tasks)
        return _batch(
            _packets(anywhere, owner[known], keys, ids, places[known], done=True)
            + _packets(group[~known], owner[~known], keys, ids, places[~known], marks[~known])
            + _packets(group[told], owner[told], keys, ids, np.full(told.sum(), SILENT), marks[told]))

    def send(batches):
        docs, found, size = [], [], 0
        for batch in slices(batches):
            for row in zip(*batch.columns):
                key, own, *values = (v.as_py() for v in row)
                marks, places = mark(*values)
                if len(marks):
                    docs.append((key, own))
                    found.append((marks, places))
                    size += len(marks)
                if size > GATHERED:
                    yield asked(docs, found)
                    docs, found, size = [], [], 0
        if docs:
            yield asked(docs, found)

    def compare(table: pa.Table) -> pa.Table:
        """The places that meet the rule, packed by document."""
        out = []
        for done in (True, False):
            keys, ids, owner, places, marks = _unpacked(table.filter(pc.equal(table.column("done"), done)), kind)
            if not done:
                order, first = _order(marks, ids[owner])
                met = np.zeros(len(owner), bool)
                met[order] = rule(ids[owner][order], first)
                met &= places != SILENT
                owner, places = owner[met], places[met]
            out += _packets(keys[owner] % tasks, owner, keys, ids, places)
        return pa.Table.from_batches([_batch(out)])

    def gather(table: pa.Table) -> pa.Table:
        """All places of each document."""
        keys, ids, owner, places, _ = _unpacked(table, kind)
        order = np.lexsort((ids[owner], keys[owner]))
        own = np.stack([keys[owner[order]], ids[owner[order]]])
        cuts = np.flatnonzero(np.append(True, (own[:, 1:] != own[:, :-1]).any(axis=0))[:len(order)])
        found = [part.tobytes() for part in np.split(places[order], cuts[1:])][:len(cuts)]
        return pa.table({"_key": own[0, cuts], "_id": own[1, cuts], "places": pa.array(found, pa.binary())})

    schema = "to int, done boolean, keys binary, ids binary, counts binary, marks binary, places binary"
    answers = marked.mapInArrow(send, schema).groupBy("to").applyInArrow(compare, schema)
    return answers.groupBy("to").applyInArrow(gather, "_key long, _id long, places binary")


def repeated_windows(docs: DataFrame, window: int = 13, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``_key``, ``_id`` and ``places``: where windows start that a document with a smaller ``key`` also has.

    Columns of the texts stay the same up to each join, so Spark shuffles the texts once for all joins.
    """
    period = min((window + 1) // 2, PERIOD)
    length, kept = window - period + 1, np.isin(np.arange(period), cover(period))
    rows = identified(docs, text, key)
    size = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    # A word and its gap take six bytes or more in most texts.
    tasks = 1 + int(size / 6 * kept.mean() / COMPARED)

    def anchors(_, value: bytes) -> tuple[np.ndarray, np.ndarray]:
        marks = runs(word_hashes(value), length)
        if len(marks) < period:
            return marks[:0], np.zeros(0, np.int64)
        places = np.flatnonzero(np.resize(kept, len(marks)))
        return marks[places], places

    def windows(_, value: bytes, near: bytes) -> tuple[np.ndarray, np.ndarray]:
        marks = runs(word_hashes(value), window)
        start = np.frombuffer(near, "<u4").astype(np.int64)
        change = np.zeros(len(marks) + period + 1, np.int64)
        np.add.at(change, np.maximum(start - period + 1, 0), 1)
        np.add.at(change, np.minimum(start, len(marks) - 1) + 1, -1)
        places = np.flatnonzero(np.cumsum(change)[:len(marks)])
        return marks[places], places

    found = matches(rows, anchors, shared, 32, tasks).withColumnRenamed("places", "near")
    return matches(rows.join(found, ["_key", "_id"]), windows, later, 64, tasks)


def drop_repeated_passages(docs: DataFrame, window: int = 13, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove every word covered by a window of ``window`` words that a document with a smaller ``key`` also has.

    Returns ``key``, ``n_words`` (before), ``n_removed`` and ``text``, the kept words joined by one
    space.  Words are separated by ASCII white space and compared unchanged, by 64-bit hashes of whole
    windows.  Windows are judged on the input, so a passage stays in the first document that has it,
    also if that document loses other words.

    ``key`` is a whole number.  A null key comes after all others.  Rows with equal keys keep what
    they share.  A null text has no words and gives an empty text; so does a text removed as a whole.  Repeated rows
    stay; an empty table gives an empty result; other columns are ignored.
    """
    found = repeated_windows(docs, window, text, key)
    rows = identified(docs, text, key).join(found, ["_key", "_id"], "left")

    def run(batches):
        for batch in slices(batches):
            out = []
            for value, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = value.split()
                total = len(words)
                if places:
                    change = np.zeros(total + 1, np.int64)
                    starts = np.frombuffer(places, "<u4").astype(np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    words = list(itertools.compress(words, np.cumsum(change)[:total] == 0))
                out.append((total, total - len(words), b" ".join(words)))
            if out:
                columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", "n_words", "n_removed", "text"])

    kind = docs.schema[key].dataType.simpleString()
    kept = rows.select("_own", "_text", "places").mapInArrow(run, f"key {kind}, n_words long, n_removed long, text binary")
    return kept.select(F.col("key").alias(key), "n_words", "n_removed", F.decode("text", "UTF-8").alias("text"))
