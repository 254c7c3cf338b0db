"""Tokenize documents and pack them into sequences of fixed capacity.

Best-fit decreasing: the longest pieces go first, each into the open sequence
that it fills best.  Pieces of one length are interchangeable, so the packing is worked out
on the number of pieces of each length - a table no longer than the capacity -
and yields rules: the n-th piece of length l goes to sequence s at offset o.
Spark numbers the pieces of each length and applies the rules, so that all
data is packed together and no task sees more than its share.
"""

from __future__ import annotations

import base64
import re
from array import array
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tablewright.llm.common import number_within, slices, without, written

#: How the tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space, other than one leading space, at either end of a word or next to white space.
WIDE = re.compile(r"^[^\S ]|\s\s|\s\Z|^\Z")
#: Words whose ids a task remembers, twice over, and the most characters of one.
MEMORY, LONG = 250_000, 200


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, remembering the ids of recurring words.

    ``rules`` is the tokenizer (in JSON) that decides on the ids; ``ranks`` lists its plain tokens in base 64 with their ids.
    No token spans the place before a space that follows and precedes other
    characters, nor such a place around a line break, so words are encoded one by one, from the ranks alone.  Texts with
    further white space, very long words or added tokens are encoded as a whole by the rules.
    """

    def __init__(self, ranks: str, rules: str) -> None:
        pairs = (line.split() for line in ranks.splitlines())
        self.words = tiktoken.Encoding(
            "words", pat_str=PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        )
        self.texts = Tokenizer.from_str(rules)
        self.apart = ["\0", *(t.content for t in self.texts.get_added_tokens_decoder().values())]
        self.line_break = {"\n": self._ids("\n")}
        self.known, self.earlier = dict(self.line_break), {}

    def _ids(self, word: str) -> bytes:
        return array("I", self.words.encode_ordinary(word)).tobytes()

    def _learn(self, words: list[str]) -> bool:
        """Remember ``words``; false if one of them is very long or depends on its neighbours."""
        if len(self.known) > MEMORY:
            self.known, self.earlier = dict(self.line_break), self.known
        for word in words:
            if word not in self.known:
                if len(word) > LONG or WIDE.search(word):
                    return False
                self.known[word] = self.earlier.get(word) or self._ids(word)
        return True

    def __call__(self, text: str) -> bytes:
        if not any(mark in text for mark in self.apart):
            words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
            try:
                return b"".join(map(self.known.__getitem__, words))
            except KeyError:
                if self._learn(words):
                    return b"".join(map(self.known.__getitem__, words))
        return array("I", self.texts.encode(text, add_special_tokens=False).ids).tobytes()


@cache
def encoder(ranks: str, rules: str) -> Encoder:
    """One encoder per process, whose memory lasts from task to task."""
    return Encoder(ranks, rules)


def planes(ids: bytes) -> bytes:
    """32-bit numbers with their first bytes together, then their second bytes and so on, which compresses far better."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def unplaned(stored: bytes) -> bytes:
    """The numbers behind ``planes``."""
    return np.frombuffer(stored, np.uint8).reshape(4, -1).T.tobytes()


def pieces(docs: DataFrame, tokenizer: tuple[str, str], capacity: int = 2048, end: int = 0, text: str = "text",
           key: str = "doc_id", planar: bool = False) -> DataFrame:
    """Tokenize every text, add the id ``end``, and cut what is longer than ``capacity``.

    ``tokenizer`` holds the ranks and the rules of a byte-level BPE vocabulary, as for ``Encoder``.  Returns a row per
    piece: ``key``, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit).  Only the
    first piece of a cut document may be shorter than ``capacity``.  A null text counts as empty
    and gives the end id alone.  With ``planar``, ids are stored as ``planes`` for ``pack`` to restore.
    """
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("_text"))
    names = [key, "piece", "start", "length", "ids"]

    def run(batches):
        encode, last = encoder(*tokenizer), np.array([end], "<u4").tobytes()
        for batch in slices(batches):
            out: list[tuple] = []
            for row, value in enumerate(batch.column(1)):
                ids = encode(value.as_py()) + last
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                stored = planes if planar else bytes
                out += [(row, n, a, b - a, stored(ids[4 * a:4 * b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if out:
                row, *columns = zip(*out)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *arrays], names=names)

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids binary")


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, left: int, filled: bool) -> None:
        at = left + self.leaves
        self.filled[at] = filled
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] or self.filled[2 * at + 1]

    def add(self, left: int, first: int, count: int) -> None:
        """Open ``count`` sequences from number ``first`` on, each with ``left`` places."""
        if left and count:
            self.runs.setdefault(left, []).append((first, count))
            self._mark(left, True)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (places left, first, count) of the tightest sequences that hold ``length``."""
        at = length + self.leaves
        while not self.filled[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        left = at - self.leaves
        first, count = self.runs[left].pop()
        if not self.runs[left]:
            self._mark(left, False)
        return left, first, count


@dataclass(frozen=True)
class Rules:
    """Where the n-th piece of a length goes: ``each`` pieces to a sequence, from ``sequence`` and ``offset`` on."""

    start: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    each: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given their lengths and their numbers within the length."""
        code = (length << 50) + number
        rule = np.searchsorted(self.start, code, side="right") - 1
        along, within = np.divmod(code - self.start[rule], self.each[rule])
        return self.sequence[rule] + along, self.offset[rule] + within * length


def plan(counts: dict[int, int], capacity: int) -> Rules:
    """Best-fit decreasing for ``counts`` pieces of each length."""
    open_, rules, used = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        number, rest = 0, counts[length]
        while rest:
            found = open_.take(length)
            if not found:
                found = capacity, used, -(-rest // (capacity // length))
                used += found[2]
            left, first, count = found
            each = left // length
            full = min(count, rest // each)
            for sequences, here in ((full, each), (min(1, count - full), rest - full * each)):
                if sequences and here:
                    rules.append(((length << 50) + number, first, capacity - left, here))
                    open_.add(left - here * length, first, sequences)
                    first, count = first + sequences, count - sequences
                    number, rest = number + sequences * here, rest - sequences * here
            open_.add(left, first, count)
    table = np.array(sorted(rules), dtype=np.int64).reshape(-1, 4)
    return Rules(*table.T)


def pack(lengths: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece"),
         planar: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Each sequence is filled from 0 without gaps.  ``order`` names columns that
    tell pieces apart; rows equal in them may swap places.  ``planar`` names a column of ``planes`` to restore.  A length that is null or
    out of range fails the run; an empty table gives an empty result.
    """
    stored = written(without(lengths, ["sequence_id", "offset"], list(order)), "pieces")
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    wrong = [x for x in counts if x is None or not 0 < x <= capacity]
    if wrong:
        raise ValueError(f"lengths must lie between 1 and {capacity}, not {wrong[:5]}")
    rules = plan(counts, capacity)
    numbered = number_within(stored, "length", [F.col(c) for c in order], "_number")

    def run(batches):
        for batch in batches:
            placed = rules.place(batch.column("length").to_numpy(), batch.column("_number").to_numpy())
            kept = {n: batch.column(n) for n in batch.schema.names if n != "_number"}
            if planar:
                kept[planar] = pa.array([unplaned(v) for v in kept[planar].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.values(), *map(pa.array, placed)], names=[*kept, "sequence_id", "offset"])

    schema = StructType(list(stored.schema)).add("sequence_id", "long").add("offset", "long")
    return numbered.select(*schema.names[:-2], "_number").mapInArrow(run, schema)
