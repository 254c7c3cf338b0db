"""Near-duplicate groups by SimHash.

Every document gets a 64-bit fingerprint; two documents are linked when their
fingerprints differ in few bits, and linked documents form groups.

Equal fingerprints are compared once.  The distinct ones are dealt into tiles
by the number of set bits in each quarter.  Fingerprints within the radius can
only lie in tiles whose bit counts differ by no more than the radius in total,
so all other pairs of tiles are skipped; the rest are compared exactly with
exclusive-or and bit counts, in blocks.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import slices, small_batches, written
from tablewright.llm.components import components

QUARTERS = 4
#: Most fingerprints in one block of a tile.
BLOCK = 16384
#: Hashes whose bits are counted at once.
STEP = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number.

    ``bytes`` methods touch A-Z and ASCII white space only, as is wanted here.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])], dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), STEP):
        part = hashes[at:at + STEP]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every document.

    A bit is set if it is set in over half the hashes of the word shingles,
    repeats counted.  Fewer words than a shingle make one shingle; a null text
    or one without words has fingerprint 0.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(key, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))

    def run(batches):
        for batch in slices(batches):
            marks = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the links between ``a`` and ``b`` connected: each value with the least it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[i], least[j])
        new = least.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == least).all():
            break
        least = new
    rest = least != np.arange(len(nodes))
    return nodes[rest], nodes[least[rest]]


def near_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the values of two blocks that differ in at most ``radius`` bits, thinned to a forest."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(0, len(a), 256):
        for j in range(0, len(b), 2048):
            x, y = a[i:i + 256], b[j:j + 2048]
            # Of signed numbers, bitwise_count would take the absolute value.
            r, c = np.nonzero(np.bitwise_count((x[:, None] ^ y[None, :]).view(np.uint64)) <= radius)
            keep = x[r] != y[c]
            if keep.any():
                found.append(_forest(x[r[keep]], y[c[keep]]))
    if not found:
        return a[:0], a[:0]
    return _forest(*(np.concatenate(side) for side in zip(*found)))


def block_pairs(marks: DataFrame, radius: int) -> DataFrame:
    """Pairs of blocks, ``a`` and ``b``, that may hold ``fingerprint`` values within ``radius`` bits of each other.

    A dense tile has many blocks.  The numbers of its blocks are paired first, and each block meets its partners
    under its own tile and number, so the work on one tile spreads over as many tasks as it has blocks.
    """
    width = 64 // QUARTERS
    tile = F.array(*(
        F.bit_count(F.shiftrightunsigned("fingerprint", width * q).bitwiseAND(F.lit((1 << width) - 1))).cast("int")
        for q in range(QUARTERS)
    ))
    tiled = marks.withColumn("tile", tile)
    # A row for each tile, of which there are at most (width + 1) ** QUARTERS.
    sizes = written(tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK / 2)).cast("int").alias("blocks")), "tile-sizes")
    blocks = written(
        tiled.join(F.broadcast(sizes), "tile")
        .groupBy("tile", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int").alias("block"))
        .agg(F.collect_list("fingerprint").alias("marks")),
        "tiles",
    )
    steps = [
        s for s in itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
        if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS
    ]
    step = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in steps)))
    left = blocks.select("tile", F.col("block").alias("a_block"), F.col("marks").alias("a"), step.alias("step"))
    left = left.select("a_block", "a", F.col("tile").alias("a_tile"),
                       F.zip_with("tile", "step", lambda x, y: x + y).alias("tile"))
    left = left.join(F.broadcast(sizes), "tile").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = left.filter((F.col("tile") != F.col("a_tile")) | (F.col("a_block") <= F.col("block")))
    return left.join(blocks.withColumnRenamed("marks", "b"), ["tile", "block"]).select("a", "b")


def links(marks: DataFrame, radius: int) -> DataFrame:
    """Edges (u, v) that connect the distinct ``fingerprint`` values within ``radius`` bits of each other."""
    def run(batches):
        for batch in batches:
            sides = []
            for name in ("a", "b"):
                column = batch.column(name)
                sides.append((column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)))
            (at_a, a), (at_b, b) = sides
            found = [
                near_pairs(a[at_a[k]:at_a[k + 1]], b[at_b[k]:at_b[k + 1]], radius) for k in range(batch.num_rows)
            ]
            if found:
                u, v = (np.concatenate(side) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    return block_pairs(marks, radius).mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the least ``key`` that can be reached over links of at
    most ``radius`` differing bits, the document itself included.  Documents
    without words share fingerprint 0 and are linked like any other.  Repeated
    rows stay; an empty table gives an empty result; other columns are ignored.
    """
    marks = written(fingerprints(docs, shingle, text, key), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    groups = components(links(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("_first").alias("component_id"))
    return marks.join(placed.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")


def deduplicate(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text",
                key: str = "doc_id") -> DataFrame:
    """One row of each near-duplicate group of ``docs``: the one with the least ``key``.

    A null ``key`` comes after all others.  Of rows with the same ``key`` in one
    group any one stays; in different groups each of them stays.
    """
    row = "_" * (1 + max(map(len, docs.columns)))  # longer than any other name
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.col(row).alias("row"))
    placed = numbered.select(place.alias("place"), F.col(text).alias("text"))
    first = near_duplicates(placed, shingle, radius, "text", "place").filter("place.row = component_id.row")
    return numbered.join(first.select(F.col("place.row").alias(row)), row, "left_semi").select(*docs.columns)
