"""Approximate nearest neighbours by cosine, through a few random projections.

Normal (2-stable) projections keep distances in a known way: the squared
projected distance of two points over their squared true distance follows a
chi-square law with as many degrees of freedom as there are projections.  A
kd-tree over the projections yields neighbours of a query leaf by leaf, nearest
first; each is verified by its true distance.  The search stops when a point
nearer than the k-th best would have been met already with the wanted confidence.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import written
from tablewright.llm.vectors import Best, matrix, sample, search, usable

PROJECTIONS = 12
LEAF = 256
#: Rows that the upper levels of the kd-tree are fitted on; all rows are indexed.
FIT_ROWS = 4096
UPPER_LEVELS = 6
#: Room for rounding when scores and distances are compared.
SLACK = 1e-9


def chi_square(confidence: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of ``degrees`` stays below with ``confidence``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


def grow(points: np.ndarray, levels: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """A kd-tree: per level the split axis and the split value (a median) of every node."""
    node, tree = np.zeros(len(points), dtype=np.int64), []
    for level in range(levels):
        axes, values = np.zeros(1 << level, dtype=np.int64), np.zeros(1 << level)
        for n in range(1 << level):
            own = points[node == n]
            if len(own):
                axes[n] = np.ptp(own, axis=0).argmax()
                values[n] = np.median(own[:, axes[n]])
        tree.append((axes, values))
        node = 2 * node + (points[np.arange(len(points)), axes[node]] > values[node])
    return tree


def place(points: np.ndarray, tree: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The leaf of every point."""
    node = np.zeros(len(points), dtype=np.int64)
    for axes, values in tree:
        node = 2 * node + (points[np.arange(len(points)), axes[node]] > values[node])
    return node


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of paired rows; equal rows give equal values wherever they stand."""
    return (a * b).sum(axis=1) / (_lengths(a) * _lengths(b))


def nearest(vectors: DataFrame, is_query, k: int = 5, confidence: float = 0.98, seed: int = 7, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """About the ``k`` vectors with the largest cosine for each row that meets ``is_query``, itself excluded.

    Returns query_id, rank (from 1), vec_id and score (the exact cosine, double),
    ties to the smaller id; all candidates if there are fewer.  A true neighbour is missed with a chance of at most
    1 - ``confidence``.  ``key`` is a whole number and unique among queries.  Rows with a null key, a null or zero
    vector or a component that is null or not finite take no part; shorter
    vectors count as filled up with zeros.  Other columns are ignored.
    """
    rows = usable(vectors, key, vector).filter(F.exists("vector", lambda x: x != 0))
    width, total = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.lit(1))).first()
    axes = np.random.default_rng(seed).standard_normal((width, PROJECTIONS))
    known_ids, known = sample(rows, FIT_ROWS, total, width)
    known /= _lengths(known)[:, None]
    tree = grow(known @ axes, UPPER_LEVELS)
    known_ids, known = known_ids[:PROJECTIONS * k], known[:PROJECTIONS * k]
    reach = chi_square(confidence, PROJECTIONS)

    def celled(batches):
        for batch in batches:
            points = matrix(batch.column("vector"), width)
            cell = place((points / _lengths(points)[:, None]) @ axes, tree)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], names=["id", "vector", "cell"])

    index = written(
        rows.mapInArrow(celled, "id long, vector array<double>, cell int")
        .repartitionByRange("cell", "id").sortWithinPartitions("cell", "id"),
        "projection-index",
    )

    def task(ids: np.ndarray, queries: np.ndarray):
        units = queries / _lengths(queries)[:, None]
        projected = units @ axes
        seen = np.where(ids[:, None] == known_ids[None, :], -np.inf, units @ known.T)
        floor = np.sort(seen, axis=1)[:, -k] - SLACK if len(known_ids) >= k else np.full(len(ids), -np.inf)

        def run(batches) -> Best:
            best = Best(len(ids), k, floor)
            for batch in batches:
                if batch.num_rows and len(ids):
                    _visit(best, matrix(batch.column("vector"), width), batch.column("id").to_numpy())
            return best

        def _visit(best: Best, points: np.ndarray, names: np.ndarray) -> None:
            """Search one batch of the index, which has a kd-tree of its own below the upper levels."""
            own = points / _lengths(points)[:, None]
            low = own @ axes
            leaf = place(low, grow(low, max(0, math.ceil(math.log2(len(low) / LEAF)))))
            order = np.argsort(leaf, kind="stable")
            points, names, own, low = points[order], names[order], own[order], low[order]
            first = np.flatnonzero(np.diff(leaf[order], prepend=-1))
            last = np.append(first[1:], len(order))
            lower, upper = np.minimum.reduceat(low, first), np.maximum.reduceat(low, first)
            away = np.stack([
                (np.maximum(0, np.maximum(a - projected, projected - b)) ** 2).sum(axis=1) for a, b in zip(lower, upper)
            ], axis=1)
            nearest_first = np.argsort(away, axis=1)
            alive = np.arange(len(ids))
            for turn in range(len(first)):
                radius = reach * (2 - 2 * best.least()[alive]) + SLACK
                alive = alive[away[alive, nearest_first[alive, turn]] <= radius]
                if not len(alive):
                    break
                turns = nearest_first[alive, turn]
                for n in np.unique(turns):
                    asked, here = alive[turns == n], slice(first[n], last[n])
                    scores = units[asked] @ own[here].T
                    row, column = np.nonzero(scores >= best.least()[asked, None] - SLACK)
                    other = ids[asked[row]] != names[here][column]
                    row, column = asked[row[other]], column[other]
                    best.add(row, names[here][column], cosines(queries[row], points[here][column]))

        return run

    return search(index, rows.filter(is_query(F.col("id"))), width, k, task)
