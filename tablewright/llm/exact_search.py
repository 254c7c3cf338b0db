"""Exact top-k inner products through a pivot-distance index.

Vectors are raised by one coordinate to a common length, which turns the
largest inner product into the smallest distance.  Each vector is keyed by its
nearest pivot and its distance to it, and the index is sorted by this key.
Runs of neighbouring keys are rings around a pivot.  By the triangle inequality
a ring cannot hold anything nearer to a query than the gap between the ring
and the query's own distance to the pivot, so the search takes the rings from
the nearest outwards and stops where no ring can improve a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import written
from tablewright.llm.vectors import Best, matrix, sample, search, usable

PIVOTS = 64
RING = 512
#: Room for rounding in the bounds, relative to the squared length.
SLACK = 1e-9


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _raised(vectors: np.ndarray, length: float) -> np.ndarray:
    """``vectors`` with one more coordinate that gives all of them the squared length ``length``."""
    rest = np.sqrt(np.maximum(length - (vectors * vectors).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def top_products(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that meets ``is_query``, itself excluded.

    Returns query_id, rank (from 1), vec_id and score (double; exact for whole
    numbers while sums stay below 2 ** 53), ties to the smaller id; all
    candidates if there are fewer.  ``key`` is a whole number and unique among queries.  Rows with a null key, a
    null vector or a component that is null or not finite take no part; shorter vectors
    count as filled up with zeros.  Other columns are ignored.
    """
    rows = usable(vectors, key, vector)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    width, length, total = rows.agg(F.max(F.size("vector")), F.max(square), F.count(F.lit(1))).first()
    width, length = width or 0, length or 0.0
    pivot_ids, pivot_rows = sample(rows, PIVOTS, total, width)
    pivots = _raised(pivot_rows, length)

    def keyed(batches):
        for batch in batches:
            if batch.num_rows:
                away = _distances(_raised(matrix(batch.column("vector"), width), length), pivots)
                nearest = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(nearest)), nearest])],
                    names=["id", "vector", "pivot", "distance"],
                )

    index = written(
        rows.mapInArrow(keyed, "id long, vector array<double>, pivot int, distance double")
        .repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id"),
        "pivot-index",
    )

    def task(ids: np.ndarray, queries: np.ndarray):
        to_pivot = _distances(np.column_stack([queries, np.zeros(len(queries))]), pivots)
        squares = (queries * queries).sum(axis=1)
        known = np.where(ids[:, None] == pivot_ids[None, :], -np.inf, queries @ pivot_rows.T)
        floor = np.sort(known, axis=1)[:, -k] if len(pivot_ids) >= k else np.full(len(ids), -np.inf)

        def run(batches) -> Best:
            best = Best(len(ids), k, floor)
            for batch in batches:
                if not batch.num_rows or not len(ids):
                    continue
                points, names = matrix(batch.column("vector"), width), batch.column("id").to_numpy()
                pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
                edges = np.flatnonzero(np.diff(pivot, prepend=-1, append=-1))
                rings = [(a, min(a + RING, z)) for s, z in zip(edges, edges[1:]) for a in range(s, z, RING)]
                first, last = np.array(rings).T
                own = to_pivot[:, pivot[first]]
                gap = np.maximum(0, np.maximum(distance[first] - own, own - distance[last - 1]))
                most = (squares[:, None] + length - gap ** 2) / 2 + SLACK * (length + squares[:, None])
                for ring in np.argsort(-most.max(axis=0)):
                    alive = np.flatnonzero(most[:, ring] >= best.least())
                    if not len(alive):
                        continue
                    here = slice(first[ring], last[ring])
                    scores = queries[alive] @ points[here].T
                    row, column = np.nonzero(scores >= best.least()[alive, None])
                    other = ids[alive[row]] != names[here][column]
                    row, column = row[other], column[other]
                    best.add(alive[row], names[here][column], scores[row, column])
            return best

        return run

    return search(index, rows.filter(is_query(F.col("id"))), width, k, task)
