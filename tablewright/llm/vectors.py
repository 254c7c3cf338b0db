"""Vectors in Spark columns as numpy matrices, and searches by blocks of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.common import sampled
from tablewright.session import fresh_dir

#: Queries that go to the tasks at once.
QUERY_BLOCK = 8192
#: Vectors that a task holds at once.
ROWS = 10_000


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (array of doubles) of the rows whose components are all finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as the rows of a matrix; shorter lists are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


class Best:
    """The ``k`` best candidates of each query so far: highest score first, ties to the lower id."""

    def __init__(self, queries: int, k: int, floor: np.ndarray) -> None:
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)
        self.floor = floor

    def least(self) -> np.ndarray:
        """Per query a score that a new candidate must reach."""
        return np.maximum(self.scores[:, -1], self.floor)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer candidates: ``ids[i]`` with ``scores[i]`` to ``query[i]``."""
        if not len(query):
            return
        touched, at = np.unique(query, return_inverse=True)
        query = np.concatenate([at, np.repeat(np.arange(len(touched)), self.k)])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.ids[touched[query[kept]], place[kept]] = ids[kept]
        self.scores[touched[query[kept]], place[kept]] = scores[kept]


def search(index: DataFrame, queries: DataFrame, width: int, k: int,
           task: Callable[[np.ndarray, np.ndarray], Callable[[Iterator[pa.RecordBatch]], Best]]) -> DataFrame:
    """Search ``index`` for all ``queries`` (id, vector), a bounded block of queries at a time.

    ``task(ids, vectors)`` prepares one block and returns what runs over the
    index in every task and finds the best candidates there.  A query id must not repeat.
    Returns query_id, rank (from 1), vec_id and score (double).
    """
    blocks = -(-queries.count() // QUERY_BLOCK)
    spark, folder = index.sparkSession, fresh_dir(index.sparkSession, "found")
    schema = "query_id long, vec_id long, score double"
    for n in range(max(1, blocks)):
        part = queries.filter(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == n).toArrow().combine_chunks()
        ids = part.column("id").to_numpy()
        vectors = matrix(part.column("vector").combine_chunks(), width) if len(ids) else np.zeros((0, width))
        run = task(ids, vectors)

        def found(batches, run=run, ids=ids):
            best = run(batches)
            row, place = np.nonzero(np.isfinite(best.scores))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row], pa.int64()), pa.array(best.ids[row, place]), pa.array(best.scores[row, place])],
                names=["query_id", "vec_id", "score"],
            )

        index.mapInArrow(found, schema).write.mode("append").parquet(folder)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.schema(schema).parquet(folder)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def sample(vectors: DataFrame, count: int, total: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` of ``total`` rows at most, chosen by a hash of the id: their ids and vectors."""
    rows = sampled(vectors, "id", count, total).toArrow().combine_chunks()
    ids = rows.column("id").to_numpy()
    return ids, matrix(rows.column("vector").combine_chunks(), width) if len(ids) else np.zeros((0, width))
