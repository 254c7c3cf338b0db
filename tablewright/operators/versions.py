"""Replaceable tables on plain parquet, without deleting anything.

Each build of a table is written to a new version folder below the table's
root, and only after the write has succeeded its entries are appended to the
root's commit log (``_log``) in one file.  Readers take the newest logged
version, so a half-written folder is never seen and a replaced version stays
readable by queries that already started.  Re-running a build writes a new
folder and new log entries, which makes builds safe to repeat after a lost
executor or a restarted driver.

A table can also be kept in partitions (for example one per month): a commit
then rewrites only the partitions it names, and a reader takes, for each
partition, the newest version that wrote it.  Several tables committed
together share one log file, so readers never see one updated without the
others.

A large table that many small batches change is kept as a list of changes: each commit
adds its own rows as one more part, readers combine the parts, and every ``MERGE_AFTER``
commits all of them are merged into one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "_log"
MERGE_AFTER = 16
LOG_SCHEMA = "version long, tbl string, part string, path string, tag long, writer string"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{LOG}"


def commit_version(tables: DataFrame | dict[str, DataFrame], root: str, tag: int | None = None,
                   writer: str | None = None,
                   partitions: dict[str, tuple[str | None, Sequence[str]]] | None = None) -> str:
    """Write ``tables`` as the new current version of the table set at ``root``.

    ``tables`` is one DataFrame or several named ones.  ``partitions`` maps a
    table name to (column, values): that table holds exactly the partitions
    ``values`` of ``column``, is written partitioned by it, and replaces only
    those partitions.  Without a column, all its rows are the one partition that ``values`` names.  ``tag`` is an optional sequence number of the
    ``writer`` (a stream's batch id and the stream's checkpoint).
    """
    named = tables if isinstance(tables, dict) else {"": tables}
    partitions = partitions or {}
    spark = next(iter(named.values())).sparkSession
    stamp = time.time_ns()
    path = f"{root.rstrip('/')}/v-{stamp:020d}-{uuid.uuid4().hex[:8]}"
    entries = []
    for name, df in named.items():
        where = f"{path}/{name}" if name else path
        column, values = partitions.get(name, (None, [None]))
        if column is not None:
            df.write.mode("errorifexists").partitionBy(column).parquet(where)
            entries += [(stamp, name, str(v), f"{where}/{column}={v}", tag, writer) for v in values]
        else:
            df.write.mode("errorifexists").parquet(where)
            entries.append((stamp, name, values[0], where, tag, writer))
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(root))
    return path


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log of a table set, or None if nothing was committed yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException:
        return None


def current_parts(spark: SparkSession, root: str, name: str = "",
                  parts: Sequence[str] | None = None) -> dict:
    """Folders holding the current rows of table ``name``: partition -> folder.

    An unpartitioned table gives ``{None: folder}``.  The map has one entry
    per partition, so its size is bounded by the number of partitions
    (months), not by the data.
    """
    log = committed(spark, root)
    if log is None:
        return {}
    log = log.where(F.col("tbl") == name)
    if parts is not None:
        if not parts:
            return {}
        log = log.where(F.col("part").isin(list(parts)) | F.col("part").isNull())
    newest = log.groupBy("part").agg(F.max_by("path", "version").alias("path"), F.max("version").alias("v"))
    rows = newest.collect()
    if any(r["part"] is None for r in rows):
        top = max(rows, key=lambda r: r["v"])
        return {top["part"]: top["path"]}
    return {r["part"]: r["path"] for r in rows}


def current_paths(spark: SparkSession, root: str, name: str = "",
                  parts: Sequence[str] | None = None) -> list[str]:
    return list(current_parts(spark, root, name, parts).values())


def read_current(spark: SparkSession, root: str, schema=None, name: str = "",
                 parts: Sequence[str] | None = None) -> DataFrame | None:
    """Read the current rows of table ``name`` at ``root`` (only ``parts`` if given); None if there are none."""
    paths = current_paths(spark, root, name, parts)
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def last_tag(spark: SparkSession, root: str, writer: str | None = None) -> int | None:
    """The highest tag committed by ``writer`` (any writer when None)."""
    log = committed(spark, root)
    if log is None:
        return None
    if writer is not None:
        log = log.where(F.col("writer") == writer)
    return log.agg(F.max("tag")).first()[0]


def _commits(spark: SparkSession, root: str) -> int:
    log = committed(spark, root)
    return 0 if log is None else log.select("version").distinct().count()


def read_changes(spark: SparkSession, root: str, schema, name: str) -> DataFrame | None:
    """All rows committed to the list of changes ``name`` and not merged away; None if there are none."""
    done = _commits(spark, root)
    return read_current(spark, root, schema, f"{name}-{(done - 1) // MERGE_AFTER}") if done else None


def changes(rows: DataFrame, root: str, schema, name: str, merge: Callable[[DataFrame], DataFrame]) -> tuple[dict, dict]:
    """The tables and partitions with which ``commit_version`` adds ``rows`` to the list of changes ``name``.

    When it is time, the earlier rows are read as well and ``merge`` makes one of them all.  Every commit
    below ``root`` must then add to the list.
    """
    done = _commits(rows.sparkSession, root)
    if done and done % MERGE_AFTER == 0:
        rows = merge(read_changes(rows.sparkSession, root, schema, name).unionByName(rows))
    table = f"{name}-{done // MERGE_AFTER}"
    return {table: rows}, {table: (None, [str(done)])}
