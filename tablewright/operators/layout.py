"""Physical layouts that let later scans skip data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def default_files(df: DataFrame) -> int:
    """One output file per input split, so files stay near the scan's split size.

    The split count follows the data volume (``spark.sql.files.maxPartitionBytes``
    per split), not the size of the cluster.
    """
    return max(1, df.rdd.getNumPartitions())


def write_range_clustered(df: DataFrame, path: str, by: Sequence[Column | str],
                          files: int | None = None, mode: str = "errorifexists",
                          spread: Sequence[Column | str] = ()) -> None:
    """Write ``df`` range-partitioned and sorted by ``by``.

    Each output file covers one contiguous range of the sort key and is
    sorted inside, so parquet min/max statistics on the key let a lookup by
    key or key range skip every file and row group that cannot hold it.
    ``spread`` names columns that tell rows with equal keys apart: they split
    a hot key value over neighbouring files instead of one oversized file.
    """
    n = files or default_files(df)
    (
        df.repartitionByRange(n, *by, *spread)
        .sortWithinPartitions(*by)
        .write.mode(mode)
        .parquet(path)
    )
