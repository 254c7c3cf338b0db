"""Session helpers: a shared work folder and sensible defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach, and
    all scratch tables, snapshots and streaming checkpoints live below it.
    Only a local session (as in tests) may leave it unset: then a fresh local
    folder becomes the context's checkpoint folder, so later calls agree.  A
    cluster session without it is refused, since a folder on one machine is
    not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on storage shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below the work root for one run of one job.

    Writers create the folder; in a local session it is also created here so
    that plain file tools can list it.
    """
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if spark.sparkContext.master.startswith("local") and "://" not in path.removeprefix("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def builder(app: str = "tablewright", cores: str = "*", partitions: int = 8):
    """A session builder with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time (broadcasting a side only
    when its measured size is under the threshold, splitting skewed shuffle
    partitions and coalescing small ones).  The UI stays off.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
