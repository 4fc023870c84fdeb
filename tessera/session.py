"""Session defaults and the shared work folder.

Jobs never invent storage locations of their own on a cluster: tables that a
job must materialise (stream sinks, checkpoints, new history versions) live
below the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app: str = "tessera", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the warehouse jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # merge event-time sessions inside each partition before the shuffle
        .config("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Warehouse days, issue dates and epoch conversions are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and materialised tables.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder, which is then also registered as the
    checkpoint folder so ``DataFrame.checkpoint()`` works.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base}/tessera/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df):
    """Computes ``df`` once into the shared checkpoint folder and returns a
    DataFrame reading it: every consumer then sees the same rows in the same
    partitions (a range partitioning samples its input, so two evaluations
    could otherwise split differently), and lineage is cut, so a lost
    executor does not recompute the inputs."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
