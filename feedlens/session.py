"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "feedlens",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI.

    ``checkpoint_dir`` is the shared work folder (``spark.checkpoint.dir``);
    on a cluster it must be a folder every executor can reach.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only a
    local-mode session without the setting gets a fresh folder of its own,
    kept for the life of its SparkContext.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running feedlens jobs on {sc.master}")
    value = _LOCAL_ROOTS.get(sc.applicationId)
    if value is None:
        value = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="feedlens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
    return value


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so it works on any store."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
