"""Session defaults and the shared work folder.

All jobs treat zone-less timestamps as UTC, so the session time zone is
pinned to UTC before any plan is built. Jobs that must write (stream
checkpoints, sinks, saved models, lineage cuts) write below the folder the
cluster names in ``spark.checkpoint.dir``. When that is unset, a private
folder is created, which only a local master can share with its tasks.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOTS: dict[int, str] = {}


def builder(app_name: str = "wingspan", master: str | None = None, partitions: int = 8):
    """A session builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; idempotent."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, or a private local one.

    The setting is read from the session. When it is unset, a new folder is
    made and registered if the master is local; on a cluster the executors
    could not see such a folder, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    key = id(spark.sparkContext)
    if key not in _LOCAL_WORK_ROOTS:
        local = "file://" + tempfile.mkdtemp(prefix="wingspan-")
        spark.sparkContext.setCheckpointDir(local)
        _LOCAL_WORK_ROOTS[key] = spark.sparkContext.getCheckpointDir() or local
    return _LOCAL_WORK_ROOTS[key].rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of ``job`` below the checkpoint root.

    Each call returns a path that did not exist before, so a run never
    reads or overwrites what another run left behind. The folder is made in
    the file system that the root's scheme (or the default one) names.
    """
    path = f"{checkpoint_root(spark)}/wingspan/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path.replace("file://", "", 1).replace("file:", "", 1), exist_ok=True)
    else:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path
