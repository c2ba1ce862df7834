"""Session helpers: UTC time, and the shared folder for checkpoints and run output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Interpret and print timestamps in UTC, whatever the cluster default; read
    JSON objects that repeat a key, whose last value counts.

    Hour and day buckets, ``yyyy-MM-dd HH:mm:ss`` strings and the conversion of
    zone-less timestamps all depend on the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and reliable DataFrame checkpoints live below
    it, so they survive the loss of any executor.  Only a local-mode session
    without the setting gets a fresh temporary folder of its own."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="motionlens-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run used, for one job's checkpoint and output."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Removes a folder that ``new_run_dir`` named in this run, once nothing reads it any more."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
