"""Session set-up and the shared working folder used by writing jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (local days are derived
# explicitly from a zone), adaptive execution with skew-join splitting and
# runtime broadcast conversion, and partition coalescing.
SCALE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # JSON objects with a repeated key still parse; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Progress updates kept between two looks of a run that counts them.
    "spark.sql.streaming.numRecentProgressUpdates": "1000",
}


def build_session(app_name: str = "shopstream", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session configured for the jobs of this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_job_settings(spark)
    return spark


def use_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.variant.allowDuplicateKeys", "spark.sql.streaming.numRecentProgressUpdates"):
        if spark.conf.get(key, None) != SCALE_CONF[key]:
            spark.conf.set(key, SCALE_CONF[key])


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and stream state.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="shopstream-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        root = work_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a writing job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
