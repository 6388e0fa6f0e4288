"""Session settings and the shared work folder.

Jobs that write (tables, quarantines, checkpoints) put their output under the
shared folder named by the session's `spark.checkpoint.dir`. On a cluster
this must be a shared file system path; only a local-mode session without
the setting gets a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings for the analytic jobs; callers on a cluster size the partition
# counts to their data (about 128-256 MB of shuffle data per partition).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the recommended settings (used by tests and timing runs)."""
    builder = SparkSession.builder.master(master).appName("roadside")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder from spark.checkpoint.dir, set up if absent in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder for this job's output"
            )
        root = tempfile.mkdtemp(prefix="roadside-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return os.path.join(shared_root(spark), "roadside", *parts)


def run_id() -> str:
    """A unique name for one run's output folder, sorting in time order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder, for one run's output."""
    return work_path(spark, *parts, uuid.uuid4().hex)
