"""Session helpers: the shared folder for checkpoints and job output, and recommended settings."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. AQE re-plans joins and coalesces partitions at run time,
#: and splits skewed join partitions (one SKU or customer may hold a large share of sales).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a fresh local folder is set as the
    checkpoint directory. On a cluster an unset directory is an error: jobs that cut lineage
    or stage output need storage that survives the loss of an executor. A session without a
    SparkContext (Spark Connect) must name the folder in its configuration.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder, for one run of a job."""
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{shared_dir(spark).rstrip('/')}/{label}-{run}"
