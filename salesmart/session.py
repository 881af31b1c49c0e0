"""Where jobs keep their files, and the Spark settings the library is tuned for.

Jobs that store tables or stream progress need a folder every executor can
reach. On a cluster that is the shared folder named by ``spark.checkpoint.dir``;
:func:`work_root` reads it from the session and only falls back to a local
temporary folder when Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the reports are designed for at scale; apply them when building the
# session (the library itself never changes a running session's settings).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output named by the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="salesmart-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_root(spark: SparkSession, purpose: str = "run") -> str:
    """A new, empty folder under the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/salesmart/{purpose}-{uuid.uuid4().hex}"
