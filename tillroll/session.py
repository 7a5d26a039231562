"""Session settings and shared work folders.

Jobs that need somewhere to put intermediate tables (a tenfold dataset, a
merged report before it replaces the old one, streaming checkpoints) use
folders under the session's checkpoint directory, which on a cluster is the
shared, fault-tolerant location named by ``spark.checkpoint.dir``.  Only a
``local[...]`` session, whose executors all share the driver's disk, falls
back to a fresh temporary folder when none is set; on a cluster a missing
checkpoint directory is an error the caller must fix.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution coalesces the
# small per-key results after each shuffle (a per-country report becomes one
# file), and feed timestamps are kept in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder "
            "or call SparkContext.setCheckpointDir"
        )
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint directory for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/tillroll/{name}-{uuid.uuid4().hex}"
