"""Session settings the jobs rely on, and where they keep intermediate data.

Intermediate tables (published marts, scratch copies used for safe
replacement, stream checkpoints) go below the shared folder the cluster
names in ``spark.checkpoint.dir``, never on a machine-local disk, so a lost
executor or a restarted driver finds them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs want on every session: adaptive planning with skew
# splitting, ANSI casts (overflow raises instead of turning into NULL).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named in ``spark.checkpoint.dir``, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    return root or None


def use_checkpoint_root(spark: SparkSession, folder: str) -> str:
    """Point ``spark.checkpoint.dir`` at ``folder`` unless the session names one.

    Returns the folder in effect. Clusters set the option at start-up; tests
    and single-machine runs call this with a folder of their own.
    """
    existing = checkpoint_root(spark)
    if existing:
        return existing
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_root(spark) or folder


def require_checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder; a session without one gets a folder in its warehouse.

    All machines of a cluster share the warehouse, so files there survive a lost
    executor, too.
    """
    root = checkpoint_root(spark)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        use_checkpoint_root(spark, root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    root = require_checkpoint_root(spark)
    return f"{root.rstrip('/')}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"
