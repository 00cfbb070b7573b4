"""Spark session helpers and the shared work folder.

Every job that writes intermediate or staged tables needs a folder that all
executors can reach.  A cluster names one in ``spark.checkpoint.dir``; the
helpers here read that setting from the session and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "regionlake", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the library is designed for.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed partitions are split at run time; the session time zone is pinned
    to UTC so dates never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder that every executor can reach"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` writes to the configured shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/regionlake/{purpose}-{uuid.uuid4().hex[:12]}"
