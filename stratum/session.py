"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the library is tuned for.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None, app_name: str = "stratum", conf: dict | None = None
) -> SparkSession:
    """A session with the recommended settings, plus ``conf`` overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The warehouse directory: storage every executor and the driver share."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``; where it is unset, a
    ``_checkpoints`` folder inside the warehouse, which is shared storage too.
    """
    # The setting itself: getCheckpointDir() names a new folder in every session.
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_root(spark)}/_checkpoints"


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """A stable location for one job's state (streaming progress, batches)."""
    return f"{checkpoint_root(spark)}/{name}"


def artifact_location(spark: SparkSession, name: str) -> str:
    """Where fitted models and similar artifacts are saved (shared storage)."""
    return f"{shared_root(spark)}/_artifacts/{name}"


def run_token() -> str:
    """A fresh token for names that must not collide between runs."""
    return f"{os.getpid()}_{uuid.uuid4().hex[:12]}"
