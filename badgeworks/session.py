"""Spark session defaults for the analytics jobs.

Wall-clock times are `timestamp_ntz`, so the session zone only matters where a
job has to convert to `TimestampType` (watermarks); it is pinned to UTC so that
the conversion is the identity.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "badgeworks",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the operators assume.

    On a cluster leave `master` and `shuffle_partitions` unset: the cluster's
    own settings apply and AQE sizes shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses `spark.checkpoint.dir` when the cluster names one. Only when it is
    unset (local runs and tests) a fresh folder is created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="badgeworks-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for a job's own intermediate output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def model_path(spark: SparkSession, name: str) -> str:
    """Where the fits of the model `name` are kept for later sessions, under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "models", name)


def rejects_path(spark: SparkSession, name: str) -> str:
    """Where the rows of `name` that a check rejected are kept, one save for each run, under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "rejected", name)
