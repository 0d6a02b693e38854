"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "eventlens"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Feed times are epoch values; window ends and labels are defined in UTC, and
    Spark formats and truncates timestamps in the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so that every
    executor sees them and lineage can be cut by a written table. A local session
    without the setting gets a temporary folder; on a cluster it must be set.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # One machine runs everything, so its own temporary folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return os.path.join(checkpoint_root(spark), WORK_SUBDIR, *parts)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or delete folders."""
    return work_dir(spark, job, f"run-{uuid.uuid4().hex[:12]}")
