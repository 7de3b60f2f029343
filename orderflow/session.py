"""Spark session settings and the shared work folder jobs write state to."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession

# Settings every job relies on: event times are UTC wall-clock values, and
# adaptive execution re-plans shuffles from runtime sizes (coalescing small
# partitions, splitting skewed join partitions).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "orderflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings orderflow expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Event times carry no offset and mean UTC; pin the session zone to match."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, streaming state and job output.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (Spark
    appends an application id to it). It must be shared storage so that any
    executor, and a restarted driver, can read what another wrote.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an HDFS or object-store folder) before running orderflow jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work folder for one run of ``job``."""
    return f"{shared_work_dir(spark)}/orderflow/{job}/{uuid.uuid4().hex}"


def kept_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The folder under the shared work folder that ``job`` keeps for one source, the
    same on every run."""
    return f"{shared_work_dir(spark)}/orderflow/{job}/{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
