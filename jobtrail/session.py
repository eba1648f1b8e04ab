"""Session helpers: a local session for tools and tests, and the shared state folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "jobtrail") -> SparkSession:
    """A local session with the settings every job here assumes (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def run_dir(spark: SparkSession, given: str | None = None) -> str:
    """Folder that one batch run writes to, and whose earlier snapshots it continues.

    Without a given folder the run stands alone: it starts from the stored tables and writes
    under a new folder of the shared state folder.
    """
    return given.rstrip("/") if given else f"{state_dir(spark)}/runs/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, given: str | None = None) -> str:
    """Folder for snapshots, outboxes and stream checkpoints.

    An explicit folder wins; otherwise the cluster's shared ``spark.checkpoint.dir``.
    Only a local session without that setting gets a fresh temporary folder, which is
    then also registered as its checkpoint directory.
    """
    if given:
        return given.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    folder = tempfile.mkdtemp(prefix="jobtrail-state-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder
