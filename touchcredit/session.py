"""Spark session helpers: settings every job relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume.  Instants are compared and printed in UTC; AQE
# coalesces small shuffle partitions and splits skewed join partitions at run
# time (a second line of defence behind the explicit salting of hot visitors).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

TEXT_BATCH = 4 << 20  # bytes


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "touchcredit",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local-mode session with the job settings and the web UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the settings above on an existing session (jobs call this first)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def bound_text_batches(spark: SparkSession) -> None:
    """Lets whole texts and sets cross to Python workers by megabytes: by rows alone, long ones fill the memory of both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and published tables below it, so that
    lineage is cut on storage every executor can read and a lost executor
    never takes data with it.  It must be set by the deployment (or a test).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/touchcredit/{name}-{uuid.uuid4().hex[:12]}"
