"""Session settings and the shared folders that jobs write to.

Jobs write their results, quarantine tables and streaming progress under one
shared folder. On a cluster this is the folder the cluster names in
``spark.checkpoint.dir`` (or ``spark.canvass.output.dir`` when set), so every
executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.canvass.output.dir"

# Settings the survey jobs are tuned for: adaptive execution coalesces the
# shuffle partitions of small aggregates and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "canvass", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as the cluster names it."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder is configured: set spark.checkpoint.dir (or spark.canvass.output.dir) "
        "to a folder that every executor can read and write."
    )


def output_root(spark: SparkSession) -> str:
    """Root folder of job outputs: spark.canvass.output.dir, else <checkpoint dir>/canvass."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/canvass"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable output folder under the output root; jobs replace it on every run."""
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the output root for one run of a job."""
    return output_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and save it to the shared checkpoint folder, cutting its lineage.

    A reliable checkpoint writes its files in a second job after the first
    one computes the rows; persisting first lets that second job read the
    computed rows instead of running the plan again.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
