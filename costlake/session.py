"""Spark session settings and the shared folder that table-writing jobs use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every costlake session wants: UTC dates, adaptive execution with
# skew handling, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming aggregation state lives in RocksDB, off the JVM heap, so it can
    # grow past executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A JSON object with a repeated key must not fail a whole job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Bytes of texts handed to Python at a time, in each of an executor's tasks.
BATCH_BYTES = 8 << 20
# Bytes of files that one task reads, and what opening one more file counts for.
READ_BYTES, OPEN_BYTES = 16 << 20, 1 << 20


def build_session(master: str | None = None, app_name: str = "costlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the base settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all billing dates are UTC dates) and let
    repeated JSON keys keep one value instead of failing the job."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.mapKeyDedupPolicy") != "LAST_WIN":
        spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of ``BATCH_BYTES``; a task holds several copies of a batch in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def small_reads(spark: SparkSession) -> None:
    """Let a task read no more than ``READ_BYTES`` of files; smaller settings stay.

    Cost rows take some thirty times the room in memory that they take in Parquet, and a task may have to sort what it reads.
    """
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in (("spark.sql.files.maxPartitionBytes", READ_BYTES), ("spark.sql.files.openCostInBytes", OPEN_BYTES)):
        if size(spark.conf.get(key)) > most:
            spark.conf.set(key, str(most))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for costlake jobs")
    folder = tempfile.mkdtemp(prefix="costlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work folder for one job's output."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
