"""CSV export files parsed as they land; typed rows and quarantine appended once each.

Every micro-batch writes its typed rows and its quarantined records into its
own ``_batch`` partition with a dynamic overwrite: a batch replayed after a
restart replaces exactly what it wrote before, so each file counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.schema import EXPORT_COLUMN_NAMES
from costlake.session import new_path
from costlake.sinks.fs import has_entries
from costlake.sources.exports import export_records
from costlake.streaming.source import run_until_caught_up, table_stream


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))


def start_export_ingest(files: DataFrame, rows_path: str, quarantine_path: str, checkpoint: str,
                        available_now: bool = True):
    """Start parsing streamed export files into typed rows and quarantined records."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        recs = export_records(batch).cache()
        good = recs.where(F.size("_bad_columns") == 0).select("file_id", "record_no", *EXPORT_COLUMN_NAMES)
        bad = recs.where(F.size("_bad_columns") > 0).select(
            "file_id", "record_no", F.explode("_bad_columns").alias("column"))
        _write_batch_partition(good, rows_path, batch_id)
        _write_batch_partition(bad, quarantine_path, batch_id)
        recs.unpersist()

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


QUARANTINE_SCHEMA = "file_id bigint, record_no int, column string"


def read_output(spark: SparkSession, path: str, schema: str = QUARANTINE_SCHEMA) -> DataFrame:
    """Rows an ingest wrote to ``path``; empty with ``schema`` when it wrote none."""
    if has_entries(spark, path):
        return spark.read.parquet(path).drop("_batch")
    return spark.createDataFrame([], schema)


def export_file_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export files of ``folder`` and read back the typed rows."""
    rows_path, quarantine_path = new_path(spark, "export_rows"), new_path(spark, "export_quarantine")
    q = start_export_ingest(table_stream(spark, folder, "export_files"), rows_path, quarantine_path,
                            new_path(spark, "checkpoint"))
    run_until_caught_up(q)
    return spark.read.parquet(rows_path).select("file_id", "record_no", *EXPORT_COLUMN_NAMES)
