"""What a load of CSV export files leaves out, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.operators.dedup import null_safe_on
from costlake.session import new_path
from costlake.sources.exports import export_records
from costlake.sources.tables import read_table

_KEY = ["_day", "ResourceId", "MeterId", "SubscriptionId", "scope"]


def load_rejects(files: DataFrame) -> DataFrame:
    """Every record of ``files`` that loading them into an empty line-item table leaves out, with the reason.

    Reasons: bad_value (bad_columns names the columns that fail their type), no_cost_date (neither the record nor the
    file's label names a day), superseded (kept_file_id and kept_record_no name the record kept for the same charge),
    and empty_file for a file without records. ``load_export_files`` keeps exactly the other records.
    """
    spark = files.sparkSession
    label_day = F.when(F.col("period_label").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("period_label", "yyyy-MM-dd"))
    parsed = export_records(files, ("scope", "written_at", "period_label")).select(
        "file_id", "record_no", "written_at", F.coalesce("Date", label_day).alias("_day"), *_KEY[1:],
        F.col("CostInBillingCurrency").alias("cost"), F.sort_array("_bad_columns").alias("bad_columns"))
    # Files are split once; the records are looked at three times.
    path = new_path(spark, "file_records")
    parsed.write.parquet(path)
    records = spark.read.parquet(path)
    good = F.size("bad_columns") == 0
    loaded = records.where(good & F.col("_day").isNotNull())
    latest = loaded.groupBy(*_KEY).agg(F.max(F.struct("written_at", "file_id", "record_no")).alias("kept"))
    superseded = (loaded.join(latest, null_safe_on(loaded, latest, _KEY))
                  .where((loaded["file_id"] != F.col("kept.file_id")) | (loaded["record_no"] != F.col("kept.record_no")))
                  .select(loaded["file_id"], loaded["record_no"], F.lit("superseded").alias("reason"),
                          F.col("kept.file_id").alias("kept_file_id"), F.col("kept.record_no").alias("kept_record_no"), "cost"))
    unloaded = records.where(~good | F.col("_day").isNull()).select(
        "file_id", "record_no", F.when(good, "no_cost_date").otherwise("bad_value").alias("reason"),
        F.when(~good, F.col("bad_columns")).alias("bad_columns"), "cost")
    empty = (files.select("file_id").join(records.select("file_id").distinct(), "file_id", "left_anti")
             .withColumn("reason", F.lit("empty_file")))
    out = unloaded.unionByName(superseded, allowMissingColumns=True).unionByName(empty, allowMissingColumns=True)
    return out.select("file_id", "record_no", "reason", "bad_columns", "kept_file_id", "kept_record_no", "cost")


def export_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records left out by a load of all export files, and by one of the files whose items are also exported as lines."""
    found = [load_rejects(read_table(spark, folder, name)).select(F.lit(name).alias("source_table"), "*")
             for name in ("export_files", "line_export_files")]
    return found[0].unionByName(found[1])
