"""Read the billing tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlake.session import ensure_utc, small_reads

# Tables of a billing data folder, each stored as <folder>/<name>.parquet.
BILLING_TABLES = ["billing_scopes", "meter_catalog", "load_runs", "response_pages",
                  "usage_lines", "export_files"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One billing table of ``folder`` as a DataFrame (columns pruned lazily)."""
    ensure_utc(spark)
    small_reads(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
