"""CSV-sink loads: the merged store of daily files and the per-request period exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import safe_file_name
from costlake.jobs.daily import finished_batches, replayed_onto, replayed_state, run_batches, run_blocks
from costlake.plans.requests import csv_file_name, period_label, run_validity
from costlake.schema import DAILY_COLUMNS, DAILY_KEY
from costlake.session import new_path
from costlake.sinks.csv_store import CsvStore
from costlake.sources.tables import read_table

DAILY_FILE_SCHEMA = ("_source_scope string, _source_scope_name string, _cost_date date, Currency string, "
                     "PreTaxCost double, UsageDate int, _ingestion_timestamp timestamp, _ingestion_date date")


def daily_file_name(rows: DataFrame) -> DataFrame:
    """Add file_name: cost_data_<cost date>_<file-safe scope name>.csv."""
    return rows.withColumn("file_name", csv_file_name(F.date_format("_cost_date", "yyyy-MM-dd"),
                                                      F.col("_source_scope_name")))


def csv_store_state(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows of every file after all finished CSV-sink runs, merged or appended in start order."""
    return daily_file_name(replayed_state(finished_batches(runs, pages, "csv")).select(*DAILY_COLUMNS))


def csv_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all finished CSV-sink runs into a CSV store, in blocks that merge with its files, and read every file back."""
    path = new_path(spark, "run_batches")
    (finished_batches(read_table(spark, folder, "load_runs"), read_table(spark, folder, "response_pages"), "csv")
     .select(*DAILY_COLUMNS, "run_id", "use_merge").write.parquet(path))
    store = CsvStore(spark, new_path(spark, "csv_store"), DAILY_FILE_SCHEMA)
    for block in run_blocks(spark.read.parquet(path)):
        store.update(daily_file_name(block), lambda current, batch: daily_file_name(replayed_onto(current, batch.drop("file_name"))))
    if not store.exists():
        return spark.createDataFrame([], f"file_name string, {DAILY_FILE_SCHEMA}")
    return store.read().select("file_name", *DAILY_COLUMNS)


def replay_csv_runs(spark: SparkSession, runs: DataFrame, pages: DataFrame, store: CsvStore) -> None:
    """Operational path: one read-merge-rewrite of the touched files per run, in start order."""
    batches = finished_batches(runs, pages, "csv")
    order = (runs.where((F.col("sink") == "csv") & F.col("finished_at").isNotNull())
             .orderBy("started_at", "run_id").select("run_id", "use_merge").collect())
    for r in order:
        batch = daily_file_name(batches.where(F.col("run_id") == r["run_id"]).select(*DAILY_COLUMNS)).cache()
        if not batch.isEmpty():
            if r["use_merge"]:
                store.upsert(batch, DAILY_KEY)
            else:
                store.append(batch)
        batch.unpersist()


PERIOD_FILE_SCHEMA = f"run_id bigint, {DAILY_FILE_SCHEMA}"


def period_export_rows(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows each CSV-sink run writes per request period, keeping only a file's last writer."""
    csv_runs = runs.where((F.col("sink") == "csv") & run_validity(runs))
    rows = run_batches(csv_runs, pages)
    label = period_label(F.col("start_date"), F.col("end_date"))
    rows = rows.withColumn("file_name", F.concat(F.lit("cost_data_"), label, F.lit("_"),
                                                 safe_file_name("_source_scope_name"), F.lit(".csv")))
    writer = F.struct("_ingestion_timestamp", "run_id")
    last = F.max(writer).over(Window.partitionBy("file_name"))
    return (rows.withColumn("_last", last).where(writer == F.col("_last"))
            .select("file_name", "run_id", *DAILY_COLUMNS))


def csv_period_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one CSV file per request period and scope name, and read them back."""
    rows = period_export_rows(read_table(spark, folder, "load_runs"), read_table(spark, folder, "response_pages"))
    store = CsvStore(spark, new_path(spark, "csv_export"), PERIOD_FILE_SCHEMA)
    store.write(rows)
    if not store.exists():
        return spark.createDataFrame([], f"file_name string, {PERIOD_FILE_SCHEMA}")
    return store.read().select("file_name", "run_id", *DAILY_COLUMNS)


def csv_store_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the CSV store of all finished CSV-sink runs and list its files with rows and KB."""
    state = csv_store_state(read_table(spark, folder, "load_runs"), read_table(spark, folder, "response_pages"))
    store = CsvStore(spark, new_path(spark, "csv_store"), DAILY_FILE_SCHEMA)
    store.write(state)
    if not store.exists():
        return spark.createDataFrame([], "file_name string, path string, rows bigint, kb double")
    return store.file_stats()
