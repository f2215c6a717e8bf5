"""Line items and daily cost kept current while exports stream in.

Each micro-batch of export rows is merged into the line-item table by the
keep-last rule, so late rows and restatements for old dates rewrite just
those dates. The daily cost table is then recomputed for the touched dates
from the line-item table itself, so a restated day is corrected in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.jobs.line_items import load_export_batch
from costlake.reports.monthly import daily_cost_of
from costlake.schema import LINE_ITEM_COLUMNS
from costlake.session import new_path
from costlake.sinks.table import PartitionedTable
from costlake.streaming.source import run_until_caught_up, table_stream


def start_line_item_upsert(lines: DataFrame, table_path: str, checkpoint: str,
                           daily_path: str | None = None, available_now: bool = True):
    """Start the streaming upsert of ``lines`` (a streaming DataFrame of export rows)."""
    spark = lines.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        table = PartitionedTable(spark, table_path)
        loaded_at = dt.datetime.now(dt.timezone.utc)
        result = load_export_batch(table, batch, loaded_at)
        if daily_path is not None and result.touched_dates:
            touched = table.read().where(F.col("_cost_date").isin(result.touched_dates))
            daily = daily_cost_of(touched)
            PartitionedTable(spark, daily_path).overwrite_partitions(daily)

    writer = lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def line_item_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every export row of ``folder`` into a new line-item table and read it back."""
    table_path = new_path(spark, "line_items_stream")
    q = start_line_item_upsert(table_stream(spark, folder, "usage_lines"), table_path,
                               new_path(spark, "checkpoint"))
    run_until_caught_up(q)
    return PartitionedTable(spark, table_path).read().select(*LINE_ITEM_COLUMNS)


def streaming_daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every export row of ``folder`` and read back the daily cost kept current."""
    table_path = new_path(spark, "line_items_stream")
    daily_path = new_path(spark, "daily_from_lines")
    q = start_line_item_upsert(table_stream(spark, folder, "usage_lines"), table_path,
                               new_path(spark, "checkpoint"), daily_path=daily_path)
    run_until_caught_up(q)
    return spark.read.parquet(daily_path).select(
        "_source_scope", "_source_scope_name", "_cost_date", "Currency", "PreTaxCost", "line_items")
