"""Shared inputs of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import month_start
from costlake.jobs.line_items import current_line_items
from costlake.sources.tables import read_table


def line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Current line items of a data folder, with ``month`` and ``currency`` added."""
    items = current_line_items(read_table(spark, folder, "usage_lines"))
    return items.withColumn("month", month_start("_cost_date")).withColumn(
        "currency", F.col("BillingCurrencyCode"))
