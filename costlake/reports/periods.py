"""Distinct resources over any period, from one stored sketch per scope and day.

Distinct counts of single days can't be added up, as a resource is used on many days. Their HyperLogLog sketches can be
merged, so a period of any length is answered from its days' sketches, without the line items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.reports.common import line_items
from costlake.session import new_path

#: Base-2 logarithm of a sketch's registers. 2**14 give a standard error of 0.8%.
SKETCH_SIZE = 14


def daily_summaries(items: DataFrame) -> DataFrame:
    """One row per scope and cost date: a sketch of its resources (letter case aside) and the number of line items."""
    return items.groupBy("_source_scope", "_cost_date").agg(
        F.hll_sketch_agg(F.lower("ResourceId"), SKETCH_SIZE).alias("resources"), F.count(F.lit(1)).alias("line_items"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("resources")).cast("double").alias("resources_est"),
                                        F.sum("line_items").alias("line_items"))


def resources_between(summaries: DataFrame, start, end) -> DataFrame:
    """Estimated distinct resources and line items of every scope from ``start`` through ``end``."""
    return _merged(summaries.where(F.col("_cost_date").between(F.lit(start), F.lit(end))), "_source_scope")


def rolling_resources(summaries: DataFrame, days: int = 30) -> DataFrame:
    """The same for the ``days`` days up to every day between a scope's first and last cost date."""
    spans = summaries.groupBy("_source_scope").agg(F.min("_cost_date").alias("first"), F.max("_cost_date").alias("last"))
    ends = spans.select("_source_scope", F.explode(F.sequence("first", "last")).alias("period_end"))
    # Each day's summary takes part in the periods that end on it and on the days after.
    reached = summaries.select("_source_scope", "resources", "line_items", F.explode(
        F.sequence("_cost_date", F.date_add("_cost_date", days - 1))).alias("period_end"))
    return (ends.join(_merged(reached, "_source_scope", "period_end"), ["_source_scope", "period_end"], "left")
            .select("_source_scope", "period_end", F.coalesce("resources_est", F.lit(0.0)).alias("resources_est"),
                    F.coalesce("line_items", F.lit(0)).cast("long").alias("line_items")))


def period_distinct_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct resources of each scope in the 30 days up to every day, from stored daily summaries."""
    path = new_path(spark, "daily_resources")
    daily_summaries(line_items(spark, folder)).write.parquet(path)
    return rolling_resources(spark.read.parquet(path))
