"""Resources grouped by the shape of their daily cost, with k-means.

A resource's shape is its cost split over weekdays (7 shares) and over the
months of the data (one share per month): two resources with the same weekly
rhythm and the same growth fall together whatever their size. Features are
built with aggregations; k-means runs in Spark ML over the resources.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import money_sum
from costlake.reports.common import line_items
from costlake.session import work_dir


def cost_shapes(items: DataFrame) -> DataFrame:
    """(resource, features, cost, active_days) with features as shares of positive cost."""
    rows = (items.where(F.col("ResourceId").isNotNull())
            .select(F.lower("ResourceId").alias("resource"), "_cost_date",
                    F.greatest(F.col("CostInBillingCurrency"), F.lit(0.0)).alias("c")))
    first, last = rows.agg(F.min("_cost_date"), F.max("_cost_date")).first()
    if first is None:
        return rows.sparkSession.createDataFrame([], "resource string, features array<double>, cost double, "
                                                     "active_days int")
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    month_ix = (F.year("_cost_date") - first.year) * 12 + F.month("_cost_date") - first.month
    slots = rows.select("resource", "_cost_date", "c",
                        F.weekday("_cost_date").alias("wd"), month_ix.alias("mi"))
    totals = slots.groupBy("resource").agg(
        money_sum("c").alias("cost"), F.count_distinct("_cost_date").cast("int").alias("active_days"),
        *[money_sum(F.when(F.col("wd") == d, F.col("c"))).alias(f"w{d}") for d in range(7)],
        *[money_sum(F.when(F.col("mi") == m, F.col("c"))).alias(f"m{m}") for m in range(months)])
    share = [F.coalesce(F.col(n) / F.col("cost"), F.lit(0.0))
             for n in [f"w{d}" for d in range(7)] + [f"m{m}" for m in range(months)]]
    return totals.where(F.col("cost") > 0).select("resource", F.array(*share).alias("features"), "cost",
                                                  "active_days")


def resource_usage_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Each resource's cluster by daily cost shape, with its cost and active days."""
    shapes = cost_shapes(line_items(spark, folder)).withColumn("v", array_to_vector("features"))
    # K-means reads the shapes many times, so they are stored, one row per resource, rather than found again from the exports.
    work_dir(spark)
    vectors = shapes.select("v").checkpoint()
    n = vectors.count()
    if n == 0:
        return shapes.select("resource", F.lit(0).alias("cluster"), "cost", "active_days")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="v", predictionCol="cluster").fit(vectors)
    return model.transform(shapes).select("resource", F.col("cluster").cast("int").alias("cluster"), "cost",
                                          "active_days")
