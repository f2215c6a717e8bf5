"""One daily cost table for all subscriptions, from detailed exports and the billing service's daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import money_sum
from costlake.jobs.daily import merge_history_of
from costlake.operators.dedup import keep_last
from costlake.operators.hierarchy import ancestors
from costlake.reports.chargeback import charges_once
from costlake.session import new_path
from costlake.sinks.table import PartitionedTable
from costlake.sources.tables import read_table

DAY = ["SubscriptionId", "cost_date"]
#: Sources of a day's figures, the most trusted first.
SOURCES = ["lines", "service", "partial"]
COLUMNS = [*DAY, "currency", "source", "cost", "charges"]


def fully_exported(usage_lines: DataFrame, scopes: DataFrame) -> DataFrame:
    """Subscriptions and days with an export for the whole subscription or for a scope above it."""
    own = F.concat(F.lit("subscriptions/"), "SubscriptionId")
    exported = usage_lines.select("SubscriptionId", F.col("Date").alias("cost_date"), "source_scope", own.alias("scope_id")).distinct()
    above = ancestors(scopes).select("scope_id", F.col("ancestor").alias("source_scope"))
    return (exported.where("source_scope = scope_id").select(*DAY)
            .union(exported.join(above, ["scope_id", "source_scope"], "left_semi").select(*DAY)).distinct())


def service_figures(daily: DataFrame) -> DataFrame:
    """The service's latest figure per subscription, day and currency; figures of other scopes are left out."""
    own = daily.where(F.col("_source_scope").rlike("^subscriptions/[^/]*$"))
    latest = keep_last(own, ["_source_scope", "_cost_date", "Currency"], ["_ingestion_timestamp", "PreTaxCost"])
    return latest.select(F.substring_index("_source_scope", "/", -1).alias("SubscriptionId"), F.col("_cost_date").alias("cost_date"),
                         F.col("Currency").alias("currency"), F.lit("service").alias("source"),
                         F.round("PreTaxCost", 6).alias("cost"), F.lit(None).cast("long").alias("charges"))


def consolidated(usage_lines: DataFrame, scopes: DataFrame, daily: DataFrame) -> DataFrame:
    """Cost per subscription, day and currency, each charge once however many scopes exported it.

    A subscription's day has one source: its charges where exports cover the whole subscription (``lines``), else the
    figures in ``daily`` (``service``), else the charges that exports of smaller scopes delivered (``partial``).
    """
    charges = charges_once(usage_lines.select("Date", "ResourceId", "MeterId", "SubscriptionId", "exported_at", "export_id", "row_no",
                                              "BillingCurrencyCode", "CostInBillingCurrency"))
    sums = (charges.groupBy("SubscriptionId", F.col("Date").alias("cost_date"), F.col("BillingCurrencyCode").alias("currency"))
            .agg(F.round(money_sum("CostInBillingCurrency"), 6).alias("cost"), F.count("*").alias("charges")))
    whole = fully_exported(usage_lines, scopes).withColumn("whole", F.lit(True))
    exported = sums.join(whole, DAY, "left").withColumn("source", F.when(F.col("whole"), "lines").otherwise("partial"))
    place = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    return (exported.select(*COLUMNS).unionByName(service_figures(daily))
            .withColumn("_place", place).withColumn("_first", F.min("_place").over(Window.partitionBy(*DAY)))
            .where("_place = _first").select(*COLUMNS))


def consolidated_daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The organisation's daily cost table, written by cost date and read back."""
    daily = merge_history_of(read_table(spark, folder, "load_runs"), read_table(spark, folder, "response_pages"))
    table = PartitionedTable(spark, new_path(spark, "consolidated_cost"), partition="cost_date")
    table.create(consolidated(read_table(spark, folder, "usage_lines"), read_table(spark, folder, "billing_scopes"), daily))
    return table.read().select(*COLUMNS)
