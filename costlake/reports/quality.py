"""Data-quality reports: repeated and restated charges, late exports, price checks, tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import money_sum, utc_date
from costlake.functions.tags import tag_map, tag_state
from costlake.functions.text import folded, strip_ws
from costlake.operators.dedup import keep_last
from costlake.reports.common import line_items
from costlake.schema import EXPORT_ROW_KEY, EXPORT_ROW_ORDER, LINE_ITEM_KEY
from costlake.sources.tables import read_table


def unit_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Usage charges whose cost is not quantity times effective price."""
    items = line_items(spark, folder).where(
        (F.col("ChargeType") == "Usage") & F.col("Quantity").isNotNull()
        & F.col("EffectivePrice").isNotNull() & F.col("CostInBillingCurrency").isNotNull())
    expected = F.col("Quantity") * F.col("EffectivePrice")
    out = items.select(*LINE_ITEM_KEY, F.col("CostInBillingCurrency").alias("cost"), expected.alias("expected"))
    out = out.withColumn("diff", F.col("cost") - F.col("expected"))
    return out.where(F.abs("diff") > F.lit(1e-6) + F.lit(1e-6) * F.abs("expected"))


def overlapping_scope_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charges present under two or more scopes."""
    charge = ["_cost_date", "ResourceId", "MeterId", "SubscriptionId"]
    return (line_items(spark, folder).groupBy(*charge)
            .agg(F.count_distinct("_source_scope").alias("_n"),
                 F.sort_array(F.collect_set("_source_scope")).alias("scopes"),
                 F.count(F.lit(1)).alias("copies"),
                 (F.max("CostInBillingCurrency") - F.min("CostInBillingCurrency")).alias("cost_spread"))
            .where("_n >= 2").drop("_n"))


def late_arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per scope and usage day: first and last export, and rows more than two days late."""
    lines = read_table(spark, folder, "usage_lines")
    lag = F.datediff(utc_date("exported_at"), F.col("Date"))
    return (lines.groupBy("source_scope", "Date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("export_id").alias("exports"),
                 F.min("exported_at").alias("first_exported"), F.max("exported_at").alias("last_exported"),
                 F.count_if(lag > 2).alias("late_rows"), F.max(lag).cast("int").alias("max_lag")))


def per_export_rows(lines: DataFrame) -> DataFrame:
    """Within each export, a key's row with the highest row_no."""
    return keep_last(lines, EXPORT_ROW_KEY + ["export_id"], ["row_no"])


def restated_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charges whose cost changed between exports: first and final figures."""
    rows = per_export_rows(read_table(spark, folder, "usage_lines"))
    order = F.struct("exported_at", "export_id")
    out = rows.groupBy(*EXPORT_ROW_KEY).agg(
        F.count_distinct("export_id").alias("exports"),
        F.count_distinct("CostInBillingCurrency").alias("_costs"),
        F.min_by("CostInBillingCurrency", order).alias("first_cost"),
        F.max_by("CostInBillingCurrency", order).alias("final_cost"))
    out = out.where((F.col("exports") >= 2) & (F.col("_costs") >= 2))
    return out.select(*EXPORT_ROW_KEY, "first_cost", "final_cost",
                      (F.col("final_cost") - F.col("first_cost")).alias("delta"), "exports")


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys seen more than once in the exports: copies, restatements and the kept row.

    Rows equal in (export_id, row_no) are whole-row copies, so the rows are
    first collapsed per (key, export_id, row_no) with their copy count, and
    distinct whole rows are then the collapsed rows of a key. The rows move
    once, by key, for both steps.
    """
    return duplicate_lines(read_table(spark, folder, "usage_lines"))


def duplicate_lines(usage_lines: DataFrame) -> DataFrame:
    """duplicate_line_report over the given export rows."""
    lines = usage_lines.select(*EXPORT_ROW_KEY, *EXPORT_ROW_ORDER, "CostInBillingCurrency").repartition(*EXPORT_ROW_KEY)
    per_row = lines.groupBy(*EXPORT_ROW_KEY, "export_id", "row_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first("exported_at").alias("exported_at"),
        F.first("CostInBillingCurrency").alias("cost"))
    kept = F.max(F.struct("exported_at", "export_id", "row_no"))
    out = per_row.groupBy(*EXPORT_ROW_KEY).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.size(F.collect_set("export_id")).cast("bigint").alias("exports"),
        F.size(F.collect_set("cost")).cast("bigint").alias("costs"), kept.alias("_k"))
    return out.where("rows > 1").select(*EXPORT_ROW_KEY, "rows", "distinct_rows", "exports", "costs",
                                        F.col("_k.export_id").alias("kept_export_id"),
                                        F.col("_k.row_no").alias("kept_row_no"))


def missing_cost_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days inside each scope's active span without any line item, with the gap length."""
    present = line_items(spark, folder).select("_source_scope", "_cost_date").distinct()
    spans = present.groupBy("_source_scope").agg(F.min("_cost_date").alias("lo"), F.max("_cost_date").alias("hi"))
    days = spans.select("_source_scope", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    missing = days.join(present.withColumnRenamed("_cost_date", "missing_date"),
                        ["_source_scope", "missing_date"], "left_anti")
    w = Window.partitionBy("_source_scope").orderBy("missing_date")
    run = F.date_sub("missing_date", F.row_number().over(w))
    grouped = missing.withColumn("_run", run)
    return grouped.withColumn(
        "gap_days", F.count(F.lit(1)).over(Window.partitionBy("_source_scope", "_run")).cast("int")
    ).drop("_run")


def malformed_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Line items and cost by the state of their Tags text."""
    return (line_items(spark, folder).groupBy("_source_scope", tag_state("Tags").alias("state"))
            .agg(F.count(F.lit(1)).alias("rows"), money_sum("CostInBillingCurrency").alias("cost")))


def tag_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Tag keys folded by case and padding, with spellings and values seen.

    A line item may spell one key in several ways and counts at the first of them, so items need not be told apart again.
    """
    items = line_items(spark, folder).where(tag_state("Tags").isin("ok", "empty_object")).select(tag_map("Tags").alias("tags"))
    keys = F.transform(F.map_keys("tags"), lambda k: F.lower(strip_ws(k)))
    tags = items.select(keys.alias("keys"), F.posexplode("tags").alias("at", "spelling", "v")).select(
        F.get("keys", "at").alias("tag_key"), "spelling", folded("v").alias("value"),
        (F.array_position("keys", F.get("keys", "at")) == F.col("at") + 1).cast("bigint").alias("first"))
    seen = tags.groupBy("tag_key", "spelling", "value").agg(F.sum("first").alias("rows"))
    return seen.groupBy("tag_key").agg(
        F.sum("rows").alias("rows"), F.sort_array(F.collect_set("spelling")).alias("spellings"),
        F.count_distinct("value").alias("values"), F.min("value").alias("sample_value"))


def retired_scope_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Retired scopes still charged after retirement, and registered scopes never charged."""
    scopes = read_table(spark, folder, "billing_scopes").select(
        "scope_id", utc_date("retired_at").alias("retired_on"))
    per_day = (line_items(spark, folder).groupBy("_source_scope", "_cost_date")
               .agg(F.count(F.lit(1)).alias("n"), money_sum("CostInBillingCurrency").alias("c")))
    joined = scopes.join(per_day, scopes["scope_id"] == per_day["_source_scope"], "left")
    after = F.col("retired_on").isNotNull() & (F.col("_cost_date") > F.col("retired_on"))
    per_scope = joined.groupBy("scope_id").agg(
        F.count("_source_scope").alias("days"),
        F.sum(F.when(after, F.col("n"))).alias("after_rows"),
        money_sum(F.when(after, F.col("c"))).alias("after_cost"),
        F.count_if(after).alias("after_days"))
    retired = per_scope.where("after_days > 0").select(
        "scope_id", F.lit("after_retirement").alias("status"), F.col("after_rows").cast("bigint").alias("rows"),
        F.col("after_cost").alias("cost"))
    silent = per_scope.where("days = 0").select(
        "scope_id", F.lit("silent").alias("status"), F.lit(0).cast("bigint").alias("rows"),
        F.lit(None).cast("double").alias("cost"))
    return retired.unionByName(silent)
