"""Reports on the billing API's daily figures: how they move and how they reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import money_sum, month_start, usage_date_to_date, utc_date
from costlake.jobs.daily import merge_history_of
from costlake.operators.dedup import null_safe_on
from costlake.reports.monthly import daily_cost_of
from costlake.reports.common import line_items
from costlake.schema import DAILY_KEY
from costlake.sources.pages import ok_rows
from costlake.sources.tables import read_table


def _dated_api_rows(pages: DataFrame) -> DataFrame:
    rows = ok_rows(pages).withColumn("cost_date", usage_date_to_date("UsageDate"))
    return rows.where(F.col("cost_date").isNotNull())


def first_and_last_figures(pages: DataFrame) -> DataFrame:
    """preliminary_vs_final: first and last reported figure per scope, day and currency."""
    rows = _dated_api_rows(pages)
    order = F.struct("fetched_at", "page_id", "row_pos")
    out = rows.groupBy("scope", "cost_date", "Currency").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by("PreTaxCost", order).alias("first_cost"),
        F.max_by("PreTaxCost", order).alias("last_cost"),
        F.min("fetched_at").alias("_first_fetch"))
    return out.select("scope", "cost_date", "Currency", "fetches", "first_cost", "last_cost",
                      (F.col("last_cost") - F.col("first_cost")).alias("change"),
                      F.datediff(utc_date("_first_fetch"), F.col("cost_date")).cast("int").alias("first_lag_days"))


def preliminary_vs_final(spark: SparkSession, folder: str) -> DataFrame:
    """First and last figure the API gave per scope, day and currency, and how far the first came after the day."""
    return first_and_last_figures(read_table(spark, folder, "response_pages"))


def ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many (scope, day) pairs arrive after each lag, per month, from the API and exports."""
    api_rows = _dated_api_rows(read_table(spark, folder, "response_pages"))
    api = (api_rows.groupBy("scope", "cost_date").agg(F.min("fetched_at").alias("t"))
           .select(F.lit("api").alias("source"), month_start("cost_date").alias("month"),
                   F.datediff(utc_date("t"), F.col("cost_date")).cast("int").alias("lag_days")))
    lines = read_table(spark, folder, "usage_lines")
    exp = (lines.groupBy("source_scope", "Date").agg(F.min("exported_at").alias("t"))
           .select(F.lit("export").alias("source"), month_start("Date").alias("month"),
                   F.datediff(utc_date("t"), F.col("Date")).cast("int").alias("lag_days")))
    return (api.unionByName(exp).groupBy("source", "month", "lag_days")
            .agg(F.count(F.lit(1)).alias("keys")))


def pages_vs_lines_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """API daily table (after every finished table-sink run) against line-item totals."""
    api = (merge_history_of(read_table(spark, folder, "load_runs"), read_table(spark, folder, "response_pages"))
           .groupBy(*DAILY_KEY).agg(money_sum("PreTaxCost").alias("api_cost"))).alias("a")
    lines = daily_cost_of(line_items(spark, folder)).select(
        *DAILY_KEY, F.col("PreTaxCost").alias("lines_cost")).alias("l")
    joined = api.join(lines, null_safe_on(api, lines, DAILY_KEY), "full")
    key = [F.coalesce(F.col(f"a.{k}"), F.col(f"l.{k}")).alias(k) for k in DAILY_KEY]
    diff = F.col("api_cost") - F.col("lines_cost")
    in_api = F.col("a._source_scope").isNotNull()
    in_lines = F.col("l._source_scope").isNotNull()
    status = (F.when(~in_lines, "api_only").when(~in_api, "lines_only")
              .when(F.abs(diff) <= F.lit(0.01) + F.lit(0.001) * F.abs(F.col("lines_cost")), "match")
              .otherwise("mismatch"))
    return joined.select(*key, "api_cost", "lines_cost", diff.alias("diff"), status.alias("status"))
