"""Charging cost back to projects, each charge once however many scopes exported it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import money_sum, month_start
from costlake.functions.tags import tag_value
from costlake.operators.dedup import keep_last
from costlake.operators.hierarchy import ancestors
from costlake.schema import EXPORT_ROW_ORDER
from costlake.sources.tables import read_table

#: A charge whatever the scope it was exported for; NULLs compare equal.
CHARGE_KEY = ["Date", "ResourceId", "MeterId", "SubscriptionId"]
BILL = ["SubscriptionId", "month", "currency"]


def charges_once(usage_lines: DataFrame) -> DataFrame:
    """The latest export row of every charge, across all scopes."""
    return keep_last(usage_lines, CHARGE_KEY, EXPORT_ROW_ORDER)


def project_costs(usage_lines: DataFrame) -> DataFrame:
    """Cost per subscription, month, currency and project tag (NULL without one)."""
    charges = charges_once(usage_lines.select(*CHARGE_KEY, *EXPORT_ROW_ORDER, "BillingCurrencyCode", "Tags", "CostInBillingCurrency"))
    return (charges.groupBy("SubscriptionId", month_start("Date").alias("month"), F.col("BillingCurrencyCode").alias("currency"),
                            tag_value("Tags", "project").alias("project"))
            .agg(money_sum("CostInBillingCurrency").alias("cost")))


def group_project_costs(usage_lines: DataFrame, scopes: DataFrame) -> DataFrame:
    """Monthly cost per management group, currency and project, for every group above a subscription.

    Costs are summed per subscription first, so only these sums are repeated for the groups above. Subscriptions below
    no group go to management_group NULL.
    """
    above = ancestors(scopes).select("scope_id", F.col("ancestor").alias("management_group"))
    costs = project_costs(usage_lines).withColumn("scope_id", F.concat(F.lit("subscriptions/"), "SubscriptionId"))
    return (costs.join(above, "scope_id", "left").groupBy("management_group", "month", "currency", "project")
            .agg(money_sum("cost").alias("cost"), F.count_distinct("SubscriptionId").alias("subscriptions")))


def scope_cost_by_tag_and_group(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost per management group and project tag, each charge once."""
    return group_project_costs(read_table(spark, folder, "usage_lines"), read_table(spark, folder, "billing_scopes"))


def with_shared_costs(costs: DataFrame) -> DataFrame:
    """``project_costs`` with the cost that names no project shared among a bill's projects.

    A bill is a subscription's month in one currency. Projects with a cost above 0 share in proportion to it. A bill
    without such a project keeps its unnamed cost in a row with project NULL.
    """
    bill = Window.partitionBy(*BILL)
    direct, named = F.col("direct_cost"), F.col("project").isNotNull()
    takes = F.when(named & (direct > 0), direct)
    return (costs.withColumn("direct_cost", F.round("cost", 6))
            .withColumn("base", F.sum(takes).over(bill)).withColumn("open", F.sum(F.when(~named, direct)).over(bill))
            .where(named | F.col("base").isNull())
            .withColumn("shared_cost", F.round(F.coalesce(F.col("open") * takes / F.col("base"), F.lit(0.0)), 6))
            .select(*BILL, "project", "direct_cost", "shared_cost", F.round(direct + F.col("shared_cost"), 6).alias("total_cost")))


def shared_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly bill by project: own cost plus a share of the cost that names no project."""
    return with_shared_costs(project_costs(read_table(spark, folder, "usage_lines")))
