"""Scope names and the management group tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import money_sum, scope_list, scope_name
from costlake.operators.hierarchy import ancestors
from costlake.reports.common import line_items
from costlake.sources.tables import read_table


def all_scope_strings(scopes: DataFrame, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Every distinct scope string: registered, typed into runs, or requested."""
    registered = scopes.select(F.col("scope_id").alias("scope"))
    typed = runs.select(F.explode(scope_list("scopes")).alias("scope"))
    requested = pages.select("scope")
    return registered.unionByName(typed).unionByName(requested).distinct()


def scope_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display name of every scope string that is registered, typed into a run, or requested."""
    strings = all_scope_strings(read_table(spark, folder, "billing_scopes"),
                                read_table(spark, folder, "load_runs"),
                                read_table(spark, folder, "response_pages"))
    return strings.select("scope", scope_name("scope").alias("scope_name"))


def scope_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Display names shared by several registered scopes, with those scopes and their kinds."""
    scopes = read_table(spark, folder, "billing_scopes")
    return (scopes.groupBy(scope_name("scope_id").alias("scope_name"))
            .agg(F.sort_array(F.collect_set("scope_id")).alias("scopes"),
                 F.sort_array(F.collect_set("scope_kind")).alias("kinds"))
            .where(F.size("scopes") >= 2))


def scope_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered scope with each enclosing scope above it and its depth."""
    return ancestors(read_table(spark, folder, "billing_scopes"))


def _subscription_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line items loaded through a subscription's own scope, so each charge counts once."""
    items = line_items(spark, folder)
    return items.where(F.col("_source_scope") == F.concat(F.lit("subscriptions/"), F.col("SubscriptionId")))


def management_group_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription cost rolled up to every enclosing management group."""
    per_sub = (_subscription_lines(spark, folder)
               .groupBy("_source_scope", "SubscriptionId", "month", "currency")
               .agg(money_sum("CostInBillingCurrency").alias("cost")))
    tree = ancestors(read_table(spark, folder, "billing_scopes")).where(
        F.col("ancestor").rlike("(^|/)managementGroups/"))
    tree = (tree.select(F.col("scope_id").alias("_source_scope"),
                             F.col("ancestor").alias("management_group")))
    rolled = per_sub.join(tree, "_source_scope")
    return (rolled.groupBy("management_group", "month", "currency")
            .agg(money_sum("cost").alias("cost"), F.count_distinct("SubscriptionId").alias("subscriptions")))


def subscription_share_in_group(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscription's share of its direct management group's monthly cost."""
    per_sub = (_subscription_lines(spark, folder)
               .groupBy("_source_scope", "SubscriptionId", "month", "currency")
               .agg(money_sum("CostInBillingCurrency").alias("cost")))
    parents = (read_table(spark, folder, "billing_scopes").select(
        F.col("scope_id").alias("_source_scope"), F.col("parent_scope").alias("group_scope")))
    with_group = per_sub.join(parents, "_source_scope", "left")
    by_group = (with_group.groupBy("group_scope", "SubscriptionId", "month", "currency")
                .agg(money_sum("cost").alias("cost")))
    group_cost = F.sum("cost").over(Window.partitionBy("group_scope", "month", "currency"))
    out = by_group.withColumn("group_cost", group_cost)
    return out.withColumn("share", F.when(F.col("group_cost") != 0, F.col("cost") / F.col("group_cost")))
