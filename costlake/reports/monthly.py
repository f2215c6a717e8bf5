"""Monthly cost reports over the current line items.

Groups always keep the source scope and the billing currency, so nothing is
totalled across scopes (a charge seen through two scopes counts in each) or
across currencies. Sums ignore NULL costs and keep refunds negative. All of
these are hash aggregations with map-side partial aggregation, so a hot
meter or subscription is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import money_sum, scope_name
from costlake.functions.tags import has_usable_tag, tag_value
from costlake.functions.text import folded, trimmed_or_null
from costlake.reports.common import line_items
from costlake.sources.tables import read_table

G = ["_source_scope", "month", "currency"]

# Tag keys that cost is allocated to.
ALLOCATION_TAGS = ["project", "environment", "team"]


def daily_cost_of(items: DataFrame) -> DataFrame:
    """Pre-tax cost and line count per scope, cost date and currency."""
    return (items.groupBy("_source_scope", "_cost_date", F.col("BillingCurrencyCode").alias("Currency"))
            .agg(money_sum("CostInBillingCurrency").alias("PreTaxCost"),
                 F.count(F.lit(1)).alias("line_items"))
            .select("_source_scope", scope_name("_source_scope").alias("_source_scope_name"),
                    "_cost_date", "Currency", "PreTaxCost", "line_items"))


def daily_cost_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-tax cost and line count per scope, cost date and currency, the daily grain the API reports."""
    return daily_cost_of(line_items(spark, folder))


def monthly_cost_by_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost and line count per subscription within each scope and currency."""
    return (line_items(spark, folder).groupBy("_source_scope", "SubscriptionId", "month", "currency")
            .agg(money_sum("CostInBillingCurrency").alias("cost"), F.count(F.lit(1)).alias("line_items")))


def cost_by_meter(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost and quantity per meter category, subcategory and name, with the unit when it is unique."""
    units = F.count_distinct("UnitOfMeasure")
    return (line_items(spark, folder)
            .groupBy(*G, "MeterCategory", "MeterSubCategory", "MeterName")
            .agg(money_sum("CostInBillingCurrency").alias("cost"), money_sum("Quantity").alias("quantity"),
                 F.when(units == 1, F.max("UnitOfMeasure")).alias("unit")))


def cost_by_resource_group(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost and resource count per resource group, group names compared without case or padding."""
    items = line_items(spark, folder).withColumn("resource_group", folded("ResourceGroup"))
    return (items.groupBy("_source_scope", "SubscriptionId", "resource_group", "month", "currency")
            .agg(money_sum("CostInBillingCurrency").alias("cost"),
                 F.count_distinct(F.lower("ResourceId")).alias("resources")))


def resource_costs(items: DataFrame) -> DataFrame:
    """Cost per scope, month, currency and resource (ResourceId lower-cased, NULL left out)."""
    return (items.where(F.col("ResourceId").isNotNull())
            .groupBy(*G, F.lower("ResourceId").alias("resource"))
            .agg(money_sum("CostInBillingCurrency").alias("cost")))


def top_resources_of(items: DataFrame, k: int = 10) -> DataFrame:
    """The k costliest resources per scope, month and currency; ties by resource."""
    w = Window.partitionBy(*G).orderBy(F.col("cost").desc_nulls_last(), F.col("resource").asc())
    return (resource_costs(items).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select(*G, F.col("rank").cast("int").alias("rank"), "resource", "cost"))


def top_resources_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The ten costliest resources per scope, month and currency, ranked."""
    return top_resources_of(line_items(spark, folder))


def cost_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each scope's monthly cost taken by its ten costliest resources."""
    items = line_items(spark, folder)
    totals = items.groupBy(*G).agg(money_sum("CostInBillingCurrency").alias("cost"),
                                   F.count_distinct(F.lower("ResourceId")).alias("resources"))
    top = top_resources_of(items).groupBy(*G).agg(money_sum("cost").alias("top10_cost"))
    out = totals.join(top, G, "left")
    return out.select(*G, "cost", "resources",
                      F.coalesce("top10_cost", F.lit(0.0)).alias("top10_cost"),
                      F.when(F.col("cost") != 0, F.coalesce("top10_cost", F.lit(0.0)) / F.col("cost"))
                      .alias("top10_share"))


def tag_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost per project, environment and team tag value; untagged cost goes to a NULL value."""
    items = line_items(spark, folder)
    tagged = items.select(*G, "CostInBillingCurrency", F.explode(F.array(*[
        F.struct(F.lit(k).alias("tag_key"), tag_value("Tags", k).alias("tag_value"))
        for k in ALLOCATION_TAGS])).alias("t"))
    return (tagged.groupBy(*G, "t.tag_key", "t.tag_value")
            .agg(money_sum("CostInBillingCurrency").alias("cost")))


def untagged_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost, cost without usable tags, and its share."""
    items = line_items(spark, folder)
    untagged = ~has_usable_tag("Tags")
    out = items.groupBy(*G).agg(
        money_sum("CostInBillingCurrency").alias("cost"),
        F.coalesce(money_sum(F.when(untagged, F.col("CostInBillingCurrency"))), F.lit(0.0))
        .alias("untagged_cost"))
    return out.withColumn("share", F.when(F.col("cost") != 0, F.col("untagged_cost") / F.col("cost")))


def cost_center_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost and subscription count per trimmed cost centre."""
    items = line_items(spark, folder).withColumn("cost_center", trimmed_or_null("CostCenter"))
    return (items.groupBy(*G, "cost_center")
            .agg(money_sum("CostInBillingCurrency").alias("cost"),
                 F.count_distinct("SubscriptionId").alias("subscriptions")))


def invoice_section_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and charge count per billing account, profile, invoice section and billing period."""
    items = line_items(spark, folder)
    # Latest cost date first, then the smallest non-NULL name.
    pick = F.struct(F.datediff(F.lit("9999-12-31").cast("date"), F.col("_cost_date")).alias("age"),
                    F.col("InvoiceSectionName").isNull().alias("no_name"),
                    F.col("InvoiceSectionName").alias("name"))
    return (items.groupBy("_source_scope", "BillingAccountId", "BillingProfileId", "InvoiceSectionId",
                          "BillingPeriodStartDate", "currency")
            .agg(F.min(pick)["name"].alias("InvoiceSectionName"),
                 money_sum("CostInBillingCurrency").alias("cost"),
                 F.count(F.lit(1)).alias("charges")))


def token_usage_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly tokens, cost and cost per thousand tokens of each hosted model and token kind."""
    items = line_items(spark, folder).where(F.col("UnitOfMeasure") == "1K Tokens")
    out = items.groupBy(*G, "MeterSubCategory", "MeterName").agg(
        money_sum("Quantity").alias("_qty"), money_sum("CostInBillingCurrency").alias("cost"))
    return out.select(*G, "MeterSubCategory", "MeterName", (F.col("_qty") * 1000).alias("tokens"), "cost",
                      F.when(F.col("_qty") != 0, F.col("cost") / F.col("_qty")).alias("cost_per_1k"))


def region_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost and line count per resource location, compared without case or padding."""
    items = line_items(spark, folder).withColumn("location", folded("ResourceLocation"))
    return (items.groupBy(*G, "location")
            .agg(money_sum("CostInBillingCurrency").alias("cost"), F.count(F.lit(1)).alias("line_items")))


def pricing_model_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost per pricing model and its share of the scope's cost in that currency."""
    out = (line_items(spark, folder).groupBy(*G, "PricingModel")
           .agg(money_sum("CostInBillingCurrency").alias("cost")))
    total = F.sum("cost").over(Window.partitionBy(*G))
    return out.withColumn("share", F.when(total != 0, F.col("cost") / total))


def refunds_and_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly usage, purchase, refund and other cost, and the net."""
    ct = F.col("ChargeType")
    cost = F.col("CostInBillingCurrency")

    def part(cond):
        return F.coalesce(money_sum(F.when(cond, cost)), F.lit(0.0))

    out = line_items(spark, folder).groupBy(*G).agg(
        part(ct == "Usage").alias("usage_cost"), part(ct == "Purchase").alias("purchase_cost"),
        part(ct == "Refund").alias("refund_cost"),
        part(ct.isNull() | ~ct.isin("Usage", "Purchase", "Refund")).alias("other_cost"))
    return out.withColumn("net", F.col("usage_cost") + F.col("purchase_cost") + F.col("refund_cost")
                          + F.col("other_cost"))


def reservation_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity, cost, resources and subscriptions drawing on each reservation."""
    items = line_items(spark, folder).where((F.col("PricingModel") == "Reservation")
                                            & F.col("ReservationId").isNotNull())
    return (items.groupBy("ReservationId", "month", "currency")
            .agg(F.min("ReservationName").alias("ReservationName"), money_sum("Quantity").alias("quantity"),
                 money_sum("CostInBillingCurrency").alias("cost"),
                 F.count_distinct(F.lower("ResourceId")).alias("resources"),
                 F.count_distinct("SubscriptionId").alias("subscriptions")))


def marketplace_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost and line count per marketplace publisher."""
    items = line_items(spark, folder).where(F.col("PublisherType") == "Marketplace")
    return (items.groupBy(*G, "PublisherName")
            .agg(money_sum("CostInBillingCurrency").alias("cost"), F.count(F.lit(1)).alias("line_items")))


def resource_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last charged day, active days, cost and scopes of each resource per currency."""
    items = line_items(spark, folder).where(F.col("ResourceId").isNotNull())
    return (items.groupBy(F.lower("ResourceId").alias("resource"), "currency")
            .agg(F.min("_cost_date").alias("first_date"), F.max("_cost_date").alias("last_date"),
                 F.count_distinct("_cost_date").cast("int").alias("active_days"),
                 money_sum("CostInBillingCurrency").alias("cost"),
                 F.count_distinct("_source_scope").cast("int").alias("scopes")))


def new_resources_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Resources charged for the first time, per subscription and month, with their first month's cost."""
    items = line_items(spark, folder).where(F.col("ResourceId").isNotNull()) \
        .withColumn("resource", F.lower("ResourceId"))
    first = (items.groupBy("resource")
             .agg(F.min(F.struct("_cost_date", "SubscriptionId")).alias("f"))
             .select("resource", F.col("f.SubscriptionId").alias("SubscriptionId"),
                     F.trunc(F.col("f._cost_date"), "month").alias("month")))
    first_cost = (items.groupBy("resource", "month")
                  .agg(money_sum("CostInBillingCurrency").alias("cost")))
    joined = first.join(first_cost, ["resource", "month"], "left")
    return (joined.groupBy("SubscriptionId", "month")
            .agg(F.count(F.lit(1)).alias("new_resources"), money_sum("cost").alias("first_month_cost")))


def catalog_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Charged unit prices per meter and month against the catalog list price."""
    catalog = read_table(spark, folder, "meter_catalog").select("MeterId", F.col("unit_price").alias("list_price"))
    items = line_items(spark, folder).where((F.col("ChargeType") == "Usage")
                                            & F.col("EffectivePrice").isNotNull())
    priced = items.join(catalog, "MeterId")
    out = priced.groupBy("MeterId", "month").agg(
        F.first("list_price").alias("list_price"), F.count(F.lit(1)).alias("lines"),
        F.min("EffectivePrice").alias("min_price"), F.max("EffectivePrice").alias("max_price"),
        F.avg("EffectivePrice").alias("avg_price"),
        F.count_if(F.col("EffectivePrice") > F.col("list_price")).alias("above_list"))
    return out.select("MeterId", "month", "list_price", "lines", "min_price", "max_price", "avg_price",
                      F.when(F.col("list_price") != 0, 1 - F.col("avg_price") / F.col("list_price"))
                      .alias("discount"), "above_list")
