"""What the tokens of one hosted model would cost with another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import money_sum
from costlake.operators.dedup import null_safe_on
from costlake.reports.common import line_items
from costlake.sources.tables import read_table

#: What a meter of another model must have in common to take over from a meter.
SAME_USE = ["category", "MeterName", "MeterRegion", "price_currency"]
USE = ["_source_scope", "month", "category", "model", "price_currency"]


def repriced_models(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each scope's monthly tokens of a model at the list prices of the category's other models.

    ``items`` are line items with their month, ``catalog`` has one row per meter. Tokens can move to a model that has a meter
    of the same name, region and currency, the cheapest if there are several. ``other_tokens`` are those of the same
    model that could not. Usage is summed per meter first, so prices meet a few rows per scope and month only.
    """
    meters = catalog.where("UnitOfMeasure = '1K Tokens'").select(
        "MeterId", F.col("MeterCategory").alias("category"), F.col("MeterSubCategory").alias("model"), "MeterName", "MeterRegion",
        "price_currency", "unit_price")
    used = (items.where("ChargeType = 'Usage' AND Quantity IS NOT NULL").groupBy("_source_scope", "month", "MeterId")
            .agg(money_sum("Quantity").alias("quantity")).join(meters, "MeterId"))
    offers = meters.groupBy(*SAME_USE, F.col("model").alias("alternative")).agg(F.min("unit_price").alias("offer"))
    moved = (used.join(offers, null_safe_on(used, offers, SAME_USE) & (used["model"] != offers["alternative"]))
             .select(*[used[c] for c in USE], "alternative", "quantity", "unit_price", "offer")
             .groupBy(*USE, "alternative")
             .agg(money_sum("quantity").alias("moved"), money_sum(F.col("quantity") * F.col("unit_price")).alias("list"),
                  money_sum(F.col("quantity") * F.col("offer")).alias("other")))
    totals = used.groupBy(*USE).agg(money_sum("quantity").alias("total"))
    figures = {"tokens": 1000 * F.col("moved"), "list_cost": F.col("list"), "alternative_cost": F.col("other"),
               "saving": F.col("list") - F.col("other"), "other_tokens": 1000 * (F.col("total") - F.col("moved"))}
    return (moved.join(totals, null_safe_on(moved, totals, USE))
            .select(*[moved[c] for c in USE[:-1]], "alternative", moved["price_currency"],
                    *[(F.round(value, 6) + 0.0).alias(name) for name, value in figures.items()]))


def model_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly token use of every hosted model at the other models' list prices, and what switching would save."""
    return repriced_models(line_items(spark, folder), read_table(spark, folder, "meter_catalog"))
