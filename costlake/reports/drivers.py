"""What moved a scope's cost from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import money_sum
from costlake.reports.common import line_items

PAIR = ["_source_scope", "currency"]
PARTS = ["previous_cost", "cost", "volume_change", "price_change", "meter_change", "other_change"]


def change_drivers(items: DataFrame) -> DataFrame:
    """Month-over-month change of cost per scope and currency, split by cause.

    For a meter used in both months, the change in quantity at the old unit price is ``volume_change`` and the rest
    ``price_change``. Usage of other meters, which came, went or had no positive quantity, is ``meter_change``; charges
    that aren't usage are ``other_change``. The four add up to cost - previous_cost.

    Every month's sums are set beside those of the month before by moving them on by a month, not by a join. Months
    without line items between a pair's first and last month count as 0.
    """
    usage = F.coalesce(F.col("ChargeType") == "Usage", F.lit(False))
    sums = items.groupBy(*PAIR, "month", usage.alias("usage"), F.when(usage, F.col("MeterId")).alias("meter")).agg(
        F.coalesce(money_sum("Quantity"), F.lit(0.0)).alias("quantity"),
        F.coalesce(money_sum("CostInBillingCurrency"), F.lit(0.0)).alias("cost"))
    as_month = [F.struct(F.add_months("month", k).alias("month"), F.lit(k == 0).alias("own"),
                         *[(F.col(c) if k == j else F.lit(0.0)).alias(f"{c}{1 - j}") for c in ("quantity", "cost") for j in (0, 1)])
                for k in (0, 1)]
    meters = (sums.select(*PAIR, "usage", "meter", F.explode(F.array(*as_month)).alias("m"))
              .groupBy(*PAIR, "m.month", "usage", "meter")
              .agg(F.max("m.own").alias("own"), *[F.sum(f"m.{c}").alias(c) for c in ("quantity0", "quantity1", "cost0", "cost1")]))
    q0, q1, c0, c1 = (F.col(c) for c in ("quantity0", "quantity1", "cost0", "cost1"))
    both = F.col("usage") & (q0 > 0) & (q1 > 0)
    at_old_price = F.when(both, q1 * c0 / q0)
    figures = {"previous_cost": c0, "cost": c1, "volume_change": at_old_price - c0, "price_change": c1 - at_old_price,
               "meter_change": F.when(F.col("usage") & ~both, c1 - c0), "other_change": F.when(~F.col("usage"), c1 - c0)}
    months = meters.groupBy(*PAIR, "month").agg(
        F.max("own").alias("own"), *[F.coalesce(money_sum(figures[p]), F.lit(0.0)).alias(p) for p in PARTS])
    pair = Window.partitionBy(*PAIR)
    own = F.when(F.col("own"), F.col("month"))
    return (months.withColumn("first", F.min(own).over(pair)).withColumn("last", F.max(own).over(pair))
            .withColumn("until", F.coalesce(F.add_months(F.lead("month").over(pair.orderBy("month")), -1), "month"))
            .withColumn("_month", F.explode(F.expr("sequence(month, until, interval 1 month)")))
            .where((F.col("_month") > F.col("first")) & (F.col("_month") <= F.col("last")))
            .select(*PAIR, F.col("_month").alias("month"),
                    *[F.round(F.when(F.col("_month") == F.col("month"), F.col(p)).otherwise(0.0), 6).alias(p) for p in PARTS]))


def cost_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month cost change per scope and currency by volume, price, meters and other charges."""
    return change_drivers(line_items(spark, folder))
