"""Time-series reports over daily cost: changes, running totals, averages, anomalies, forecast.

A series is one (scope, currency) of the daily cost computed from line items.
Calendar windows order rows by their day number, so "the previous 28 days"
means calendar days, and days without a row simply contribute nothing. Every
window is partitioned by series: the work splits by scope and currency, and
one series holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import money_sum, week_start
from costlake.reports.common import line_items
from costlake.reports.monthly import daily_cost_of

S = ["_source_scope", "Currency"]


def _day(c: str = "_cost_date"):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost per scope and currency, the input of the time-series reports."""
    return daily_cost_of(line_items(spark, folder)).select(*S, "_cost_date", "PreTaxCost")


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's cost against the previous calendar day of the same scope and currency."""
    d = daily_series(spark, folder).withColumn("_d", _day())
    prev_frame = Window.partitionBy(*S).orderBy("_d").rangeBetween(-1, -1)
    out = d.withColumn("prev_cost", F.max("PreTaxCost").over(prev_frame))
    return out.select(*S, "_cost_date", F.col("PreTaxCost").alias("cost"), "prev_cost",
                      (F.col("PreTaxCost") - F.col("prev_cost")).alias("change"),
                      F.when(F.col("prev_cost") != 0, (F.col("PreTaxCost") - F.col("prev_cost")) / F.col("prev_cost"))
                      .alias("pct"))


def month_to_date_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running month-to-date cost per scope and currency for every day with cost."""
    d = daily_series(spark, folder).withColumn("_m", F.trunc("_cost_date", "month"))
    w = (Window.partitionBy(*S, "_m").orderBy("_cost_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return d.select(*S, "_cost_date", F.col("PreTaxCost").alias("cost"),
                    F.sum("PreTaxCost").over(w).alias("mtd"),
                    F.count(F.lit(1)).over(w).cast("int").alias("days_in_mtd"))


def trailing_7day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-calendar-day trailing average of daily cost, missing days counting as zero."""
    d = daily_series(spark, folder).withColumn("_d", _day())
    w = Window.partitionBy(*S).orderBy("_d").rangeBetween(-6, 0)
    return d.select(*S, "_cost_date", (F.coalesce(F.sum("PreTaxCost").over(w), F.lit(0.0)) / 7).alias("avg_7d"),
                    F.count(F.lit(1)).over(w).cast("int").alias("days_with_cost"))


def weekly_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monday-based weekly cost per scope and currency, against the previous week."""
    weeks = (daily_series(spark, folder).groupBy(*S, week_start("_cost_date").alias("week"))
             .agg(money_sum("PreTaxCost").alias("cost")))
    w = Window.partitionBy(*S).orderBy(_day("week")).rangeBetween(-7, -7)
    out = weeks.withColumn("prev_cost", F.max("cost").over(w))
    return out.withColumn("change", F.col("cost") - F.col("prev_cost"))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average cost per weekday (1 = Monday) over the days with cost, per scope and currency."""
    d = daily_series(spark, folder)
    return (d.groupBy(*S, (F.weekday("_cost_date") + 1).cast("int").alias("weekday"))
            .agg(F.avg("PreTaxCost").alias("avg_cost"), F.count(F.lit(1)).cast("int").alias("days")))


def cost_anomalies(spark: SparkSession, folder: str, window_days: int = 28, min_days: int = 7,
                   threshold: float = 3.0) -> DataFrame:
    """Days whose cost is ``threshold`` or more standard deviations from the prior window."""
    d = daily_series(spark, folder).withColumn("_d", _day())
    w = Window.partitionBy(*S).orderBy("_d").rangeBetween(-window_days, -1)
    out = d.select(*S, "_cost_date", F.col("PreTaxCost").alias("cost"),
                   F.avg("PreTaxCost").over(w).alias("baseline_mean"),
                   F.stddev_samp("PreTaxCost").over(w).alias("baseline_std"),
                   F.count("PreTaxCost").over(w).cast("int").alias("baseline_days"))
    out = out.withColumn("z", F.when((F.col("baseline_days") >= min_days) & (F.col("baseline_std") > 0),
                                     (F.col("cost") - F.col("baseline_mean")) / F.col("baseline_std")))
    return out.where(F.abs("z") >= threshold)


# Origin of the day axis of the trend fit.
FORECAST_ORIGIN = "2025-01-01"


def cost_forecast(spark: SparkSession, folder: str, window: int = 90, horizon: int = 30) -> DataFrame:
    """Straight-line trend over the last ``window`` days; sum of the next ``horizon`` days.

    Days without a row are zeros, so only the sums over present rows vary per
    series; the sums over x are closed forms of the window.
    """
    d = daily_series(spark, folder)
    # The latest cost date over all series: one scalar read on the driver.
    end = d.agg(F.max("_cost_date").alias("e")).first()["e"]
    if end is None:
        return spark.createDataFrame([], "_source_scope string, Currency string, slope double, "
                                         "intercept double, forecast_30d double, rows_in_window int")
    x = F.datediff(F.col("_cost_date"), F.lit(FORECAST_ORIGIN).cast("date")).cast("double")
    in_window = d.withColumn("e", F.lit(end)).where(
        F.col("_cost_date").between(F.date_sub("e", window - 1), F.col("e")))
    sums = in_window.groupBy(*S).agg(
        F.first("e").alias("e"), F.count(F.lit(1)).cast("int").alias("rows_in_window"),
        F.sum(F.coalesce("PreTaxCost", F.lit(0.0))).alias("sy"),
        F.sum(x * F.coalesce("PreTaxCost", F.lit(0.0))).alias("sxy"))
    n = float(window)
    x_end = F.datediff(F.col("e"), F.lit(FORECAST_ORIGIN).cast("date")).cast("double")
    x0 = x_end - (window - 1)
    sx = n * x0 + n * (n - 1) / 2
    sxx = n * x0 * x0 + x0 * n * (n - 1) + (n - 1) * n * (2 * n - 1) / 6
    slope = (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * sx) / n
    forecast = horizon * intercept + slope * (horizon * x_end + horizon * (horizon + 1) / 2)
    return sums.select(*S, slope.alias("slope"), intercept.alias("intercept"), forecast.alias("forecast_30d"),
                       "rows_in_window")
