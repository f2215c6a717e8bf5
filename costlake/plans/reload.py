"""Which days of the daily cost table still need loading.

The billing service reports preliminary figures for a day at first. A day counts as final once a run that started two or
more days after it has loaded it. Periods can be long and overlap, so they are never expanded into days: each period
adds one at its first day and takes one away after its last, and running sums over these few dates give the state of
every stretch between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import utc_date
from costlake.plans.requests import plan_requests
from costlake.sources.pages import REQUEST_KEY, request_outcomes
from costlake.sources.tables import read_table

#: Days after which the figures of a day no longer change.
SETTLING_DAYS = 2


def table_requests(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Planned requests of runs that load the table: the request, started_at and whether it was loaded.

    Loaded means that the run finished and the request's pages are complete, with or without rows.
    """
    loads = runs.where(F.col("sink") == "table")
    outcomes = request_outcomes(pages).select(*REQUEST_KEY, F.col("status").isin("ok", "empty").alias("_landed"))
    return (plan_requests(loads).where("valid").join(loads.select("run_id", "started_at", "finished_at"), "run_id")
            .join(outcomes, REQUEST_KEY, "left")
            .select("scope", "start_date", "end_date", "started_at",
                    (F.col("finished_at").isNotNull() & F.coalesce("_landed", F.lit(False))).alias("loaded")))


def _period(start: Column, end: Column, loaded: int, final: int) -> list[Column]:
    """What a period changes at its first day and at the day after its last."""
    return [F.struct(day.alias("day"), F.lit(sign * loaded).alias("loaded"), F.lit(sign * final).alias("final"))
            for day, sign in ((start, 1), (F.date_add(end, 1), -1))]


def days_to_reload(requests: DataFrame) -> DataFrame:
    """Per scope, the longest stretches of days without final figures, from ``table_requests``.

    Every scope is looked at from the first to the last day that any of its requests names. Returns scope, start_date,
    end_date (both included), missing_days (never loaded) and preliminary_days (loaded too early only).
    """
    settled = F.least("end_date", F.date_sub(utc_date("started_at"), SETTLING_DAYS))
    start, end = F.col("start_date"), F.col("end_date")
    changes = F.concat(
        F.array(*_period(start, end, 0, 0)),
        F.when(F.col("loaded"), F.array(*_period(start, end, 1, 0))).otherwise(F.array()),
        F.when(F.col("loaded") & (settled >= start), F.array(*_period(start, settled, 0, 1))).otherwise(F.array()))
    in_order = Window.partitionBy("scope").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    stretches = (requests.select("scope", F.explode(changes).alias("c")).groupBy("scope", "c.day")
                 .agg(F.sum("c.loaded").alias("loaded"), F.sum("c.final").alias("final"))
                 .select("scope", "day", F.lead("day").over(in_order).alias("next"),
                         (F.sum("loaded").over(so_far) > 0).alias("loaded"), (F.sum("final").over(so_far) > 0).alias("final"))
                 .where(F.col("next").isNotNull())
                 # Stretches between the same two final ones belong together.
                 .withColumn("after", F.count_if("final").over(so_far)).where(~F.col("final")))
    days = F.datediff("next", "day")
    return (stretches.groupBy("scope", "after")
            .agg(F.min("day").alias("start_date"), F.date_sub(F.max("next"), 1).alias("end_date"),
                 F.sum(F.when(F.col("loaded"), 0).otherwise(days)).alias("missing_days"),
                 F.sum(F.when(F.col("loaded"), days).otherwise(0)).alias("preliminary_days"))
            .drop("after"))


def reload_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Date ranges per scope that a backfill must load again, with their missing and preliminary days."""
    return days_to_reload(table_requests(read_table(spark, folder, "load_runs"), read_table(spark, folder, "response_pages")))
