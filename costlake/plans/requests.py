"""Turn loader runs into API requests.

A run names a mode and a comma-separated scope list. Modes: ``yesterday``
(the day before as_of), ``date`` (target_date), ``days`` (the N days before
as_of), ``range`` (start_date..end_date as one request per scope) and
``lifetime`` (13 calendar months before as_of through as_of, one request per
scope). Invalid settings give one row with ``valid`` false and no request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import safe_file_name, scope_list, scope_name
from costlake.sources.tables import read_table

# Months a lifetime run reaches back.
LIFETIME_MONTHS = 13


def run_validity(runs: DataFrame) -> Column:
    """TRUE when the run's settings can be planned."""
    mode = F.col("mode")
    scopes_ok = F.size(scope_list("scopes")) > 0
    mode_ok = (
        F.when(mode == "yesterday", F.col("as_of").isNotNull())
        .when(mode == "date", F.col("target_date").isNotNull())
        .when(mode == "days", F.col("as_of").isNotNull() & F.coalesce(F.col("days") >= 1, F.lit(False)))
        .when(mode == "range", F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
              & (F.col("start_date") <= F.col("end_date")))
        .when(mode == "lifetime", F.col("as_of").isNotNull())
        .otherwise(F.lit(False))
    )
    return F.coalesce(mode_ok & scopes_ok, F.lit(False))


def run_periods(runs: DataFrame) -> DataFrame:
    """(run_id, start_date, end_date) for every period of every valid run."""
    mode = F.col("mode")
    a = F.col("as_of")
    day_list = (
        F.when(mode == "yesterday", F.array(F.date_sub(a, 1)))
        .when(mode == "date", F.array(F.col("target_date")))
        .when(mode == "days", F.sequence(F.date_sub(a, F.col("days")), F.date_sub(a, 1)))
    )
    single = (runs.where(mode.isin("yesterday", "date", "days"))
              .select("run_id", F.explode(day_list).alias("start_date"))
              .withColumn("end_date", F.col("start_date")))
    spans = runs.where(mode.isin("range", "lifetime")).select(
        "run_id",
        F.when(mode == "range", F.col("start_date"))
        .otherwise(F.add_months(a, -LIFETIME_MONTHS)).alias("start_date"),
        F.when(mode == "range", F.col("end_date")).otherwise(a).alias("end_date"))
    return single.unionByName(spans)


def plan_requests(runs: DataFrame) -> DataFrame:
    """One row per run and planned request: run_id, scope, start_date, end_date, valid."""
    flagged = runs.withColumn("valid", run_validity(runs))
    valid = flagged.where("valid")
    periods = run_periods(valid)
    scopes = valid.select("run_id", F.explode(scope_list("scopes")).alias("scope"))
    # Both sides are keyed by run_id: the join stays within each run's
    # handful of scopes and days, never a cross product of runs.
    planned = (scopes.join(periods, "run_id")
               .select("run_id", "scope", "start_date", "end_date", F.lit(True).alias("valid")))
    invalid = flagged.where(~F.col("valid")).select(
        "run_id", F.lit(None).cast("string").alias("scope"), F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"), F.lit(False).alias("valid"))
    return planned.unionByName(invalid)


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded run expanded into its API requests; invalid settings give one row with valid false."""
    return plan_requests(read_table(spark, folder, "load_runs"))


def backfill_days(runs: DataFrame) -> DataFrame:
    """(run_id, ordinal, target_date): target days of yesterday and days runs, ascending."""
    n = F.when(F.col("mode") == "yesterday", F.lit(1)).otherwise(F.col("days"))
    eligible = runs.where((F.col("mode") == "yesterday")
                          | ((F.col("mode") == "days") & (F.col("days") >= 1)))
    eligible = eligible.where(F.col("as_of").isNotNull())
    days = F.sequence(F.date_sub("as_of", n), F.date_sub("as_of", 1))
    return eligible.select("run_id", F.posexplode(days).alias("pos", "target_date")).select(
        "run_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "target_date")


def backfill_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Target days, ascending, of every yesterday and days run."""
    return backfill_days(read_table(spark, folder, "load_runs"))


def lifetime_windows(runs: DataFrame) -> DataFrame:
    """(run_id, start_date, end_date, days) of every lifetime run."""
    start = F.add_months("as_of", -LIFETIME_MONTHS)
    return runs.where(F.col("mode") == "lifetime").select(
        "run_id", start.alias("start_date"), F.col("as_of").alias("end_date"),
        (F.datediff("as_of", start) + 1).cast("int").alias("days"))


def lookback_window(spark: SparkSession, folder: str) -> DataFrame:
    """Start, end and length of the 13-month window of every lifetime run."""
    return lifetime_windows(read_table(spark, folder, "load_runs"))


def period_label(start: Column, end: Column) -> Column:
    """'yyyy-MM-dd' for one day, else 'start_to_end'."""
    s, e = F.date_format(start, "yyyy-MM-dd"), F.date_format(end, "yyyy-MM-dd")
    return F.when(start == end, s).otherwise(F.concat(s, F.lit("_to_"), e))


def csv_file_name(label: Column, name: Column) -> Column:
    """cost_data_<label>_<file-safe name>.csv"""
    return F.concat(F.lit("cost_data_"), label, F.lit("_"), safe_file_name(name), F.lit(".csv"))


def export_keys(runs: DataFrame) -> DataFrame:
    """File each planned request of a CSV-sink run writes."""
    csv_runs = runs.where(F.col("sink") == "csv")
    plan = plan_requests(csv_runs).where("valid")
    label = period_label(F.col("start_date"), F.col("end_date"))
    return plan.select(
        "run_id", "scope", "start_date", "end_date", label.alias("period_label"),
        safe_file_name(scope_name("scope")).alias("safe_name"),
        csv_file_name(label, scope_name("scope")).alias("file_name"))


def export_file_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Period label, file-safe scope name and file name of every request of a CSV-sink run."""
    return export_keys(read_table(spark, folder, "load_runs"))


def latest_range_request(runs: DataFrame) -> tuple[list[str], object, object]:
    """Scopes and period of the most recently started valid range run (a small driver read)."""
    plan = plan_requests(runs.where(F.col("mode") == "range")).where("valid")
    latest = (runs.where(F.col("mode") == "range").join(plan.select("run_id").distinct(), "run_id")
              .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("run_id").first())
    if latest is None:
        return [], None, None
    rows = plan.where(F.col("run_id") == latest["run_id"]).collect()
    return [r["scope"] for r in rows], rows[0]["start_date"], rows[0]["end_date"]
