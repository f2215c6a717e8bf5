"""One load from start to end: plan its requests, fetch and land their pages, load them, and report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.jobs.daily import RunLoad, load_run
from costlake.plans.requests import plan_requests
from costlake.sinks.fs import has_entries
from costlake.sinks.table import PartitionedTable
from costlake.sources.fetch import PAGE_SCHEMA, Fetch, fetch_pages
from costlake.sources.pages import REQUEST_KEY, request_outcomes


@dataclass
class FetchedLoad:
    """Outcome of a load that fetched its own pages: how many requests it planned and had to fetch, and the load."""
    planned: int
    fetched: int
    load: RunLoad


def landed_pages(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """The pages landed for a run. Where a request was fetched again, only its last fetch counts."""
    if not has_entries(spark, path):
        return spark.createDataFrame([], PAGE_SCHEMA)
    pages = spark.read.schema(f"{PAGE_SCHEMA}, landing int").parquet(path).where(F.col("run_id") == run_id)
    last = F.max("landing").over(Window.partitionBy(*REQUEST_KEY))
    return pages.withColumn("_last", last).where(F.col("landing") == F.col("_last")).drop("_last", "landing")


def fetch_and_load_run(spark: SparkSession, runs: DataFrame, run_id: int, fetch: Fetch, pages_path: str,
                       table: PartitionedTable, parallelism: int = 8, max_attempts: int = 5,
                       backoff_s: float = 2.0) -> FetchedLoad:
    """Load run ``run_id`` of ``runs`` into ``table`` with pages that ``fetch`` gets from the service.

    Pages are written to ``pages_path`` before anything reads them, so the service is called once for each page however
    often the load looks at them. Started again, a load fetches only the requests that have not landed in full. Invalid
    settings fetch nothing. Failed requests write nothing and are named in ``load.failed_requests``.
    """
    plan = plan_requests(runs.where(F.col("run_id") == run_id)).where("valid").select(*REQUEST_KEY)
    before = landed_pages(spark, pages_path, run_id)
    complete = request_outcomes(before).where(F.col("status") != "failed").select(*REQUEST_KEY)
    # A run's plan is its scopes times its days, which an operator typed.
    missing = plan.join(complete, REQUEST_KEY, "left_anti").collect()
    if missing:
        landing = _landings(spark, pages_path, run_id) + 1
        requests = spark.createDataFrame(missing, plan.schema)
        pages = fetch_pages(requests, fetch, parallelism, max_attempts, backoff_s)
        pages.withColumn("landing", F.lit(landing)).write.mode("append").partitionBy("run_id").parquet(pages_path)
    load = load_run(spark, runs, landed_pages(spark, pages_path, run_id), run_id, table)
    return FetchedLoad(plan.count(), len(missing), load)


def _landings(spark: SparkSession, path: str, run_id: int) -> int:
    """How often pages of a run have landed."""
    if not has_entries(spark, path):
        return 0
    landed = spark.read.schema(f"{PAGE_SCHEMA}, landing int").parquet(path).where(F.col("run_id") == run_id)
    return landed.agg(F.max("landing")).first()[0] or 0
