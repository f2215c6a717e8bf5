"""Landed API response pages: choose an attempt per page, decode rows, classify requests.

A request is (run_id, scope, start_date, end_date); its pages are numbered
from 1 and each page may have been fetched several times (429 retries, server
errors, time-outs). A page's chosen attempt is its latest HTTP 200 fetch
whose body is valid JSON. Rows of a chosen page bind each positional value to
the column names that page itself declares, so pages whose columns come in
another order decode correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import usage_date_to_date
from costlake.sources.tables import read_table

REQUEST_KEY = ["run_id", "scope", "start_date", "end_date"]
PAGE_KEY = REQUEST_KEY + ["page_no"]
ATTEMPT_ORDER = ["attempt", "fetched_at", "page_id"]

# The response envelope. Entries of rows stay JSON text until decoded one by one, so that an odd one costs only itself.
BODY_SCHEMA = ("properties struct<nextLink:string, columns:array<struct<name:string>>, "
               "rows:array<string>>")


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Add ``_json`` (the parsed envelope) and ``body_ok`` (body is valid JSON)."""
    # Inside brackets, text after the value is an error or a second element.
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return (pages.withColumn("_json", F.from_json("body", BODY_SCHEMA))
            .withColumn("body_ok", F.coalesce(F.size(whole) == 1, F.lit(False))))


def page_level(pages: DataFrame) -> DataFrame:
    """One row per page: attempt count, the chosen attempt (or NULL) and the last error.

    ``chosen`` carries the chosen attempt's order fields, declared column
    names, rows and next link. Decoding and request status both start from
    this one aggregation, so every body is parsed once.
    """
    # Dealt out by page first, so that parsing is spread evenly and the grouping needs no other exchange.
    parsed = parse_bodies(pages.repartition(*PAGE_KEY))
    usable = (F.col("http_status") == 200) & F.col("body_ok")
    chosen = F.struct(*[F.col(c) for c in ATTEMPT_ORDER],
                      F.transform(F.col("_json.properties.columns"), lambda c: c["name"]).alias("names"),
                      F.col("_json.properties.rows").alias("rows"),
                      F.col("_json.properties.nextLink").alias("next_link"))
    order = F.struct(*[F.col(c) for c in ATTEMPT_ORDER])
    return parsed.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(usable, chosen)).alias("chosen"),
        F.max_by("error", order).alias("last_error"))


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
    return F.get(F.col("_row"), pos - 1)


def _whole_number(text: Column) -> Column:
    """JSON text of a whole number as INT, also where it is written as 20250101.0."""
    number = text.try_cast("double")
    return F.coalesce(text.try_cast("int"), F.when(number == F.floor(number), number.try_cast("int")))


def decode_page_level(pages_level: DataFrame) -> DataFrame:
    """Typed daily cost rows of every chosen page, with page identity and fetch time."""
    exploded = pages_level.where(F.col("chosen").isNotNull()).select(
        *PAGE_KEY, F.col("chosen.page_id").alias("page_id"), F.col("chosen.fetched_at").alias("fetched_at"),
        F.col("chosen.names").alias("_names"), F.posexplode(F.col("chosen.rows")).alias("_pos", "_entry"))
    exploded = exploded.withColumn("_row", F.from_json("_entry", "array<string>"))
    return exploded.select(
        *PAGE_KEY,
        (F.col("_pos") + 1).cast("int").alias("row_pos"),
        _field("PreTaxCost").try_cast("double").alias("PreTaxCost"),
        _whole_number(_field("UsageDate")).alias("UsageDate"),
        _field("Currency").alias("Currency"),
        "page_id", "fetched_at")


def decode_pages(pages: DataFrame) -> DataFrame:
    """response_decode: every chosen page's rows, typed."""
    return decode_page_level(page_level(pages)).drop("page_id", "fetched_at")


def response_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily cost rows of every landed response page."""
    return decode_pages(read_table(spark, folder, "response_pages"))


def outcomes_of(pages_level: DataFrame) -> DataFrame:
    """Request status from the page-level aggregation.

    ``waiting`` tells a failed request that lacks pages, which may still come, from one whose pages are unusable.
    """
    rows = F.coalesce(F.size("chosen.rows"), F.lit(0))
    per_request = pages_level.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("attempts").cast("int").alias("attempts"),
        F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("data_rows"),
        F.min("page_no").alias("_min_page"),
        F.max("page_no").alias("_max_page"),
        F.count_if(F.col("chosen").isNull()).alias("_missing"),
        F.min(F.when(F.col("chosen").isNull(), F.struct("page_no", "last_error"))).alias("_first_missing"),
        F.max_by("chosen.next_link", "page_no").alias("_last_next"))
    failed = ((F.col("_missing") > 0) | (F.col("_min_page") != 1) | (F.col("_max_page") != F.col("pages"))
              | (F.col("_last_next").isNotNull() & (F.col("_last_next") != "")))
    status = F.when(failed, "failed").when(F.col("data_rows") == 0, "empty").otherwise("ok")
    return per_request.select(
        *REQUEST_KEY, "pages", "attempts", "data_rows", status.alias("status"),
        F.col("_first_missing.last_error").alias("error"), (failed & (F.col("_missing") == 0)).alias("waiting"))


def request_outcomes(pages: DataFrame) -> DataFrame:
    """request_status: pages, attempts, decoded rows, status and error per request.

    Failed: a page without a usable attempt, page numbers other than 1..pages,
    or a last page that still points to a next page. Else empty or ok by rows.
    """
    return outcomes_of(page_level(pages)).drop("waiting")


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Pages, attempts, decoded rows, status and error of every landed request."""
    return request_outcomes(read_table(spark, folder, "response_pages"))


def ok_rows(pages: DataFrame) -> DataFrame:
    """Decoded rows (with fetch time and page id) of requests whose status is 'ok'."""
    level = page_level(pages)
    ok = outcomes_of(level).where(F.col("status") == "ok").select(*REQUEST_KEY)
    return decode_page_level(level).join(ok, REQUEST_KEY, "left_semi")


def undatable_rows(pages: DataFrame) -> DataFrame:
    """cost_date_check: ok rows whose UsageDate is missing or not a real day, and their fate."""
    rows = ok_rows(pages)
    bad = rows.where(usage_date_to_date("UsageDate").isNull())
    action = F.when(F.col("start_date") == F.col("end_date"), "request_day").otherwise("rejected")
    return bad.select(*PAGE_KEY, "row_pos", "UsageDate", action.alias("action"))


def cost_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rows of loaded requests whose usage date is not a real day, and what the load does with each."""
    return undatable_rows(read_table(spark, folder, "response_pages"))


def fetch_problems(pages: DataFrame) -> DataFrame:
    """fetch_error_report: fetch problems per run."""
    parsed = parse_bodies(pages)
    s = F.col("http_status")
    per_run = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(s == 429).alias("throttled"),
        F.count_if(s.between(500, 599)).alias("server_errors"),
        F.count_if(s.isNull()).alias("timeouts"),
        F.count_if(s == 404).alias("not_found"),
        F.count_if((s == 200) & ~F.col("body_ok")).alias("bad_bodies"))
    retried = (pages.groupBy(*PAGE_KEY).agg(F.count_distinct("attempt").alias("n"))
               .where("n > 1").groupBy("run_id").agg(F.count(F.lit(1)).alias("retried_pages")))
    failed = (request_outcomes(pages).where(F.col("status") == "failed")
              .groupBy("run_id").agg(F.count(F.lit(1)).alias("failed_requests")))
    return (per_run.join(retried, "run_id", "left").join(failed, "run_id", "left")
            .select("run_id", "attempts", "throttled", "server_errors", "timeouts", "not_found",
                    "bad_bodies", F.coalesce("retried_pages", F.lit(0)).cast("bigint").alias("retried_pages"),
                    F.coalesce("failed_requests", F.lit(0)).cast("bigint").alias("failed_requests")))


def fetch_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Throttling, server errors, time-outs, unknown scopes, bad bodies, retried pages and failed requests per run."""
    return fetch_problems(read_table(spark, folder, "response_pages"))
