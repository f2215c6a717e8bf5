"""Fetch daily cost pages for planned requests, on executors, and land them as pages.

Each planned request (run_id, scope, start_date, end_date) is fetched in a
pandas function over a partition of requests: the first page, then every
``nextLink`` until it is missing or empty. Throttling, server errors and
time-outs are retried with doubling back-off up to ``max_attempts``; every
attempt becomes one landed row in the response-page layout, so the decode and
status jobs read fetched pages exactly like recorded ones. The HTTP call is the
caller's ``fetch(scope, start_date, end_date, link)`` returning
``(http_status or None, body or None, error or None)``; sign-in and headers
belong to it. Requests are spread over ``parallelism`` tasks, which bounds the
request rate against the service.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = ("page_id bigint, run_id bigint, scope string, start_date date, end_date date, page_no int, "
               "attempt int, fetched_at timestamp, http_status int, body string, error string")

RETRY_STATUSES = {429, 500, 502, 503, 504}

Fetch = Callable[[str, dt.date, dt.date, "str | None"], tuple]


def _next_link(body: str | None) -> str | None:
    try:
        link = json.loads(body)["properties"].get("nextLink")
    except (TypeError, ValueError, KeyError, AttributeError):
        return None
    return link or None


def fetch_request(fetch: Fetch, scope: str, start: dt.date, end: dt.date, max_attempts: int = 5,
                  backoff_s: float = 2.0, max_backoff_s: float = 120.0, sleep=time.sleep) -> list[dict]:
    """All attempts of all pages of one request, in order, as page rows (without ids)."""
    rows, link, page_no = [], None, 1
    while True:
        status = None
        for attempt in range(1, max_attempts + 1):
            status, body, error = fetch(scope, start, end, link)
            rows.append({"page_no": page_no, "attempt": attempt,
                         "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                         "http_status": status, "body": body if status == 200 else None,
                         "error": error})
            if status == 200 or (status is not None and status not in RETRY_STATUSES):
                break
            if attempt < max_attempts:
                sleep(min(backoff_s * 2 ** (attempt - 1), max_backoff_s))
        if status != 200:
            return rows
        link = _next_link(rows[-1]["body"])
        if link is None:
            return rows
        page_no += 1


def fetch_pages(requests: DataFrame, fetch: Fetch, parallelism: int = 8, max_attempts: int = 5,
                backoff_s: float = 2.0) -> DataFrame:
    """Landed page rows for every request of ``requests`` (run_id, scope, start_date, end_date)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                for row in fetch_request(fetch, r.scope, r.start_date, r.end_date, max_attempts, backoff_s):
                    out.append({"run_id": r.run_id, "scope": r.scope, "start_date": r.start_date,
                                "end_date": r.end_date, **row})
            cols = ["run_id", "scope", "start_date", "end_date", "page_no", "attempt", "fetched_at",
                    "http_status", "body", "error"]
            frame = pd.DataFrame(out, columns=cols)
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    spread = requests.select("run_id", "scope", "start_date", "end_date").repartition(
        parallelism, "run_id", "scope", "start_date")
    fetched = spread.mapInPandas(run, PAGE_SCHEMA.replace("page_id bigint, ", ""))
    page_id = F.xxhash64("run_id", "scope", "start_date", "end_date", "page_no", "attempt")
    return fetched.select(page_id.alias("page_id"), *[c.split()[0] for c in PAGE_SCHEMA.split(", ")[1:]])
