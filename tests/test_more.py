"""Fetching with a stand-in HTTP function, schema growth, store file stats and clustering."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from costlake.reports.clusters import cost_shapes
from costlake.sinks.csv_store import CsvStore
from costlake.sinks.table import PartitionedTable
from costlake.sources.fetch import fetch_pages, fetch_request
from costlake.sources.pages import decode_pages, request_outcomes


def _body(rows, link=None):
    return json.dumps({"properties": {"nextLink": link, "columns": [
        {"name": "PreTaxCost"}, {"name": "UsageDate"}, {"name": "Currency"}], "rows": rows}})


class StandInService:
    """Answers made up for the test: scope 'a' is throttled once and has two pages;
    scope 'b' always fails with 503; scope 'c' is unknown (404)."""

    def __init__(self):
        self.calls = {}

    def __call__(self, scope, start, end, link):
        n = self.calls.get((scope, link), 0) + 1
        self.calls[(scope, link)] = n
        if scope == "a" and link is None:
            return (429, None, "429 Too Many Requests") if n == 1 else (200, _body([[1.0, 20250301, "USD"]], "p2"), None)
        if scope == "a" and link == "p2":
            return 200, _body([[2.0, 20250302, "USD"]], ""), None
        if scope == "b":
            return 503, None, "503 Server Error"
        return 404, None, "404 Client Error: scope not found"


def test_fetch_request_follows_links_and_retries():
    service = StandInService()
    rows = fetch_request(service, "a", dt.date(2025, 3, 1), dt.date(2025, 3, 2), sleep=lambda s: None)
    assert [(r["page_no"], r["attempt"], r["http_status"]) for r in rows] == [(1, 1, 429), (1, 2, 200), (2, 1, 200)]
    rows = fetch_request(service, "b", dt.date(2025, 3, 1), dt.date(2025, 3, 1), sleep=lambda s: None)
    assert [r["attempt"] for r in rows] == [1, 2, 3, 4, 5]
    rows = fetch_request(service, "c", dt.date(2025, 3, 1), dt.date(2025, 3, 1), sleep=lambda s: None)
    assert [r["http_status"] for r in rows] == [404]


def test_fetched_pages_decode_like_landed_ones(spark):
    requests = spark.createDataFrame([(1, s, dt.date(2025, 3, 1), dt.date(2025, 3, 2)) for s in "abc"],
                                     "run_id bigint, scope string, start_date date, end_date date")
    pages = fetch_pages(requests, StandInService(), parallelism=2, backoff_s=0.0).cache()
    status = {r["scope"]: r["status"] for r in request_outcomes(pages).collect()}
    assert status == {"a": "ok", "b": "failed", "c": "failed"}
    assert sorted(r["PreTaxCost"] for r in decode_pages(pages).collect()) == [1.0, 2.0]
    assert pages.select("page_id").distinct().count() == pages.count()


def test_batches_that_add_columns(spark, scratch):
    d = dt.date(2025, 1, 1)
    old = spark.createDataFrame([("a", d)], "k string, _cost_date date")
    new = spark.createDataFrame([("b", d, "x")], "k string, _cost_date date, extra string")
    strict = PartitionedTable(spark, os.path.join(scratch, "s"))
    strict.append(old)
    with pytest.raises(ValueError):
        strict.append(new)
    table = PartitionedTable(spark, os.path.join(scratch, "e"), merge_schema=True)
    table.append(old)
    table.upsert(new, ["k", "_cost_date"])
    got = sorted((r["k"], r["extra"]) for r in table.read().collect())
    assert got == [("a", None), ("b", "x")]


def test_store_file_stats_list_rows_and_size(spark, scratch):
    df = spark.createDataFrame([("x", "f1.csv"), ("y", "f1.csv"), ("z", "f2.csv")], "k string, file_name string")
    store = CsvStore(spark, os.path.join(scratch, "store"), "k string")
    store.write(df)
    stats = {r["file_name"]: r for r in store.file_stats().collect()}
    assert {n: r["rows"] for n, r in stats.items()} == {"f1.csv": 2, "f2.csv": 1}
    assert all(r["kb"] > 0 for r in stats.values())


def test_cost_shapes_are_shares(spark, sf0001):
    from costlake.reports.common import line_items
    shapes = cost_shapes(line_items(spark, sf0001)).collect()
    assert shapes
    for r in shapes[:20]:
        weekdays = r["features"][:7]
        assert abs(sum(weekdays) - 1.0) < 1e-9
