"""Fetching through the data source and whole loads, with a stand-in for the billing service.

All answers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from costlake.jobs.fetch import fetch_and_load_run
from costlake.sinks.table import PartitionedTable
from costlake.sources.pages import decode_pages
from costlake.sources.service import cost_service, requests_of
from tests.test_requests import RUN_SCHEMA


class Caller:
    """Two pages for each day; notes every call in a file of its own. Scope b fails while ``down`` exists."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, scope, start, end, link):
        with open(f"{self.folder}/calls", "a") as calls:
            calls.write(f"{scope} {start} {link}\n")
        if scope == "b" and os.path.exists(f"{self.folder}/down"):
            return 503, None, "503 Server Error"
        rows = [[1.5 if link is None else 2.5, int(f"{start:%Y%m%d}"), "EUR" if link is None else "USD"]]
        columns = [{"name": "PreTaxCost"}, {"name": "UsageDate"}, {"name": "Currency"}]
        return 200, json.dumps({"properties": {"nextLink": "p2" if link is None else "", "columns": columns, "rows": rows}}), None

    def calls(self) -> list[str]:
        return sorted(open(f"{self.folder}/calls").read().splitlines()) if os.path.exists(f"{self.folder}/calls") else []


def test_filters_decide_which_requests_are_made(spark, scratch):
    caller = Caller(scratch)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(cost_service(caller))
    pages = spark.read.format("cost_service").options(scopes="a, b,,a", start="2025-01-01", end="2025-01-10").load()
    some = pages.where("scope = 'b' AND start_date >= '2025-01-03' AND end_date < '2025-01-05' AND page_no > 0")
    assert some.count() == 4
    assert caller.calls() == ["b 2025-01-03 None", "b 2025-01-03 p2", "b 2025-01-04 None", "b 2025-01-04 p2"]
    assert pages.where("scope = 'elsewhere'").count() == 0 and len(caller.calls()) == 4


def test_pages_of_the_data_source_decode(spark, scratch):
    spark.dataSource.register(cost_service(Caller(scratch), "one_range"))
    pages = spark.read.format("one_range").options(scopes="a", start="2025-01-01", end="2025-01-10", period="range").load()
    rows = decode_pages(pages.selectExpr("1 AS run_id", "*", "page_no AS page_id"))
    assert sorted(r.PreTaxCost for r in rows.collect()) == [1.5, 2.5]


def test_odd_options():
    for options in ({"scopes": " , ", "start": "2025-01-01", "end": "2025-01-02"}, {"scopes": "a", "start": "2025-01-02", "end": "2025-01-01"}):
        with pytest.raises(ValueError):
            requests_of(options)


def test_a_load_fetches_each_page_once_and_resumes(spark, scratch):
    at = dt.datetime(2025, 3, 4, 6)
    runs = spark.createDataFrame([
        (1, at, at, at.date(), "days", None, 2, None, None, "a, b", True, "table", "/out"),
        (2, at, at, at.date(), "days", None, 0, None, None, "a", True, "table", "/out")], RUN_SCHEMA)
    caller, table = Caller(scratch), PartitionedTable(spark, f"{scratch}/daily")
    open(f"{scratch}/down", "w").close()
    first = fetch_and_load_run(spark, runs, 1, caller, f"{scratch}/pages", table, parallelism=2, max_attempts=1)
    assert (first.planned, first.fetched, first.load.rows, first.load.success) == (4, 4, 4, False)
    assert {r.scope for r in first.load.failed_requests.collect()} == {"b"}
    assert len(caller.calls()) == len(set(caller.calls())) == 6  # two days of two pages, and two failures
    os.remove(f"{scratch}/down")
    again = fetch_and_load_run(spark, runs, 1, caller, f"{scratch}/pages", table, parallelism=2)
    assert (again.fetched, again.load.rows, again.load.success) == (2, 8, True)
    assert len([c for c in caller.calls() if c.startswith("a")]) == 4
    assert table.read().count() == 8
    invalid = fetch_and_load_run(spark, runs, 2, caller, f"{scratch}/pages", table)
    assert (invalid.planned, invalid.fetched, invalid.load.valid) == (0, 0, False)
