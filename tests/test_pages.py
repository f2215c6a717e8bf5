"""Landed response pages: attempt choice, decoding, request status and loads."""

from __future__ import annotations

import datetime as dt
import json
from costlake.sources.pages import decode_pages, request_outcomes, undatable_rows

PAGE_SCHEMA = ("page_id bigint, run_id bigint, scope string, start_date date, end_date date, page_no int, "
               "attempt int, fetched_at timestamp, http_status int, body string, error string")
RUN_SCHEMA = ("run_id bigint, started_at timestamp, finished_at timestamp, as_of date, mode string, "
              "target_date date, days int, start_date date, end_date date, scopes string, use_merge boolean, "
              "sink string, output_path string")

COLS = [{"name": "PreTaxCost"}, {"name": "UsageDate"}, {"name": "Currency"}]


def body(rows, next_link=None, columns=COLS, with_rows=True):
    props = {"nextLink": next_link, "columns": columns}
    if with_rows:
        props["rows"] = rows
    return json.dumps({"id": "q", "type": "costQuery", "properties": props})


D1 = dt.date(2025, 3, 1)
D3 = dt.date(2025, 3, 3)
T0 = dt.datetime(2025, 3, 4, 6, 0, 0)


def page(pid, scope, page_no, attempt, status, text, start=D1, end=D1, run=1, error=None):
    return (pid, run, scope, start, end, page_no, attempt, T0 + dt.timedelta(seconds=pid), status, text, error)


def make_pages(spark):
    reordered = [{"name": "Currency"}, {"name": "UsageDate"}, {"name": "PreTaxCost"}]
    rows = [
        # scope a: three pages, the middle one without rows, the last with reordered columns
        page(1, "a", 1, 1, 200, body([[1.5, 20250301, "USD"]], "next")),
        page(2, "a", 2, 1, 200, body([], "next", with_rows=False)),
        page(3, "a", 3, 1, 200, body([["EUR", 20250301, "2.5e-1"]], None, columns=reordered)),
        # scope b: page 2 fails five times
        page(4, "b", 1, 1, 200, body([[3.0, 20250301, "USD"]], "next")),
        *[page(5 + i, "b", 2, i + 1, 503, None, error="503 Server Error") for i in range(5)],
        # scope c: header only
        page(10, "c", 1, 1, 200, body([], "")),
        # scope d: 429 then success with an impossible date
        page(11, "d", 1, 1, 429, None, error="429 Too Many Requests"),
        page(12, "d", 1, 2, 200, body([[4.0, 20250230, "USD"], [None, None, None]])),
        # scope e: truncated body, so the request fails
        page(13, "e", 1, 1, 200, body([[1.0, 20250301, "USD"]])[:40]),
        # scope f: last page still points onwards
        page(14, "f", 1, 1, 200, body([[1.0, 20250301, "USD"]], "https://next")),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_decode_binds_values_by_each_pages_own_columns(spark):
    rows = {(r["scope"], r["page_no"], r["row_pos"]): r for r in decode_pages(make_pages(spark)).collect()}
    assert rows[("a", 1, 1)]["PreTaxCost"] == 1.5 and rows[("a", 1, 1)]["Currency"] == "USD"
    assert rows[("a", 3, 1)]["PreTaxCost"] == 0.25 and rows[("a", 3, 1)]["Currency"] == "EUR"
    assert rows[("a", 3, 1)]["UsageDate"] == 20250301
    assert ("a", 2, 1) not in rows
    assert rows[("d", 1, 2)]["PreTaxCost"] is None
    assert not any(k[0] == "e" for k in rows)


def test_request_status(spark):
    got = {r["scope"]: r for r in request_outcomes(make_pages(spark)).collect()}
    assert got["a"]["status"] == "ok" and got["a"]["pages"] == 3 and got["a"]["data_rows"] == 2
    assert got["b"]["status"] == "failed" and got["b"]["error"] == "503 Server Error"
    assert got["b"]["attempts"] == 6 and got["b"]["data_rows"] == 1
    assert got["c"]["status"] == "empty"
    assert got["d"]["status"] == "ok" and got["d"]["attempts"] == 2
    assert got["e"]["status"] == "failed"
    assert got["f"]["status"] == "failed" and got["f"]["error"] is None


def test_undatable_rows_use_the_request_day(spark):
    got = undatable_rows(make_pages(spark)).collect()
    assert sorted((r["scope"], r["row_pos"], r["action"]) for r in got) == [("d", 1, "request_day"),
                                                                            ("d", 2, "request_day")]


def test_odd_entries_and_text_after_the_body(spark):
    # Deliberately malformed bodies, made up for the test.
    pages = spark.createDataFrame([
        page(1, "a", 1, 1, 200, body([[1.5, 20250301, "USD"], 7, None, "x", [2.5, 20250302, "EUR"]])),
        page(2, "b", 1, 1, 200, body([[1.0, 20250301, "USD"]]) + " and more"),
        page(3, "c", 1, 1, 200, ""),
    ], PAGE_SCHEMA)
    got = decode_pages(pages).orderBy("row_pos").select("scope", "row_pos", "PreTaxCost", "UsageDate", "Currency")
    nothing = (None, None, None)
    assert [tuple(r) for r in got.collect()] == [
        ("a", 1, 1.5, 20250301, "USD"), ("a", 2, *nothing), ("a", 3, *nothing), ("a", 4, *nothing),
        ("a", 5, 2.5, 20250302, "EUR")]
    assert {r.scope: r.status for r in request_outcomes(pages).collect()} == {"a": "ok", "b": "failed", "c": "failed"}


def test_whole_numbers_name_a_day_however_they_are_written(spark):
    texts = ["20250301.0", "2.0250301e7", "20250301.5", '"20250301"', '"x"', "null", "1e300"]
    text = body([]).replace('"rows": []', '"rows": [' + ",".join(f'[1, {t}, "USD"]' for t in texts) + "]")
    pages = spark.createDataFrame([page(1, "a", 1, 1, 200, text)], PAGE_SCHEMA)
    got = [r.UsageDate for r in decode_pages(pages).orderBy("row_pos").collect()]
    assert got == [20250301, 20250301, None, 20250301, None, None, None]
