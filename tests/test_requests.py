"""Run plans: request expansion, backfill days, lifetime windows and file keys."""

from __future__ import annotations

import datetime as dt

from costlake.plans.requests import backfill_days, export_keys, lifetime_windows, plan_requests

RUN_SCHEMA = ("run_id bigint, started_at timestamp, finished_at timestamp, as_of date, mode string, "
              "target_date date, days int, start_date date, end_date date, scopes string, use_merge boolean, "
              "sink string, output_path string")
T = dt.datetime(2024, 3, 1, 6)


def runs(spark, rows):
    full = [(i + 1, T, T, *r, True, "csv", "/out") for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RUN_SCHEMA)


def test_backfill_three_days_crosses_leap_day(spark):
    df = runs(spark, [(dt.date(2024, 3, 1), "days", None, 3, None, None, "a")])
    got = [(r["ordinal"], r["target_date"]) for r in backfill_days(df).orderBy("ordinal").collect()]
    assert got == [(1, dt.date(2024, 2, 27)), (2, dt.date(2024, 2, 28)), (3, dt.date(2024, 2, 29))]


def test_lifetime_window_clips_to_month_end(spark):
    df = runs(spark, [(dt.date(2026, 3, 31), "lifetime", None, None, None, None, "a")])
    r = lifetime_windows(df).first()
    assert r["start_date"] == dt.date(2025, 2, 28) and r["end_date"] == dt.date(2026, 3, 31)
    assert r["days"] == 397


def test_plan_handles_every_mode_and_invalid_settings(spark):
    d = dt.date
    df = runs(spark, [
        (d(2025, 1, 5), "yesterday", None, None, None, None, " a ,\tb\u00a0\r\n, ,a\u2003,/a"),
        (d(2025, 1, 5), "date", d(2025, 1, 1), None, None, None, "a"),
        (d(2025, 1, 5), "days", None, 2, None, None, "a"),
        (d(2025, 1, 5), "days", None, 0, None, None, "a"),
        (d(2025, 1, 5), "range", None, None, d(2025, 1, 3), d(2025, 1, 1), "a"),
        (d(2025, 1, 5), "range", None, None, d(2025, 1, 1), None, "a"),
        (d(2025, 1, 5), "range", None, None, d(2025, 1, 1), d(2025, 1, 3), "a,b"),
        (d(2025, 1, 5), "yesterday", None, None, None, None, " , "),
    ])
    plan = {(r["run_id"], r["scope"], r["start_date"], r["end_date"], r["valid"])
            for r in plan_requests(df).collect()}
    assert plan == {
        (1, "a", d(2025, 1, 4), d(2025, 1, 4), True), (1, "b", d(2025, 1, 4), d(2025, 1, 4), True),
        (1, "/a", d(2025, 1, 4), d(2025, 1, 4), True),
        (2, "a", d(2025, 1, 1), d(2025, 1, 1), True),
        (3, "a", d(2025, 1, 3), d(2025, 1, 3), True), (3, "a", d(2025, 1, 4), d(2025, 1, 4), True),
        (4, None, None, None, False), (5, None, None, None, False), (6, None, None, None, False),
        (7, "a", d(2025, 1, 1), d(2025, 1, 3), True), (7, "b", d(2025, 1, 1), d(2025, 1, 3), True),
        (8, None, None, None, False),
    }


def test_export_keys_label_and_file_name(spark):
    d = dt.date
    df = runs(spark, [
        (d(2025, 1, 5), "range", None, None, d(2025, 1, 1), d(2025, 1, 3),
         "subscriptions/12345678-aaaa, providers/Microsoft.Billing/billingAccounts/x\\y/"),
        (d(2025, 1, 5), "yesterday", None, None, None, None, "subscriptions/12345678-bbbb"),
    ])
    got = {(r["run_id"], r["scope"]): r for r in export_keys(df).collect()}
    r = got[(1, "subscriptions/12345678-aaaa")]
    assert r["period_label"] == "2025-01-01_to_2025-01-03"
    assert r["file_name"] == "cost_data_2025-01-01_to_2025-01-03_subscription-12345678.csv"
    assert got[(1, "providers/Microsoft.Billing/billingAccounts/x\\y/")]["safe_name"] == "providers_Microsoft."
    assert got[(2, "subscriptions/12345678-bbbb")]["file_name"] == "cost_data_2025-01-04_subscription-12345678.csv"
