"""Reports against brute-force versions computed in plain Python on collected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from costlake.reports import monthly, scopes, series
from costlake.reports.common import line_items


@pytest.fixture(scope="module")
def items(spark, sf001):
    cols = ["_source_scope", "_cost_date", "month", "currency", "ResourceId", "SubscriptionId",
            "CostInBillingCurrency", "ChargeType", "MeterId"]
    return [r.asDict() for r in line_items(spark, sf001).select(*cols).collect()]


def test_forecast_matches_least_squares(spark, sf001):
    daily = [r.asDict() for r in series.daily_series(spark, sf001).collect()]
    end = max(r["_cost_date"] for r in daily)
    origin = dt.date(2025, 1, 1)
    per = defaultdict(dict)
    for r in daily:
        if (end - r["_cost_date"]).days < 90:
            per[(r["_source_scope"], r["Currency"])][r["_cost_date"]] = r["PreTaxCost"] or 0.0
    got = {(r["_source_scope"], r["Currency"]): r for r in series.cost_forecast(spark, sf001).collect()}
    assert set(got) == set(per)
    for key, days in per.items():
        xs = np.array([(end - dt.timedelta(days=89 - i) - origin).days for i in range(90)], dtype=float)
        ys = np.array([days.get(end - dt.timedelta(days=89 - i), 0.0) for i in range(90)])
        slope, intercept = np.polyfit(xs, ys, 1)
        x_end = (end - origin).days
        forecast = sum(intercept + slope * (x_end + k) for k in range(1, 31))
        r = got[key]
        assert math.isclose(r["slope"], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r["forecast_30d"], forecast, rel_tol=1e-6, abs_tol=1e-4)
        assert r["rows_in_window"] == len(days)


def test_management_group_rollup_sums_every_subscription_below(spark, sf001, items):
    tree = defaultdict(set)
    for r in scopes.scope_hierarchy(spark, sf001).collect():
        if "managementGroups/" in r["ancestor"]:
            tree[r["scope_id"]].add(r["ancestor"])
    want, subs = defaultdict(float), defaultdict(set)
    for r in items:
        if r["_source_scope"] != "subscriptions/" + r["SubscriptionId"]:
            continue
        for group in tree.get(r["_source_scope"], ()):
            key = (group, r["month"], r["currency"])
            want[key] += r["CostInBillingCurrency"] or 0.0
            subs[key].add(r["SubscriptionId"])
    got = {(r["management_group"], r["month"], r["currency"]): r
           for r in scopes.management_group_rollup(spark, sf001).collect()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k]["cost"] - want[k]) < 1e-6 and got[k]["subscriptions"] == len(subs[k])


def test_cost_concentration(spark, sf001, items):
    per = defaultdict(lambda: defaultdict(float))
    total = defaultdict(float)
    for r in items:
        g = (r["_source_scope"], r["month"], r["currency"])
        total[g] += r["CostInBillingCurrency"] or 0.0
        if r["ResourceId"] is not None:
            per[g][r["ResourceId"].lower()] += r["CostInBillingCurrency"] or 0.0
    for r in monthly.cost_concentration(spark, sf001).collect():
        g = (r["_source_scope"], r["month"], r["currency"])
        top = sum(sorted(per[g].values(), reverse=True)[:10])
        assert abs(r["top10_cost"] - top) < 1e-6 and r["resources"] == len(per[g])


def test_new_resources_by_month(spark, sf001, items):
    first = {}
    for r in items:
        if r["ResourceId"] is None:
            continue
        res = r["ResourceId"].lower()
        cand = (r["_cost_date"], r["SubscriptionId"])
        first[res] = min(first.get(res, cand), cand)
    cost = defaultdict(float)
    for r in items:
        if r["ResourceId"] is not None:
            res = r["ResourceId"].lower()
            if r["month"] == first[res][0].replace(day=1):
                cost[res] += r["CostInBillingCurrency"] or 0.0
    want_n, want_c = defaultdict(int), defaultdict(float)
    for res, (d, sub) in first.items():
        want_n[(sub, d.replace(day=1))] += 1
        want_c[(sub, d.replace(day=1))] += cost[res]
    got = {(r["SubscriptionId"], r["month"]): r for r in monthly.new_resources_by_month(spark, sf001).collect()}
    assert {k: v["new_resources"] for k, v in got.items()} == dict(want_n)
    assert all(abs(got[k]["first_month_cost"] - want_c[k]) < 1e-6 for k in want_c)
