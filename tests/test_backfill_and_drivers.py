"""Reload plans, cost drivers and chargeback against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from costlake.plans.reload import days_to_reload
from costlake.reports.chargeback import group_project_costs, project_costs, with_shared_costs
from costlake.reports.drivers import change_drivers

DAY = dt.timedelta(days=1)
START = dt.date(2025, 1, 1)
REQUESTS = "scope string, start_date date, end_date date, started_at timestamp, loaded boolean"


def made_up_requests(seed: int):
    draw = random.Random(seed)
    rows = []
    for _ in range(120):
        start = START + draw.randrange(60) * DAY
        end = start + draw.choice([0, 0, 0, 1, 5, 25]) * DAY
        started = dt.datetime.combine(start, dt.time(draw.choice([0, 23]), 59)) + draw.randrange(12) * DAY
        rows.append((f"s{draw.randrange(9)}", start, end, started, draw.random() < 0.6))
    return rows


def stretches_by_day(rows):
    """The plan worked out day by day."""
    found = []
    for scope in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == scope]
        day, last, run = min(r[1] for r in own), max(r[2] for r in own), None
        while day <= last:
            loads = [r for r in own if r[4] and r[1] <= day <= r[2]]
            if any(r[3].date() >= day + 2 * DAY for r in loads):
                run = None
            else:
                if run is None:
                    run = [scope, day, day, 0, 0]
                    found.append(run)
                run[2] = day
                run[4 if loads else 3] += 1
            day += DAY
    return sorted(map(tuple, found))


@pytest.mark.parametrize("seed", range(4))
def test_reload_plan_equals_a_look_at_every_day(spark, seed):
    rows = made_up_requests(seed)
    got = sorted(map(tuple, days_to_reload(spark.createDataFrame(rows, REQUESTS)).collect()))
    assert got == stretches_by_day(rows)
    # Loading every listed range late enough leaves nothing to plan.
    late = [(scope, a, b, dt.datetime.combine(b + 2 * DAY, dt.time()), True) for scope, a, b, *_ in got]
    assert days_to_reload(spark.createDataFrame(rows + late, REQUESTS)).count() == 0


ITEMS = ("_source_scope string, currency string, month date, MeterId string, ChargeType string, Quantity double, "
         "CostInBillingCurrency double")


def test_cost_drivers_of_known_months(spark):
    jan, feb, may, jun = (dt.date(2025, m, 1) for m in (1, 2, 5, 6))
    rows = [("a", "EUR", jan, "m", "Usage", 10.0, 20.0), ("a", "EUR", feb, "m", "Usage", 12.0, 30.0),
            ("a", "EUR", jan, "gone", "Usage", 1.0, 5.0), ("a", "EUR", feb, None, "Usage", 1.0, 7.0),
            ("a", "EUR", feb, "m", "Purchase", 1.0, 100.0), ("a", "EUR", feb, "m", None, None, -1.0),
            ("a", "EUR", jun, "m", "Usage", -2.0, -4.0), ("b", "EUR", may, "m", "Usage", 1.0, 1.0)]
    got = {(r[0], r[2].month): tuple(r)[3:] for r in change_drivers(spark.createDataFrame(rows, ITEMS)).collect()}
    assert got == {("a", 2): (25.0, 136.0, 4.0, 6.0, 2.0, 99.0), ("a", 3): (136.0, 0.0, 0.0, 0.0, -37.0, -99.0),
                   ("a", 4): (0.0,) * 6, ("a", 5): (0.0,) * 6, ("a", 6): (0.0, -4.0, 0.0, 0.0, -4.0, 0.0)}


def test_cost_drivers_add_up(spark):
    draw = random.Random(8)
    rows = [(draw.choice("ab"), draw.choice(["EUR", "USD"]), dt.date(2025, draw.choice([1, 2, 3, 6, 7, 12]), 1),
             draw.choice(["m", "n", None]), draw.choice(["Usage", "Usage", "Refund", None]),
             draw.choice([None, 0.0, draw.uniform(-1, 9)]), draw.uniform(-5, 50)) for _ in range(300)]
    totals = defaultdict(float)
    for scope, currency, month, *_, cost in rows:
        totals[scope, currency, month.month] += cost
    got = change_drivers(spark.createDataFrame(rows, ITEMS)).collect()
    assert len(got) == 4 * 11
    for r in got:
        key = (r._source_scope, r.currency)
        assert r.cost == pytest.approx(totals[(*key, r.month.month)], abs=1e-5)
        assert r.previous_cost == pytest.approx(totals[(*key, r.month.month - 1)], abs=1e-5)
        parts = r.volume_change + r.price_change + r.meter_change + r.other_change
        assert parts == pytest.approx(r.cost - r.previous_cost, abs=1e-5)


LINES = ("Date date, ResourceId string, MeterId string, SubscriptionId string, source_scope string, exported_at timestamp, "
         "export_id long, row_no int, BillingCurrencyCode string, Tags string, CostInBillingCurrency double")


def lines(draw, n: int):
    tags = ['{"Project": " Apollo "}', '{"project": "apollo"}', '{"project": "zeus", "team": "x"}', '{"project": ""}', None, "oops"]
    return [(START + draw.randrange(50) * DAY, draw.choice(["r1", "r2", None]), "m", f"sub{draw.randrange(4)}",
             draw.choice(["subscriptions/x", "groups/y"]), dt.datetime(2025, 4, draw.randrange(1, 9)), i, 1, "EUR",
             draw.choice(tags), float(draw.randrange(-5, 40))) for i in range(n)]


def latest_costs(rows):
    """(subscription, month, project): cost of the latest row of each charge."""
    latest = {}
    for r in sorted(rows, key=lambda r: r[5:8]):
        latest[r[:4]] = r
    costs = defaultdict(float)
    for r in latest.values():
        project = "apollo" if "pollo" in (r[9] or "") else "zeus" if "zeus" in (r[9] or "") else None
        costs[r[3], r[0].month, project] += r[10]
    return costs


def test_group_costs_equal_those_of_the_groups_and_subscriptions_below(spark):
    rows = lines(random.Random(1), 400)
    tree = {"subscriptions/sub0": "g1", "subscriptions/sub1": "g2", "subscriptions/sub2": "g2", "g1": "root", "g2": "g1",
            "root": None}
    scopes = spark.createDataFrame(list(tree.items()), "scope_id string, parent_scope string")
    want = defaultdict(float)
    for (sub, month, project), cost in latest_costs(rows).items():
        at = tree.get(f"subscriptions/{sub}")
        for group in [None] if at is None else []:
            want[group, month, project] += cost
        while at is not None:
            want[at, month, project] += cost
            at = tree[at]
    got = {(r.management_group, r.month.month, r.project): r.cost
           for r in group_project_costs(spark.createDataFrame(rows, LINES), scopes).collect()}
    assert got == pytest.approx(dict(want))


def test_shared_costs_add_up_to_the_bill(spark):
    rows = lines(random.Random(2), 60)
    costs = latest_costs(rows)
    bills = defaultdict(dict)
    for (sub, month, project), cost in costs.items():
        bills[sub, month][project] = cost
    got = defaultdict(dict)
    for r in with_shared_costs(project_costs(spark.createDataFrame(rows, LINES))).collect():
        got[r.SubscriptionId, r.month.month][r.project] = (r.direct_cost, r.shared_cost, r.total_cost)
    assert got.keys() == bills.keys()
    for bill, projects in bills.items():
        base = sum(c for p, c in projects.items() if p and c > 0)
        want = {p: (c, projects.get(None, 0) * c / base if p and c > 0 else 0) for p, c in projects.items() if p or not base}
        assert {p: r[:2] for p, r in got[bill].items()} == {p: pytest.approx(r, abs=1e-5) for p, r in want.items()}
        assert sum(r[2] for r in got[bill].values()) == pytest.approx(sum(projects.values()), abs=1e-4)
