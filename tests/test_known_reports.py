"""Reports over a handful of made-up charges whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from costlake.jobs.line_items import change_feed, cost_as_of, distinct_scope_names, scope_period_slice
from costlake.reports import api, monthly, quality, scopes
from costlake.schema import EXPORT_COLUMNS
from tests.test_pages import PAGE_SCHEMA, body
from tests.test_requests import RUN_SCHEMA

S1, S2, S3 = (f"subscriptions/s{k}" for k in (1, 2, 3))
GROUP, ROOT = (f"providers/x/managementGroups/{name}" for name in ("g", "root"))
JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
LINES = ", ".join(["export_id long", "row_no int", "exported_at timestamp", "source_scope string",
                   *(f"{name} {kind}" for name, kind in EXPORT_COLUMNS)])


def line(export: int, scope: str, subscription: str, resource, day: dt.date, cost: float, **other):
    """A charge as export number ``export`` delivers it, on day ``export`` of March."""
    values = {"ResourceId": resource, "SubscriptionId": subscription, "Date": day, "CostInBillingCurrency": cost,
              "BillingCurrencyCode": "USD", "MeterId": "m1", "Quantity": 1.0, "ChargeType": "Usage", **other}
    return (export, 1, dt.datetime(2025, 3, export, 8), scope, *(values.get(name) for name, _ in EXPORT_COLUMNS))


TOKENS = {"UnitOfMeasure": "1K Tokens", "MeterCategory": "AI", "MeterSubCategory": "model", "MeterName": "in", "CostCenter": "cc ",
          "InvoiceSectionId": "i", "InvoiceSectionName": "old"}
CHARGES = [
    line(1, S1, "s1", "R1", JAN, 10.0, ResourceGroup=" Web", ResourceLocation="EastUS ", **{**TOKENS, "Quantity": 2.0}),
    line(2, S1, "s1", "r1", JAN, 5.0, ResourceGroup="web", ResourceLocation="eastus", **{**TOKENS, "MeterId": "m2", "Quantity": 3.0}),
    line(3, S1, "s1", None, dt.date(2025, 1, 4), -1.0, CostCenter=" ", UnitOfMeasure="Hours", InvoiceSectionId="i", InvoiceSectionName="new"),
    line(4, S2, "s2", "R2", dt.date(2025, 1, 2), 4.0), line(6, S2, "s2", "R2", dt.date(2025, 1, 2), 6.0),
    line(7, S2, "s2", "R2", FEB, 7.0),
    line(8, GROUP, "s1", "R1", JAN, 10.0, ResourceGroup="WEB", ResourceLocation="eastus", **{**TOKENS, "Quantity": 2.0}),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("known"))
    at = dt.datetime(2025, 1, 3, 6)
    page = (1, 1, S1, JAN, JAN, 1, 1, at, 200, body([[15.001, 20250101, "USD"], [3.0, 20250101, "EUR"]]), None)
    run = (1, at, at, at.date(), "date", JAN, None, None, None, S1, True, "table", "/out")
    tree = [(S1, GROUP, None), (S2, GROUP, dt.datetime(2025, 1, 31, 12)), (S3, ROOT, None), (GROUP, ROOT, None), (ROOT, None, None)]
    tables = {"usage_lines": (CHARGES, LINES), "response_pages": ([page], PAGE_SCHEMA), "load_runs": ([run], RUN_SCHEMA),
              "billing_scopes": (tree, "scope_id string, parent_scope string, retired_at timestamp")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


KNOWN = {
    "cost_by_resource_group": (monthly, [
        (S1, "s1", "web", JAN, "USD", 15.0, 1), (S1, "s1", None, JAN, "USD", -1.0, 0), (S2, "s2", None, JAN, "USD", 6.0, 1),
        (S2, "s2", None, FEB, "USD", 7.0, 1), (GROUP, "s1", "web", JAN, "USD", 10.0, 1)]),
    "cost_center_chargeback": (monthly, [
        (S1, JAN, "USD", "cc", 15.0, 1), (S1, JAN, "USD", None, -1.0, 1), (S2, JAN, "USD", None, 6.0, 1),
        (S2, FEB, "USD", None, 7.0, 1), (GROUP, JAN, "USD", "cc", 10.0, 1)]),
    "token_usage_by_model": (monthly, [
        (S1, JAN, "USD", "model", "in", 5000.0, 15.0, 3.0), (GROUP, JAN, "USD", "model", "in", 2000.0, 10.0, 5.0)]),
    "region_cost": (monthly, [
        (S1, JAN, "USD", "eastus", 15.0, 2), (S1, JAN, "USD", None, -1.0, 1), (S2, JAN, "USD", None, 6.0, 1),
        (S2, FEB, "USD", None, 7.0, 1), (GROUP, JAN, "USD", "eastus", 10.0, 1)]),
    "invoice_section_totals": (monthly, [
        (S1, None, None, "i", None, "USD", "new", 14.0, 3), (S2, None, None, None, None, "USD", None, 13.0, 2),
        (GROUP, None, None, "i", None, "USD", "old", 10.0, 1)]),
    "monthly_cost_by_subscription": (monthly, [
        (S1, "s1", JAN, "USD", 14.0, 3), (S2, "s2", JAN, "USD", 6.0, 1), (S2, "s2", FEB, "USD", 7.0, 1), (GROUP, "s1", JAN, "USD", 10.0, 1)]),
    "daily_cost_from_lines": (monthly, [
        (S1, "subscription-s1", JAN, "USD", 15.0, 2), (S1, "subscription-s1", dt.date(2025, 1, 4), "USD", -1.0, 1),
        (S2, "subscription-s2", dt.date(2025, 1, 2), "USD", 6.0, 1), (S2, "subscription-s2", FEB, "USD", 7.0, 1),
        (GROUP, "mg-g", JAN, "USD", 10.0, 1)]),
    "missing_cost_days": (quality, [(S1, dt.date(2025, 1, d), 2) for d in (2, 3)] + [(S2, dt.date(2025, 1, d), 29) for d in range(3, 32)]),
    "retired_scope_activity": (quality, [(S2, "after_retirement", 1, 7.0), (S3, "silent", 0, None), (ROOT, "silent", 0, None)]),
    "subscription_share_in_group": (scopes, [
        (GROUP, "s1", JAN, "USD", 14.0, 20.0, 0.7), (GROUP, "s2", JAN, "USD", 6.0, 20.0, 0.3), (GROUP, "s2", FEB, "USD", 7.0, 7.0, 1.0)]),
    "management_group_rollup": (scopes, [(g, m, "USD", c, n) for g in (GROUP, ROOT) for m, c, n in ((JAN, 20.0, 2), (FEB, 7.0, 1))]),
    "scope_hierarchy": (scopes, [(S1, GROUP, 1), (S1, ROOT, 2), (S2, GROUP, 1), (S2, ROOT, 2), (S3, ROOT, 1), (GROUP, ROOT, 1)]),
    "ingestion_lag": (api, [("api", JAN, 2, 1), ("export", JAN, 59, 1), ("export", JAN, 58, 1), ("export", JAN, 61, 1),
                            ("export", FEB, 34, 1), ("export", JAN, 66, 1)]),
    "pages_vs_lines_reconciliation": (api, [
        (S1, JAN, "USD", 15.001, 15.0, pytest.approx(0.001), "match"), (S1, JAN, "EUR", 3.0, None, None, "api_only"),
        (S1, dt.date(2025, 1, 4), "USD", None, -1.0, None, "lines_only"), (S2, dt.date(2025, 1, 2), "USD", None, 6.0, None, "lines_only"),
        (S2, FEB, "USD", None, 7.0, None, "lines_only"), (GROUP, JAN, "USD", None, 10.0, None, "lines_only")]),
}


def in_order(rows):
    return sorted(rows, key=lambda r: [str(v) for v in r if not isinstance(v, float) and not hasattr(v, "expected")])


@pytest.mark.parametrize("name", sorted(KNOWN))
def test_report_of_known_charges(spark, folder, name):
    module, want = KNOWN[name]
    assert in_order(map(tuple, getattr(module, name)(spark, folder).collect())) == in_order(want)


def test_scope_names_in_the_table(spark, folder):
    assert sorted(map(tuple, distinct_scope_names(spark, folder).collect())) == [("mg-g", 1), ("subscription-s1", 1), ("subscription-s2", 1)]


def test_a_restated_charge_before_and_after(spark, folder):
    before, after = dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 7, 12)
    costs = {r.CostInBillingCurrency for r in cost_as_of(spark, folder, before).collect()}
    assert costs == {10.0, 5.0, -1.0, 4.0}
    changes = [(r._cost_date, r.change, r.old_cost, r.new_cost) for r in change_feed(spark, folder, before, after).collect()]
    assert sorted(changes) == [(dt.date(2025, 1, 2), "update", 4.0, 6.0), (FEB, "insert", None, 7.0)]


def test_slice_of_scopes_and_days(spark, folder):
    rows = scope_period_slice(spark, folder, [S1, S2], JAN, dt.date(2025, 1, 2)).collect()
    assert sorted(r.CostInBillingCurrency for r in rows) == [5.0, 6.0, 10.0]
