"""The consolidated cost table and repriced models on made-up rows whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt

from costlake.reports.consolidated import consolidated
from costlake.reports.models import repriced_models
from tests.test_known_reports import GROUP, JAN, LINES, ROOT, S1, S2, line

DAYS = [JAN + dt.timedelta(days=k) for k in range(5)]
DAILY = "_source_scope string, _cost_date date, Currency string, PreTaxCost double, _ingestion_timestamp timestamp"
CATALOG = ("MeterId string, MeterCategory string, MeterSubCategory string, MeterName string, MeterRegion string, "
           "price_currency string, UnitOfMeasure string, unit_price double")


def test_each_day_takes_its_cost_from_one_source(spark):
    part = S1 + "/resourceGroups/a"
    lines = spark.createDataFrame([
        line(1, S1, "s1", "r1", DAYS[0], 10.0), line(2, ROOT, "s1", "r1", DAYS[0], 11.0),  # one charge, restated
        line(3, part, "s1", None, DAYS[0], -2.0, BillingCurrencyCode="EUR"),
        line(4, part, "s1", "r1", DAYS[1], 5.0), line(5, part, "s1", "r1", DAYS[2], 6.0), line(5, part, "s1", "r2", DAYS[2], 1.0),
        line(6, GROUP, "s1", "r1", DAYS[3], 7.0),
        line(7, GROUP, "s9", "r9", DAYS[0], 9.0),  # not below that group
    ], LINES)
    scopes = spark.createDataFrame([(S1, GROUP), (GROUP, ROOT), (ROOT, None), (S2, ROOT)], "scope_id string, parent_scope string")
    early, late = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 2)
    daily = spark.createDataFrame([
        (S1, DAYS[0], "USD", 99.0, late), (S1, DAYS[1], "USD", 5.5, late), (S1, DAYS[1], "USD", 5.25, late), (S1, DAYS[1], "USD", 8.0, early),
        (S1, DAYS[1], "EUR", None, early), (part, DAYS[2], "USD", 50.0, late), (S2, DAYS[4], None, 3.0, early), (GROUP, DAYS[4], "USD", 70.0, late),
    ], DAILY)
    assert sorted(map(tuple, consolidated(lines, scopes, daily).collect()), key=repr) == sorted([
        ("s1", DAYS[0], "USD", "lines", 11.0, 1), ("s1", DAYS[0], "EUR", "lines", -2.0, 1),
        ("s1", DAYS[1], "USD", "service", 5.5, None), ("s1", DAYS[1], "EUR", "service", None, None),
        ("s1", DAYS[2], "USD", "partial", 7.0, 2), ("s1", DAYS[3], "USD", "lines", 7.0, 1),
        ("s2", DAYS[4], None, "service", 3.0, None), ("s9", DAYS[0], "USD", "partial", 9.0, 1),
    ], key=repr)


def test_models_are_repriced_where_another_offers_the_same_use(spark):
    unit = "1K Tokens"
    catalog = spark.createDataFrame([
        ("a-in", "AI", "A", "in", None, "USD", unit, 2.0), ("a-out", "AI", "A", "out", None, "USD", unit, 4.0),
        ("b-in", "AI", "B", "in", None, "USD", unit, 1.0), ("b-in2", "AI", "B", "in", None, "USD", unit, 0.5),
        ("c-in", "AI", "C", "in", "EU", "USD", unit, 0.1), ("d-in", "ML", "D", "in", None, "USD", unit, 0.1),
        ("e-in", "AI", "E", "in", None, "USD", "1 Hour", 0.1),
    ], CATALOG)
    used = [("s", JAN, "a-in", "Usage", 3.0), ("s", JAN, "a-in", "Usage", 1.0), ("s", JAN, "a-out", "Usage", 5.0), ("s", JAN, "b-in", "Usage", 2.0),
            ("s", JAN, "a-in", "Refund", 9.0), ("s", JAN, "a-in", "Usage", None), ("s", JAN, "c-in", "Usage", 2.0), ("s", JAN, "other", "Usage", 2.0)]
    items = spark.createDataFrame(used, "_source_scope string, month date, MeterId string, ChargeType string, Quantity double")
    assert sorted(map(tuple, repriced_models(items, catalog).collect())) == [
        ("s", JAN, "AI", "A", "B", "USD", 4000.0, 8.0, 2.0, 6.0, 5000.0),
        ("s", JAN, "AI", "B", "A", "USD", 2000.0, 2.0, 4.0, -2.0, 0.0),
    ]
