"""Versions of charges and changes of daily totals add up to the table at any moment."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from costlake.jobs.history import add_exports, apply_changes, total_changes, versions_at
from costlake.jobs.line_items import line_items_as_of
from costlake.reports.monthly import daily_cost_of
from costlake.schema import EXPORT_COLUMN_NAMES, EXPORT_COLUMNS
from costlake.sinks.table import PartitionedTable

SCHEMA = ", ".join(["export_id long", "row_no int", "exported_at timestamp", "source_scope string",
                    *(f"{name} {kind}" for name, kind in EXPORT_COLUMNS)])
MOMENTS = [dt.datetime(2025, 2, day, 12) for day in range(1, 9)]
KEPT = [*EXPORT_COLUMN_NAMES, "_source_scope", "_cost_date"]


def made_up_lines(spark, seed: int, n: int = 500):
    """Few charges exported many times: repeats, restatements, other currencies and rows of the same moment."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        own = {"Date": dt.date(2025, 1, draw.randrange(1, 4)), "ResourceId": draw.choice(["r", "R", None]), "MeterId": "m",
               "SubscriptionId": draw.choice("xy"), "BillingCurrencyCode": draw.choice(["EUR", "EUR", "EUR", "USD"]),
               "CostInBillingCurrency": float(draw.choice([1, 1, 1, 2, -3])), "Tags": draw.choice([None, None, "{}"])}
        rows.append((i // 3, i % 3, draw.choice(MOMENTS), draw.choice(["s", "t"]), *(own.get(c) for c in EXPORT_COLUMN_NAMES)))
    return spark.createDataFrame(rows, SCHEMA)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_at_any_moment_are_the_table_at_that_moment(spark, scratch):
    lines = made_up_lines(spark, 1).cache()
    history = PartitionedTable(spark, f"{scratch}/history")
    # Late exports come after newer ones, and one part is added twice.
    parts = [lines.where(F.col("exported_at").isin(MOMENTS[k::3])) for k in (2, 0, 1, 0)]
    for part in parts:
        add_exports(history, part)
    versions = history.read().cache()
    for moment in [MOMENTS[0] - dt.timedelta(1), *MOMENTS, MOMENTS[-1] + dt.timedelta(1)]:
        assert bag(versions_at(versions, moment).select(*KEPT)) == bag(line_items_as_of(lines, moment).select(*KEPT))
    at_once = PartitionedTable(spark, f"{scratch}/at_once")
    add_exports(at_once, lines)
    assert bag(versions.drop("_seen")) == bag(at_once.read().select(*versions.drop("_seen").columns))
    charge = ["_cost_date", "ResourceId", "MeterId", "SubscriptionId", "_source_scope"]
    numbers = versions.groupBy(*charge).agg(F.sort_array(F.collect_list("version")).alias("v")).collect()
    assert all(r.v == list(range(1, len(r.v) + 1)) for r in numbers)


def test_changes_add_up_to_the_totals(spark, scratch):
    lines = made_up_lines(spark, 2).cache()
    changes = total_changes(lines).cache()
    key = ["_source_scope", "_cost_date", "Currency"]
    totals = PartitionedTable(spark, f"{scratch}/totals")
    for moment in MOMENTS:
        want = {tuple(r[c] for c in key): (r.PreTaxCost, r.line_items) for r in daily_cost_of(line_items_as_of(lines, moment)).collect()}
        added = (changes.where(F.col("exported_at") <= F.lit(moment)).groupBy(*key)
                 .agg(F.sum("cost_change").alias("cost"), F.sum("line_change").alias("lines")).collect())
        got = {tuple(r[c] for c in key): (r.cost, r.lines) for r in added}
        assert {k: v for k, v in got.items() if v[1]} == {k: (pytest.approx(v[0]), v[1]) for k, v in want.items()}
        # Booked twice, to no effect the second time.
        for _ in range(2 if moment == MOMENTS[3] else 1):
            apply_changes(totals, changes.where(F.col("exported_at") == F.lit(moment)))
    stored = {tuple(r[c] for c in key): (r.PreTaxCost, r.line_items) for r in totals.read().collect()}
    assert {k: v for k, v in stored.items() if v[1]} == {k: (pytest.approx(v[0]), v[1]) for k, v in want.items()}
    # Exports that repeat what is known change nothing.
    again = lines.withColumn("exported_at", F.col("exported_at") + F.expr("interval 1 minute"))
    assert total_changes(lines.union(again)).where("minute(exported_at) = 1").count() == 0
