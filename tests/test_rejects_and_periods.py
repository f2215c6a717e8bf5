"""Records that a file load leaves out, rolling distinct counts, and differences between tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from costlake.jobs.line_items import load_export_files
from costlake.jobs.rejects import load_rejects
from costlake.operators.difference import row_differences
from costlake.reports.periods import daily_summaries, resources_between, rolling_resources
from costlake.sinks.table import PartitionedTable
from costlake.sources.exports import export_records
from costlake.sources.tables import read_table

FILES = "file_id long, file_name string, scope string, period_label string, written_at timestamp, csv_text string"


def test_reasons_of_known_records(spark):
    head = "ResourceId,Date,CostInBillingCurrency,Quantity\n"
    at = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    files = [(1, "f", "s", "2025-01-05", at[0], head + "r,2025-01-01,1,1\nr,2025-01-01,2,1\nq,oops,x,1\np,,3,1\n"),
             (2, "f", "s", "2025-01", at[1], head + "r,01/01/2025,5,1\np,,7,1\n"), (3, "f", "s", "2025-01", at[2], head)]
    got = sorted(map(tuple, load_rejects(spark.createDataFrame(files, FILES)).collect()), key=repr)
    assert got == [(1, 1, "superseded", None, 2, 1, 1.0), (1, 2, "superseded", None, 2, 1, 2.0),
                   (1, 3, "bad_value", ["CostInBillingCurrency", "Date"], None, None, None),
                   (2, 2, "no_cost_date", None, None, None, 7.0), (3, None, "empty_file", None, None, None, None)]


def test_every_record_is_loaded_or_listed(spark, sf0001, scratch):
    files = read_table(spark, sf0001, "line_export_files")
    table = PartitionedTable(spark, f"{scratch}/items")
    load_export_files(table, files)
    kept = table.read().select(F.col("_export_id").alias("file_id"), F.col("_row_no").alias("record_no"))
    listed = load_rejects(files).where("record_no IS NOT NULL").select("file_id", "record_no")
    every = export_records(files).select("file_id", "record_no")
    assert Counter(map(tuple, kept.union(listed).collect())) == Counter(map(tuple, every.collect()))


def test_rolling_distinct_resources(spark):
    draw = random.Random(3)
    start = dt.date(2025, 1, 1)
    rows = [(draw.choice("ab"), start + dt.timedelta(draw.choice([*range(20), 70, 71])), draw.choice([None, f"R{draw.randrange(900)}", f"r{draw.randrange(900)}"]))
            for _ in range(4000)]
    summaries = daily_summaries(spark.createDataFrame(rows, "_source_scope string, _cost_date date, ResourceId string")).cache()
    by_day = defaultdict(list)
    for scope, day, resource in rows:
        by_day[scope, day].append(resource)
    got = rolling_resources(summaries).collect()
    assert len(got) == 2 * 72
    for r in got:
        period = [x for k in range(30) for x in by_day.get((r._source_scope, r.period_end - dt.timedelta(k)), [])]
        exact = len({x.lower() for x in period if x})
        assert r.line_items == len(period) and abs(r.resources_est - exact) <= 0.05 * exact
    assert {r.line_items for r in resources_between(summaries, start, start).collect()} == {len(by_day[s, start]) for s in "ab"}


def test_differences_are_found_whatever_they_are(spark):
    day = dt.date(2025, 1, 1)
    rows = [(day + dt.timedelta(i % 5), i, None if i % 7 else "x", 1.5 * i) for i in range(2000)] + [(None, 1, "n", 0.0)] * 2
    other = [r for r in rows if r[1] != 12]                        # one row less
    other[100] = (*other[100][:3], -1.0)                           # a changed one
    other += [(day, 5000, None, 0.0), (None, 1, "n", 0.0)]         # a new one, and a repeated one
    shape = "_cost_date date, id long, name string, cost double"
    left, right = spark.createDataFrame(rows, shape), spark.createDataFrame(other[::-1], shape)
    more, less = Counter(rows), Counter(other)
    want = Counter({(*r, "left", n): 1 for r, n in (more - less).items()}) + Counter({(*r, "right", n): 1 for r, n in (less - more).items()})
    assert Counter(map(tuple, row_differences(left, right, ["id"]).collect())) == want and len(want) == 5
    assert row_differences(left, left, ["id"]).count() == 0
