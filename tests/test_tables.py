"""Partitioned tables: batch-order laws, idempotent merges, maintenance and statistics."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from costlake.jobs.line_items import current_line_items, load_export_batch
from costlake.schema import EXPORT_COLUMN_NAMES, LINE_ITEM_KEY
from costlake.sinks.fs import data_files
from costlake.sinks.table import PartitionedTable
from costlake.sources.tables import read_table

CHECKED = [c for c in EXPORT_COLUMN_NAMES] + ["_source_scope", "_source_scope_name", "_cost_date"]
LOADED_AT = dt.datetime(2026, 2, 1, 0, 0, 0)


def bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_batches_in_export_order_give_the_keep_last_table(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "usage_lines")
    table = PartitionedTable(spark, os.path.join(scratch, "items"))
    months = [r[0] for r in lines.select(F.trunc(F.to_date("exported_at"), "month").alias("m"))
              .distinct().orderBy("m").collect()]
    for m in months[:4]:
        load_export_batch(table, lines.where(F.trunc(F.to_date("exported_at"), "month") == F.lit(m)), LOADED_AT)
    rest = lines.where(F.trunc(F.to_date("exported_at"), "month") > F.lit(months[3]))
    load_export_batch(table, rest, LOADED_AT)
    expected = current_line_items(lines, LOADED_AT)
    assert bag(table.read(), CHECKED) == bag(expected, CHECKED)
    # Loading a batch again changes nothing.
    again = load_export_batch(table, rest, LOADED_AT)
    assert bag(table.read(), CHECKED) == bag(expected, CHECKED)
    assert again.dropped_rows == again.incoming_rows - again.kept_rows


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    schema = "k string, v int, _cost_date date"
    table = PartitionedTable(spark, os.path.join(scratch, "t"))
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    table.upsert(spark.createDataFrame([("a", 1, d1), (None, 2, d1), ("b", 3, d2)], schema), ["k", "_cost_date"])
    d2_dir = os.path.join(scratch, "t", "_cost_date=2025-01-02")
    before = sorted(os.listdir(d2_dir))
    batch = spark.createDataFrame([("a", 10, d1), (None, 20, d1), ("c", 30, d1)], schema)
    table.upsert(batch, ["k", "_cost_date"])
    table.upsert(batch, ["k", "_cost_date"])
    assert sorted(os.listdir(d2_dir)) == before
    assert bag(table.read(), ["k", "v"]) == sorted([("a", 10), (None, 20), ("c", 30), ("b", 3)], key=repr)


def test_append_doubles_and_absent_table_is_handled(spark, scratch):
    schema = "k string, _cost_date date"
    table = PartitionedTable(spark, os.path.join(scratch, "a"))
    assert table.stats().first()["exists"] is False
    assert table.compact() is False and table.zorder(["k"]) is False
    df = spark.createDataFrame([("a", dt.date(2025, 1, 1)), ("b", None)], schema)
    table.append(df)
    table.append(df)
    assert table.read().count() == 4
    s = table.stats("k").first()
    assert (s["exists"], s["rows"], s["dates"]) == (True, 4, 2)
    assert s["min_date"] == s["max_date"] == dt.date(2025, 1, 1)


def test_compaction_and_zorder_keep_rows_and_narrow_files(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "usage_lines")
    table = PartitionedTable(spark, os.path.join(scratch, "m"))
    items = current_line_items(lines, LOADED_AT)
    # Two appends leave two files in most date folders.
    for half in (F.xxhash64("ResourceId") % 2 == 0, F.xxhash64("ResourceId") % 2 != 0):
        table.append(items.where(half))
    before_rows = bag(table.read(), CHECKED)
    before_files = sum(table.file_count_by_partition().values())
    assert table.compact()
    assert bag(table.read(), CHECKED) == before_rows
    after = table.file_count_by_partition()
    assert sum(after.values()) < before_files and max(after.values()) == 1
    files = set(data_files(spark, table.path))
    assert table.compact() and set(data_files(spark, table.path)) == files
    assert table.zorder(["SubscriptionId", "ResourceGroup", "ServiceName"], target_file_rows=50)
    assert bag(table.read(), CHECKED) == before_rows
    files = spark.read.parquet(table.path).withColumn("f", F.input_file_name())
    spans = files.groupBy("_cost_date", "f").agg(F.count_distinct("SubscriptionId").alias("n"))
    per_date = files.groupBy("_cost_date").agg(F.count_distinct("SubscriptionId").alias("total"))
    narrowed = spans.join(per_date, "_cost_date").where("total > 3").agg(F.avg(F.col("n") / F.col("total"))).first()[0]
    assert narrowed is None or narrowed < 1.0


def test_compacting_again_changes_no_file(spark, scratch):
    table = PartitionedTable(spark, os.path.join(scratch, "m"))
    for k in range(12):
        table.append(spark.range(k * 900, k * 900 + 900).selectExpr("id % 7 AS v", "DATE'2025-01-01' AS _cost_date"))
    size = max(bytes_ for _, bytes_ in data_files(spark, table.path))
    assert table.compact(target_file_bytes=2 * size)
    files = set(data_files(spark, table.path))
    assert len(files) < 12 and table.read().count() == 10_800
    assert table.compact(target_file_bytes=2 * size) and set(data_files(spark, table.path)) == files


def test_clustered_files_hold_narrow_ranges(spark, scratch):
    table = PartitionedTable(spark, os.path.join(scratch, "z"))
    rows = spark.range(12_800).selectExpr("concat('s', id % 16) AS a", "concat('g', id DIV 16 % 16) AS b", "DATE'2025-01-01' AS _cost_date")
    table.append(rows.repartition(16))

    def values_per_file(column: str) -> list[int]:
        files = table.read().groupBy(F.col("_metadata.file_path")).agg(F.count_distinct(column).alias("n")).collect()
        assert len(files) > 8
        return [r.n for r in files]

    assert table.zorder(["a", "b"], target_file_rows=800)
    for column in "ab":  # 16 files hold about 4 x 4 values each instead of 16 x 16
        assert sum(values_per_file(column)) / len(values_per_file(column)) <= 7


def test_line_item_key_is_null_safe_and_case_exact(spark):
    schema = ("export_id bigint, row_no int, exported_at timestamp, source_scope string, ResourceId string, "
              "Date date, CostInBillingCurrency double")
    t1, t2 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    d = dt.date(2025, 1, 1)
    rows = [(1, 1, t1, "s", None, d, 1.0), (2, 1, t2, "s", None, d, 2.0),
            (2, 2, t2, "s", "R", d, 3.0), (2, 3, t2, "s", "r", d, 4.0), (2, 4, t2, "s", "r", d, 5.0)]
    df = spark.createDataFrame(rows, schema)
    for c in EXPORT_COLUMN_NAMES:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    got = bag(current_line_items(df), ["ResourceId", "CostInBillingCurrency"])
    assert got == sorted([(None, 2.0), ("R", 3.0), ("r", 5.0)], key=repr)
    assert set(LINE_ITEM_KEY) <= set(current_line_items(df).columns)
