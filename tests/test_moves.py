"""How often jobs over line items move whole rows between tasks."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.jobs.history import add_exports
from costlake.jobs.line_items import changes_between, latest_by_date, latest_export_rows, load_export_batch
from costlake.operators import layout
from costlake.reports import clusters, quality
from costlake.reports.quality import duplicate_lines
from costlake.schema import EXPORT_COLUMNS
from costlake.sinks.table import PartitionedTable
from costlake.sources.tables import read_table


def export_rows(spark) -> DataFrame:
    """Made-up export rows: 20 charges on 4 days, each exported three times and once more as a copy."""
    charge = F.col("id") % 20
    own = {"Date": F.date_add(F.lit(dt.date(2025, 1, 1)), (charge % 4).cast("int")), "ResourceId": charge.cast("string"),
           "MeterId": charge.cast("string"), "SubscriptionId": charge.cast("string"),
           "CostInBillingCurrency": F.when(charge < 5, F.col("id") % 60).otherwise(1).cast("double")}
    return spark.range(80).select(
        *[own.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in EXPORT_COLUMNS], charge.cast("string").alias("source_scope"),
        F.timestamp_seconds(F.floor(F.col("id") % 60 / 20) * 3600).alias("exported_at"),
        F.floor(F.col("id") % 60 / 20).alias("export_id"), charge.alias("row_no"))


def moves(df: DataFrame) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_latest_rows_lie_by_date_after_one_move(spark):
    rows = export_rows(spark)
    found = latest_by_date(rows)
    assert moves(found) == 2  # the rows, and the number of rows of each date
    assert sorted(found.collect(), key=repr) == sorted(latest_export_rows(rows).collect(), key=repr)
    parts = found.select("Date", F.spark_partition_id().alias("part")).distinct().collect()
    assert len(parts) == len({r["Date"] for r in parts}) == 4


def test_alike_rows_move_side_by_side(spark):
    plan = latest_by_date(export_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(Date#\d+, _share[^\n]*\n[^\n]*Sort \[Date#\d+ ASC NULLS FIRST, source_scope", plan)


def test_a_change_feed_moves_its_rows_once(spark):
    start = dt.datetime(1970, 1, 1)
    found = changes_between(export_rows(spark), start, start + dt.timedelta(hours=1))
    assert moves(found) == 1
    assert sorted((r["ResourceId"], r["change"], r["old_cost"], r["new_cost"]) for r in found.collect()) == [
        (str(k), "update", float(k), float(20 + k)) for k in range(5)]


def test_a_first_batch_may_be_empty(spark, scratch):
    load = load_export_batch(PartitionedTable(spark, f"{scratch}/items"), export_rows(spark).where("row_no < 0"))
    assert (load.incoming_rows, load.kept_rows, load.touched_dates) == (0, 0, [])


def test_a_duplicate_report_moves_its_rows_once(spark):
    found = duplicate_lines(export_rows(spark))
    assert moves(found) == 1
    assert sorted((int(r["ResourceId"]), r["rows"], r["distinct_rows"], r["exports"], r["costs"], r["kept_export_id"])
                  for r in found.collect()) == [(k, 4, 3, 3, 3 if k < 5 else 1, 2) for k in range(20)]


def test_exports_added_to_a_history_move_once(spark, scratch, monkeypatch):
    history = PartitionedTable(spark, f"{scratch}/history")
    add_exports(history, export_rows(spark).where("export_id < 2"))
    found = []
    update = PartitionedTable.update

    def watched(table, batch, combine, **how):
        return update(table, batch, lambda *sides: found.append(combine(*sides)) or found[-1], **how)

    monkeypatch.setattr(PartitionedTable, "update", watched)
    add_exports(history, export_rows(spark).where("export_id = 2"))
    assert moves(found[0]) == 2  # the rows, and the number of rows of each date
    assert history.read().count() == 20 + 2 * 5


def test_usage_clusters_look_at_the_costs_twice(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def cost(k):
        seen.add(1)
        return float(k)

    items = export_rows(spark).select("ResourceId", F.col("Date").alias("_cost_date"), cost("row_no").alias("CostInBillingCurrency"))
    monkeypatch.setattr(clusters, "line_items", lambda *_: items)
    assert clusters.resource_usage_clusters(spark, "").count() == 19  # one resource costs nothing
    assert seen.value == 160  # for the clusters, and for the result


def test_a_task_reads_a_small_share_of_a_table(spark, scratch):
    export_rows(spark).write.parquet(f"{scratch}/usage_lines.parquet")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for given, used in (("128m", str(16 << 20)), ("1m", "1m")):
            spark.conf.set(key, given)
            assert read_table(spark, scratch, "usage_lines").count() == 80
            assert spark.conf.get(key) == used
    finally:
        spark.conf.set(key, before)


def test_many_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "SHARE_ROWS", 2)
    rows = export_rows(spark)
    found = latest_by_date(rows)
    assert found.rdd.getNumPartitions() == 80
    assert sorted(found.collect(), key=repr) == sorted(latest_export_rows(rows).collect(), key=repr)


def test_tasks_follow_the_rows_however_small_they_compress(spark, monkeypatch):
    monkeypatch.setattr(layout, "SHARE_ROWS", 20)
    assert latest_by_date(export_rows(spark)).rdd.getNumPartitions() == 8


def test_tag_keys_are_counted_without_telling_items_apart_again(spark, monkeypatch):
    texts = ['{"Team": "a", "team ": "B"}', '{"team": "b"}', '{"team": ""}', '{"env": null}', "{}", "no tags", None]  # made up for the test
    items = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "ResourceId string, Tags string").select(
        "Tags", "ResourceId", *[F.lit(None).cast("string").alias(c) for c in quality.LINE_ITEM_KEY if c != "ResourceId"])
    monkeypatch.setattr(quality, "line_items", lambda *_: items)
    found = quality.tag_key_inventory(spark, "")
    assert "ResourceId" not in found._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
    assert sorted(map(tuple, found.collect())) == [
        ("env", 1, ["env"], 0, None), ("team", 3, ["Team", "team", "team "], 2, "a")]
