"""The line-item cost table: exported charges, latest row per charge key.

Exports repeat whole rows (an export loaded twice), restate charges in later
exports and overlap across scopes. The table keeps, per key (cost date,
resource, meter, subscription, source scope; NULLs equal, case exact), the
row latest by export time, export id and row number. A charge exported for
two scopes stays twice, once per scope.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import scope_name
from costlake.operators.dedup import keep_last, null_safe_on
from costlake.operators.difference import row_differences
from costlake.operators.layout import date_sizes, dealt_by_date
from costlake.schema import (EXPORT_COLUMN_NAMES, EXPORT_ROW_KEY, EXPORT_ROW_ORDER,
                             LINE_ITEM_COLUMNS, LINE_ITEM_KEY, PARTITION_COLUMN)
from costlake.session import new_path
from costlake.sinks.fs import delete_own
from costlake.sinks.table import PartitionedTable
from costlake.sources.exports import export_records
from costlake.sources.tables import read_table


def latest_export_rows(usage_lines: DataFrame) -> DataFrame:
    """One export row per charge key: the latest by exported_at, export_id, row_no."""
    return keep_last(usage_lines, EXPORT_ROW_KEY, EXPORT_ROW_ORDER)


def with_lineage(rows: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Export rows as line-item table rows: 41 columns plus lineage, in table order."""
    ts = F.lit(loaded_at) if loaded_at is not None else F.current_timestamp()
    return rows.select(*EXPORT_COLUMN_NAMES, *_lineage(ts))


def _lineage(ts: Column, cost_date: str = "Date") -> list[Column]:
    return [F.col("source_scope").alias("_source_scope"),
            scope_name("source_scope").alias("_source_scope_name"),
            ts.cast("timestamp").alias("_ingestion_timestamp"),
            F.to_date(ts.cast("timestamp")).alias("_ingestion_date"),
            F.col(cost_date).alias("_cost_date")]


# The order columns as the table stores them, so that a later merge can tell which row is newer.
STORED_ORDER = ["_exported_at", "_export_id", "_row_no"]


def with_order(rows: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Export rows as stored table rows: line-item columns and the order columns."""
    wanted = dict(zip(STORED_ORDER, EXPORT_ROW_ORDER))
    ts = F.lit(loaded_at) if loaded_at is not None else F.current_timestamp()
    return rows.select(*EXPORT_COLUMN_NAMES, *_lineage(ts), *[F.col(c).alias(n) for n, c in wanted.items()])


def current_line_items(usage_lines: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The line-item table as a plan over the export rows (no write)."""
    return with_lineage(latest_export_rows(usage_lines), loaded_at)


@dataclass
class BatchLoad:
    """Outcome of loading one batch of export rows into the line-item table."""
    incoming_rows: int
    kept_rows: int
    dropped_rows: int
    touched_dates: list


def load_export_batch(table: PartitionedTable, batch: DataFrame,
                      loaded_at: dt.datetime | None = None) -> BatchLoad:
    """Merge one batch of export rows into the table.

    Repeated and superseded rows are dropped before the merge (and counted);
    matched keys are replaced whole; only the batch's dates are rewritten;
    the table is created when absent. The table stores what decides which row is
    newer, so batches may come in any order and more than once.
    """
    incoming = Observation("incoming")
    rows = batch.select(*EXPORT_ROW_ORDER, "source_scope", *EXPORT_COLUMN_NAMES)
    if table.exists() or rows.isEmpty():
        rows = rows.observe(incoming, F.count(F.lit(1)).alias("n"))
        return _merged(table, with_order(latest_export_rows(rows), loaded_at), incoming)
    kept = Observation("kept")
    latest = latest_by_date(rows, incoming).observe(kept, F.count(F.lit(1)).alias("n"))
    table.create(with_order(latest, loaded_at), laid_out=True)
    n, left = int(incoming.get["n"] or 0), int(kept.get["n"] or 0)
    return BatchLoad(n, left, n - left, table.dates() if left else [])


def latest_by_date(rows: DataFrame, incoming: Observation | None = None) -> DataFrame:
    """``latest_export_rows`` with each date's rows in one task, or, where they are many, in several by charge.

    The rows so move once, both to find the latest ones and to be written by date. ``incoming`` gets their number, n.
    """
    sizes = date_sizes(rows, "Date")
    if incoming is not None:
        rows = rows.observe(incoming, F.count(F.lit(1)).alias("n"))
    dealt = dealt_by_date(rows, sizes, "Date", EXPORT_ROW_KEY)
    return keep_last(dealt, [*EXPORT_ROW_KEY, "_share"], EXPORT_ROW_ORDER).drop("_share")


def _merged(table: PartitionedTable, latest: DataFrame, incoming: Observation) -> BatchLoad:
    """Store the batch's latest rows, count them, and merge them into the table."""
    spark = latest.sparkSession
    staged = new_path(spark, "batch")
    latest.write.parquet(staged)
    rows = spark.read.parquet(staged)
    kept, n = rows.count(), int(incoming.get["n"] or 0)
    dates = table.upsert(rows, LINE_ITEM_KEY, STORED_ORDER)
    delete_own(spark, staged)
    return BatchLoad(n, kept, n - kept, dates)


def export_file_lines(files: DataFrame) -> DataFrame:
    """Typed records of export files with their scope, cost date and order (file time, file id, record).

    The cost date is the record's Date, or else the day the file's period label names; it may be NULL.
    """
    records = export_records(files, ("scope", "written_at", "period_label")).where(F.size("_bad_columns") == 0)
    label_day = F.when(F.col("period_label").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("period_label", "yyyy-MM-dd"))
    return records.select(*EXPORT_COLUMN_NAMES, F.col("scope").alias("source_scope"), F.coalesce("Date", label_day).alias("_day"),
                          F.col("written_at").alias("exported_at"), F.col("file_id").alias("export_id"),
                          F.col("record_no").alias("row_no"))


def load_export_files(table: PartitionedTable, files: DataFrame, loaded_at: dt.datetime | None = None) -> BatchLoad:
    """Merge the records of CSV export files into the line-item table, latest record of each charge first.

    Records that fail typing are quarantined (see ``quarantined_records``), records without any cost date are left out;
    dropped_rows counts the latter with the superseded ones.
    """
    incoming = Observation("incoming")
    lines = export_file_lines(files).observe(incoming, F.count(F.lit(1)).alias("n"))
    ts = F.lit(loaded_at) if loaded_at is not None else F.current_timestamp()
    rows = lines.where(F.col("_day").isNotNull()).select(
        *EXPORT_COLUMN_NAMES, *_lineage(ts, "_day"), *[F.col(c).alias(n) for n, c in zip(STORED_ORDER, EXPORT_ROW_ORDER)])
    return _merged(table, keep_last(rows, LINE_ITEM_KEY, STORED_ORDER), incoming)


def export_file_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every CSV export file of ``folder`` into a new line-item table and read it back."""
    table = PartitionedTable(spark, new_path(spark, "file_line_items"))
    load_export_files(table, read_table(spark, folder, "export_files"), dt.datetime.now(dt.timezone.utc))
    return table.read().select(*LINE_ITEM_COLUMNS)


def files_against_lines(files: DataFrame, usage_lines: DataFrame) -> DataFrame:
    """Charges of export files beside the current line items of the same scopes and days.

    status is match, changed, file_only or line_only. A file covers the day of its label even without records.
    """
    key = ["_source_scope", "_cost_date", "ResourceId", "MeterId", "SubscriptionId"]
    order = ["exported_at", "export_id", "row_no"]
    ours = keep_last(export_file_lines(files).withColumnRenamed("source_scope", "_source_scope")
                     .withColumn("_cost_date", F.col("Date")), key, order).select(
        *key, F.col("CostInBillingCurrency").alias("file_cost"), F.lit(True).alias("in_file"))
    label = F.when(F.col("period_label").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("period_label", "yyyy-MM-dd"))
    covered = (ours.select("_source_scope", "_cost_date")
               .union(files.select("scope", label).where(label.isNotNull())).distinct())
    lines = current_line_items(usage_lines).select(*key, F.col("CostInBillingCurrency").alias("line_cost"), F.lit(True).alias("in_lines"))
    theirs = lines.join(covered, null_safe_on(lines, covered, key[:2]), "left_semi")
    both = ours.join(theirs, null_safe_on(ours, theirs, key), "full")
    status = (F.when(F.isnull("in_lines"), "file_only").when(F.isnull("in_file"), "line_only")
              .when(F.col("file_cost").eqNullSafe(F.col("line_cost")), "match").otherwise("changed"))
    return both.select(*[F.when(F.col("in_file"), ours[c]).otherwise(theirs[c]).alias(c) for c in key],
                       "file_cost", "line_cost", (F.col("file_cost") - F.col("line_cost")).alias("diff"), status.alias("status"))


def export_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Charges of CSV export files compared with the current line items."""
    return files_against_lines(read_table(spark, folder, "line_export_files"), read_table(spark, folder, "usage_lines"))


def line_item_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every export row of ``folder`` into a new line-item table and read it back."""
    lines = read_table(spark, folder, "usage_lines")
    table = PartitionedTable(spark, new_path(spark, "line_items"))
    load_export_batch(table, lines, dt.datetime.now(dt.timezone.utc))
    return table.read().select(*LINE_ITEM_COLUMNS)


def line_items_as_of(usage_lines: DataFrame, moment) -> DataFrame:
    """The line-item table as it stood at ``moment``: exports delivered by then."""
    return current_line_items(usage_lines.where(F.col("exported_at") <= F.lit(moment)))


def _export_span(usage_lines: DataFrame):
    r = usage_lines.agg(F.min("exported_at").alias("lo"), F.max("exported_at").alias("hi")).first()
    return r["lo"], r["hi"]


def default_as_of_moment(usage_lines: DataFrame):
    """Half way between the first and the last export."""
    lo, hi = _export_span(usage_lines)
    return lo + (hi - lo) / 2


def cost_as_of(spark: SparkSession, folder: str, moment=None) -> DataFrame:
    """Line items as of ``moment`` (default: half way through the export history)."""
    lines = read_table(spark, folder, "usage_lines")
    t = moment if moment is not None else default_as_of_moment(lines)
    return line_items_as_of(lines, t).select(*LINE_ITEM_COLUMNS)


def changes_between(usage_lines: DataFrame, t1, t2) -> DataFrame:
    """Keys inserted or updated between ``t1`` and ``t2`` (a change feed).

    Keys never disappear, so only inserts (absent at t1) and updates (kept row
    differs in an export column) are listed.
    """
    rows = usage_lines.where(F.col("exported_at") <= F.lit(t2)).select(
        *EXPORT_COLUMN_NAMES, "source_scope", *EXPORT_ROW_ORDER, (F.col("exported_at") > F.lit(t1)).alias("_late"))
    # One move of the rows serves both windows: a charge's latest row by t1, and its latest after.
    latest = keep_last(rows.repartition(*EXPORT_ROW_KEY), [*EXPORT_ROW_KEY, "_late"], EXPORT_ROW_ORDER)
    content = F.struct(*EXPORT_COLUMN_NAMES)
    before = F.lag(content).over(Window.partitionBy(*EXPORT_ROW_KEY).orderBy("_late"))
    return (latest.withColumn("_before", before).where(F.col("_late") & ~content.eqNullSafe(F.col("_before")))
            .select(F.col("Date").alias("_cost_date"), "ResourceId", "MeterId", "SubscriptionId",
                    F.col("source_scope").alias("_source_scope"),
                    F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change"),
                    F.col("_before.CostInBillingCurrency").alias("old_cost"),
                    F.col("CostInBillingCurrency").alias("new_cost"), "exported_at"))


def change_feed(spark: SparkSession, folder: str, t1=None, t2=None) -> DataFrame:
    """Change feed between two moments (default: mid-history through the last export)."""
    lines = read_table(spark, folder, "usage_lines")
    if t1 is None or t2 is None:
        lo, hi = _export_span(lines)
        t1 = t1 if t1 is not None else lo + (hi - lo) / 2
        t2 = t2 if t2 is not None else hi
    return changes_between(lines, t1, t2)


def scope_period_slice_of(items: DataFrame, scopes: list[str], start, end) -> DataFrame:
    """Current line items of the given scopes over [start, end], as a request restricts them."""
    wanted = sorted(set(scopes))
    return (items.where(F.col("_source_scope").isin(wanted)
                        & F.col(PARTITION_COLUMN).between(F.lit(start), F.lit(end)))
            .select("_source_scope", "_cost_date", "ResourceId", "MeterId", "SubscriptionId",
                    "CostInBillingCurrency", "BillingCurrencyCode"))


def scope_period_slice(spark: SparkSession, folder: str, scopes: list[str] | None = None,
                       start=None, end=None) -> DataFrame:
    """Slice of current line items; by default the scopes and range of the latest range run."""
    lines = read_table(spark, folder, "usage_lines")
    if scopes is None or start is None or end is None:
        from costlake.plans.requests import latest_range_request
        scopes, start, end = latest_range_request(read_table(spark, folder, "load_runs"))
    return scope_period_slice_of(current_line_items(lines), scopes, start, end)


# -- table statistics and maintenance -----------------------------------------

def _loaded_table(spark: SparkSession, folder: str) -> PartitionedTable:
    lines = read_table(spark, folder, "usage_lines")
    table = PartitionedTable(spark, new_path(spark, "line_items"))
    load_export_batch(table, lines, dt.datetime.now(dt.timezone.utc))
    return table


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Existence, rows, cost dates and date span of a freshly loaded line-item table."""
    return _loaded_table(spark, folder).stats()


def distinct_scope_names_of(items: DataFrame) -> DataFrame:
    """Each distinct scope name (NULL included) with the number of scopes carrying it."""
    return items.groupBy("_source_scope_name").agg(F.count_distinct("_source_scope").alias("scopes"))


def distinct_scope_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each scope name in the line items (NULL included) with how many scopes carry it."""
    return distinct_scope_names_of(current_line_items(read_table(spark, folder, "usage_lines")))


def _appended_table(spark: SparkSession, folder: str, parts: int = 3) -> PartitionedTable:
    """The line-item table built by appends that each add files of their own to most cost dates."""
    items = with_lineage(latest_by_date(read_table(spark, folder, "usage_lines")), dt.datetime.now(dt.timezone.utc))
    table = PartitionedTable(spark, new_path(spark, "line_items"))
    for k in range(parts):
        table.append(items.where(F.pmod(F.xxhash64("ResourceId", "MeterId"), F.lit(parts)) == k), laid_out=True)
    return table


def table_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports by several appends, compact the table, and return its rows."""
    table = _appended_table(spark, folder)
    table.compact()
    return table.read().select(*LINE_ITEM_COLUMNS)


def table_zorder(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports, cluster on subscription, resource group and service, return the rows."""
    table = _loaded_table(spark, folder)
    size = table.read().agg(F.count("*").alias("rows"), F.count_distinct("_cost_date").alias("dates")).first()
    # About four files for an average date, none above a million rows.
    per_file = max(1, min(1_000_000, size["rows"] // (4 * max(1, size["dates"]))))
    table.zorder(["SubscriptionId", "ResourceGroup", "ServiceName"], target_file_rows=per_file)
    return table.read().select(*LINE_ITEM_COLUMNS)


def table_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in which the line-item table differs from how it stood half way through the export history.

    Both states are written as tables of their own first, as two stored copies would be.
    """
    lines = read_table(spark, folder, "usage_lines")
    columns = [c for c in LINE_ITEM_COLUMNS if not c.startswith("_ingestion")]
    copies = []
    early = lines.where(F.col("exported_at") <= F.lit(default_as_of_moment(lines)))
    for name, rows in (("then", early), ("now", lines)):
        copies.append(PartitionedTable(spark, new_path(spark, name)))
        copies[-1].create(with_lineage(latest_by_date(rows)).select(*columns), laid_out=True)
    return row_differences(copies[0].read(), copies[1].read(), LINE_ITEM_KEY)
