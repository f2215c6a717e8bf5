"""How charges and daily totals changed from export to export.

An export delivers a charge as it stands at that moment. Of the rows that one moment's exports hold for a charge, the
last by export id and row number counts; this module calls it a sighting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import money_sum
from costlake.operators.dedup import keep_last
from costlake.operators.layout import date_sizes, dealt_by_date
from costlake.schema import DAILY_KEY, EXPORT_COLUMN_NAMES, EXPORT_ROW_ORDER, LINE_ITEM_KEY, PARTITION_COLUMN
from costlake.session import new_path
from costlake.sinks.table import PartitionedTable
from costlake.sources.tables import read_table

VERSION_COLUMNS = [*EXPORT_COLUMN_NAMES, "_source_scope", PARTITION_COLUMN, "version", "valid_from", "valid_to"]


def sightings(usage_lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per charge and export time: the given export columns, the charge's key and the order columns."""
    return _last_per_moment(_keyed(usage_lines, columns), LINE_ITEM_KEY)


def _keyed(usage_lines: DataFrame, columns: list[str]) -> DataFrame:
    return usage_lines.select(*columns, F.col("source_scope").alias("_source_scope"), F.col("Date").alias(PARTITION_COLUMN),
                              *EXPORT_ROW_ORDER)


def _last_per_moment(rows: DataFrame, charge: list[str]) -> DataFrame:
    return keep_last(rows, [*charge, "exported_at"], ["export_id", "row_no"])


# -- versions of charges ---------------------------------------------------------

def versions_of(seen: DataFrame, key: list[str] = LINE_ITEM_KEY) -> DataFrame:
    """The versions of every charge, told apart by ``key``, from its sightings.

    A sighting starts a version unless all its export columns equal those of the sighting before. ``_seen`` keeps the
    order columns of a version's sightings, from which ``seen_again`` restores them.
    """
    charge = Window.partitionBy(*key).orderBy("exported_at")
    content = F.struct(*EXPORT_COLUMN_NAMES)
    starts = F.when(content.eqNullSafe(F.lag(content).over(charge)), 0).otherwise(1)
    version = Window.partitionBy(*key, "version")
    return (seen.withColumn("_starts", starts).withColumn("version", F.sum("_starts").over(charge).cast("int"))
            .withColumn("_seen", F.collect_list(F.struct(*EXPORT_ROW_ORDER)).over(version))
            .where("_starts = 1")
            .select("*", F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(charge).alias("valid_to"))
            .select(*VERSION_COLUMNS, "_seen"))


def seen_again(versions: DataFrame) -> DataFrame:
    """The sightings that stored versions were made of."""
    rows = versions.select(*EXPORT_COLUMN_NAMES, "_source_scope", PARTITION_COLUMN, F.explode("_seen").alias("_s"))
    return rows.select(*[c for c in rows.columns if c != "_s"], *[F.col(f"_s.{c}") for c in EXPORT_ROW_ORDER])


def add_exports(history: PartitionedTable, usage_lines: DataFrame) -> list:
    """Add export rows to a stored history of versions; returns the cost dates that were rewritten.

    The history is the same in whatever order exports are added, late ones included, and adding an export again changes
    nothing.
    """
    def merged(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if current is None else seen_again(current).unionByName(batch)
        # Rows are dealt out by date once, to find sightings and versions and to write them.
        dealt = dealt_by_date(rows, date_sizes(rows, PARTITION_COLUMN), PARTITION_COLUMN, LINE_ITEM_KEY)
        charge = [*LINE_ITEM_KEY, "_share"]
        return versions_of(_last_per_moment(dealt, charge), charge)

    return history.update(_keyed(usage_lines, EXPORT_COLUMN_NAMES), merged, laid_out=True)


def versions_at(history: DataFrame, moment) -> DataFrame:
    """The versions that were current at ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def _halves(usage_lines: DataFrame) -> list[DataFrame]:
    """Export rows until half way through the export history, and those after."""
    span = usage_lines.agg(F.min("exported_at").alias("first"), F.max("exported_at").alias("last")).first()
    if span["first"] is None:
        return [usage_lines]
    early = F.col("exported_at") <= F.lit(span["first"] + (span["last"] - span["first"]) / 2)
    return [usage_lines.where(early), usage_lines.where(~early)]


def charge_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every charge with the time during which it was current, from a stored history.

    The history is built from the first half of the exports; the rest is added to it.
    """
    history = PartitionedTable(spark, new_path(spark, "charge_versions"))
    for part in _halves(read_table(spark, folder, "usage_lines")):
        add_exports(history, part)
    return history.read().select(*VERSION_COLUMNS)


# -- changes of daily totals -----------------------------------------------------

def total_changes(usage_lines: DataFrame) -> DataFrame:
    """What each export time changed in the daily totals (scope, cost date, currency).

    Returns the total's key, exported_at, cost_change, line_change and charges, the number of charges that joined the
    total, left it or changed their cost in it. A charge restated in another currency leaves one total and joins another.
    Exports that repeat known figures give no rows. All rows up to a moment add up to the totals at that moment.
    """
    charge = Window.partitionBy(*LINE_ITEM_KEY).orderBy("exported_at")
    seen = (sightings(usage_lines, ["ResourceId", "MeterId", "SubscriptionId", "BillingCurrencyCode", "CostInBillingCurrency"])
            .withColumnsRenamed({"BillingCurrencyCode": "currency", "CostInBillingCurrency": "cost"})
            .withColumn("known", F.row_number().over(charge) > 1)
            .withColumn("old_currency", F.lag("currency").over(charge)).withColumn("old_cost", F.lag("cost").over(charge)))
    zero = F.lit(0.0)

    def entry(currency: str, added, removed, line_change: int):
        return F.struct(F.col(currency).alias("Currency"), added.alias("added"), removed.alias("removed"),
                        F.lit(line_change).alias("lines"))

    joined, left = entry("currency", F.col("cost"), zero, 1), entry("old_currency", zero, F.col("old_cost"), -1)
    same = F.col("currency").eqNullSafe(F.col("old_currency"))
    entries = (F.when(~F.col("known"), F.array(joined)).when(~same, F.array(joined, left))
               .when(~F.col("cost").eqNullSafe(F.col("old_cost")), F.array(entry("currency", F.col("cost"), F.col("old_cost"), 0))))
    return (seen.select("_source_scope", PARTITION_COLUMN, "exported_at", F.explode(entries).alias("e"))
            .groupBy(*DAILY_KEY[:2], "e.Currency", "exported_at")
            .agg(F.round(money_sum("e.added") - money_sum("e.removed"), 6).alias("cost_change"),
                 F.sum("e.lines").alias("line_change"), F.count(F.lit(1)).alias("charges")))


def apply_changes(totals: PartitionedTable, changes: DataFrame) -> list:
    """Add ``total_changes`` rows to a stored table of daily totals; returns the cost dates that were rewritten.

    Each total remembers the latest export time it holds, so rows that were added before are passed over. Later exports'
    rows must come later.
    """
    def corrected(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        entries = batch.select(*DAILY_KEY, "exported_at", F.col("cost_change").alias("PreTaxCost"),
                               F.col("line_change").alias("line_items"), F.lit(False).alias("_stored"))
        if current is not None:
            entries = entries.unionByName(current.withColumn("_stored", F.lit(True)))
        known = F.max(F.when(F.col("_stored"), F.col("exported_at"))).over(Window.partitionBy(*DAILY_KEY))
        return (entries.withColumn("_known", known)
                .where(F.col("_stored") | F.col("_known").isNull() | (F.col("exported_at") > F.col("_known")))
                .groupBy(*DAILY_KEY).agg(F.max("exported_at").alias("exported_at"), money_sum("PreTaxCost").alias("PreTaxCost"),
                                         F.sum("line_items").alias("line_items")))

    return totals.update(changes, corrected)


def daily_cost_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Signed changes of daily totals for every export time, after booking them in a stored table of totals.

    The changes are stored once and booked in two steps, as they would be day by day.
    """
    path = new_path(spark, "daily_changes")
    total_changes(read_table(spark, folder, "usage_lines")).write.parquet(path)
    changes, totals = spark.read.parquet(path), PartitionedTable(spark, new_path(spark, "daily_totals"))
    for part in _halves(changes):
        apply_changes(totals, part)
    return changes
