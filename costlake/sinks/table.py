"""A cost table: Parquet files partitioned by cost date, addressed by path.

Writes only ever replace the date partitions they touch (dynamic partition
overwrite), so a load of one day rewrites one folder however large the table
is. Rows are spread over files with a rebalance, which adaptive execution
splits where one date holds far more rows than the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.operators.dedup import keep_last
from costlake.operators.merge import merge_upsert, union_evolving
from costlake.operators.zorder import bucket_of, column_bounds, interleave_bits
from costlake.schema import PARTITION_COLUMN
from costlake.session import new_path
from costlake.sinks.fs import data_files, delete_own, has_entries, path_exists


class PartitionedTable:
    """Create, append to, upsert into, compact, cluster and describe one cost table."""

    def __init__(self, spark: SparkSession, path: str, partition: str = PARTITION_COLUMN,
                 merge_schema: bool = False):
        """``merge_schema`` lets batches add columns: older rows read them as NULL.

        It costs a footer read of every file on each read, so it is off by default.
        """
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition = partition
        self.merge_schema = merge_schema

    # -- reading -----------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_SUCCESS") or has_entries(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", str(self.merge_schema).lower()).parquet(self.path)

    def file_count_by_partition(self) -> dict[str, int]:
        counts: dict[str, int] = {}
        for p, _ in data_files(self.spark, self.path):
            part = next((seg for seg in p.split("/") if seg.startswith(f"{self.partition}=")), "")
            counts[part] = counts.get(part, 0) + 1
        return counts

    # -- writing -----------------------------------------------------------
    def _check_new_columns(self, current: DataFrame, batch: DataFrame) -> None:
        """Batches may add columns only to tables opened with ``merge_schema``."""
        extra = [c for c in batch.columns if c not in current.columns]
        if extra and not self.merge_schema:
            raise ValueError(f"batch adds columns {extra}; open the table with merge_schema=True")

    def overwrite_partitions(self, df: DataFrame, laid_out: bool = False) -> None:
        """Replace exactly the partitions present in ``df``. ``laid_out`` is that of ``create``."""
        self._writer(df, "overwrite", laid_out).parquet(self.path)

    def _writer(self, df: DataFrame, mode: str, laid_out: bool = False):
        spread = df if laid_out else df.hint("rebalance", self.partition)
        return (spread.write.mode(mode).option("partitionOverwriteMode", "dynamic")
                .partitionBy(self.partition))

    def _touched(self, df: DataFrame) -> list:
        # Distinct partition values of one batch: a few hundred dates at most.
        return [r[0] for r in df.select(self.partition).distinct().collect()]

    def dates(self) -> list:
        """The partition values that hold rows."""
        return self._touched(self.read())

    def create(self, df: DataFrame, laid_out: bool = False) -> None:
        """First write: the path holds exactly ``df`` afterwards.

        Rows that are ``laid_out`` by date already stay in their tasks.
        """
        spread = df if laid_out else df.hint("rebalance", self.partition)
        (spread.write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(self.partition).parquet(self.path))

    def append(self, df: DataFrame, laid_out: bool = False) -> None:
        """Add rows without matching; creates the table when absent. ``laid_out`` is that of ``create``."""
        if not self.exists():
            self.create(df, laid_out)
            return
        self._check_new_columns(self.read(), df)
        self._writer(df, "append", laid_out).parquet(self.path)

    def _in(self, dates: list) -> Column:
        """Rows whose partition value is among ``dates``, NULL included."""
        found = F.col(self.partition).isin([d for d in dates if d is not None])
        return found | F.col(self.partition).isNull() if None in dates else found

    def _replace(self, df: DataFrame, laid_out: bool = False) -> None:
        """Replace the partitions present in ``df``, which is computed from this table.

        The rows are written to a folder of their own first, so a second copy exists until all
        partitions are replaced. That copy lies by date too where ``df`` is ``laid_out`` so.
        """
        staged = new_path(self.spark, "staged")
        (df.write.partitionBy(self.partition) if laid_out else df.write).parquet(staged)
        self.overwrite_partitions(self.spark.read.schema(df.schema).parquet(staged), laid_out)
        delete_own(self.spark, staged)

    def upsert(self, batch: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ()) -> list:
        """Merge a batch holding one row per key; returns the touched dates.

        Matched rows are replaced whole, unmatched target rows kept, new rows
        inserted. With ``order`` the row that sorts last by it wins, whether it is
        the table's or the batch's, so batches may arrive in any order.
        Only the batch's date partitions are read and rewritten.
        """
        if not self.exists():
            self.create(batch)
            return self._touched(batch)
        dates = self._touched(batch)
        if not dates:
            return dates
        current = self.read().where(self._in(dates))
        self._check_new_columns(current, batch)
        if order:
            merged = keep_last(union_evolving(current, batch), keys, order)
        else:
            merged = merge_upsert(current, batch, keys)
        self._replace(merged)
        return dates

    def update(self, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame],
               laid_out: bool = False) -> list:
        """Replace the batch's dates by ``combine(current, batch)``; returns the touched dates.

        ``current`` holds the table's rows of these dates, or is None when the table is absent. Every date of the
        batch must be left with rows. ``laid_out`` tells that ``combine`` returns rows that lie by date, see ``create``.
        """
        if not self.exists():
            self.create(combine(None, batch), laid_out)
            return self._touched(self.read())
        dates = self._touched(batch)
        if dates:
            self._replace(combine(self.read().where(self._in(dates)), batch), laid_out)
        return dates

    # -- maintenance -------------------------------------------------------
    def compact(self, target_file_bytes: int = 256 * 1024 * 1024) -> bool:
        """Rewrite every date that lies in more files than its size needs.

        A date gets one file for each ``target_file_bytes``; dates that are compact
        already are not touched. Joined files are often smaller than their parts together, so dates are looked at
        again until none needs fewer files, and compacting again changes nothing. Returns False (and does nothing)
        when the table is absent.
        """
        if not self.exists():
            return False
        while self._join_files(target_file_bytes):
            pass
        return True

    def _join_files(self, target_file_bytes: int) -> bool:
        """Rewrite the dates that lie in too many files, each into fewer; False when there are none."""
        files = (self.read().select(self.partition, F.col("_metadata.file_path").alias("_path"),
                                    F.col("_metadata.file_size").alias("_size")).distinct())
        sizes = (files.groupBy(F.col(self.partition).alias("_date"))
                 .agg(F.count("*").alias("_files"), F.ceil(F.sum("_size") / target_file_bytes).alias("_parts"))
                 .where("_files > _parts"))
        if sizes.isEmpty():
            return False
        rows = self.read()
        part = F.pmod(F.xxhash64(*rows.columns), F.col("_parts"))
        dealt = (rows.join(sizes, rows[self.partition].eqNullSafe(sizes["_date"])).withColumn("_part", part))
        staged = new_path(self.spark, "staged")
        dealt.select(*rows.columns, "_part").write.parquet(staged)
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # An explicit count keeps each part of a date in one task, which writes one file for it.
        laid_out = self.spark.read.parquet(staged).repartition(n, self.partition, "_part").drop("_part")
        self._write_laid_out(laid_out)
        delete_own(self.spark, staged)
        return True

    def _write_laid_out(self, df: DataFrame) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition).parquet(self.path))

    def zorder(self, columns: Sequence[str], target_file_rows: int = 1_000_000, bits: int = 7) -> bool:
        """Cluster rows of every partition on ``columns`` by a Z-order curve.

        Each column's values fall into up to 2**``bits`` buckets of about equal
        shares; the buckets' bits are interleaved into one number, and rows are
        range-partitioned and sorted on (date, z), then a hash, so each file covers a narrow
        box of the clustered columns. Returns False when the table is absent.
        """
        if not self.exists():
            return False
        df = self.read()
        bounds = column_bounds(df, columns, bits)
        z = interleave_bits([bucket_of(c, bounds[c]) for c in columns], bits)
        staged = new_path(self.spark, "staged")
        df.withColumn("_z", z).withColumn("_tie", F.xxhash64(*df.columns)).write.parquet(staged)
        ranked = self.spark.read.parquet(staged)
        n = max(1, -(-ranked.count() // target_file_rows))
        self._write_laid_out(ranked.repartitionByRange(int(n), self.partition, "_z", "_tie")
                             .sortWithinPartitions(self.partition, "_z").drop("_z", "_tie"))
        delete_own(self.spark, staged)
        return True

    # -- statistics --------------------------------------------------------
    def stats(self, name_column: str = "_source_scope_name") -> DataFrame:
        """One row: exists, rows, dates (NULL counted once), min/max date, scope names."""
        schema = ("exists boolean, rows bigint, dates bigint, min_date date, max_date date, "
                  "scope_names array<string>")
        if not self.exists():
            return self.spark.createDataFrame([(False, None, None, None, None, None)], schema)
        d = F.col(self.partition)
        return self.read().agg(
            F.lit(True).alias("exists"),
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct(d) + F.coalesce(F.max(F.when(d.isNull(), 1).otherwise(0)), F.lit(0)))
            .cast("bigint").alias("dates"),
            F.min(d).alias("min_date"),
            F.max(d).alias("max_date"),
            F.sort_array(F.collect_set(name_column)).alias("scope_names"),
        )
