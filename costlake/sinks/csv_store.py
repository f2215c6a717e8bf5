"""A folder of headed CSV files, one per file name, written and read by Spark.

Each logical file ``cost_data_<label>_<name>.csv`` is a partition folder
``file_name=<that name>`` holding a single headed part file: rows are
shuffled by file name so one task writes each file. Options keep text
exact: quotes only where needed, quotes doubled, no trimming, and empty
text distinct from NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.operators.merge import merge_upsert
from costlake.session import new_path
from costlake.sinks.fs import delete_own, has_entries, path_exists

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
FILE_COLUMN = "file_name"
# Spark reads a quoted empty field as NULL unless told otherwise; it is read
# as this marker instead and turned back into an empty string.
_EMPTY_MARK = "\u0000"


class CsvStore:
    """Write, merge into and read back a folder of CSV files keyed by file name."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema  # DDL of the file columns, without file_name

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_SUCCESS") or has_entries(self.spark, self.path)

    def read(self) -> DataFrame:
        reader = self.spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"})
        raw = reader.option("emptyValue", _EMPTY_MARK).schema(f"{self.schema}, {FILE_COLUMN} string").csv(self.path)
        text = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
        return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                            if c in text else F.col(c) for c in raw.columns])

    def write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Write rows (with a file_name column); each named file is replaced whole.

        An explicit partition count keeps the many small files spread over
        all tasks instead of being coalesced into one writer.
        """
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        files = rows.repartition(n, FILE_COLUMN)
        (files.write.mode(mode).option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
         .partitionBy(FILE_COLUMN).csv(self.path))

    def upsert(self, batch: DataFrame, keys: Sequence[str]) -> list[str]:
        """Merge a batch into the files it names, rewriting only those files."""
        names = [r[0] for r in batch.select(FILE_COLUMN).distinct().collect()]
        if not self.exists():
            self.write(batch)
            return names
        current = self.read().where(F.col(FILE_COLUMN).isin(names))
        merged = merge_upsert(current, batch.select(*current.columns), keys)
        self.write(merged)
        return names

    def update(self, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Rewrite the files that ``batch`` names as ``combine(current, batch)``.

        ``current`` holds these files' rows, or is None when the store is absent. The rows are stored apart before
        any file is replaced.
        """
        if not self.exists():
            self.write(combine(None, batch))
            return
        current = self.read()
        named = current.join(batch.select(FILE_COLUMN).distinct(), FILE_COLUMN, "left_semi").select(*current.columns)
        staged = new_path(self.spark, "staged_files")
        combine(named, batch).write.parquet(staged)
        self.write(self.spark.read.parquet(staged))
        delete_own(self.spark, staged)

    def file_stats(self) -> DataFrame:
        """Every file of the store with its data rows and size in KB (bytes / 1024).

        Files are listed, not grouped from rows, so header-only files appear
        with 0 rows.
        """
        listing = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .option("pathGlobFilter", "*.csv").load(self.path)
                   .select(F.col("_metadata.file_path").alias("_file"), "path", (F.col("length") / 1024.0).alias("kb")))
        rows = (self.read().select(F.col("_metadata.file_path").alias("_file"))
                .groupBy("_file").agg(F.count(F.lit(1)).alias("rows")))
        out = listing.join(rows, "_file", "left")
        name = F.regexp_extract("path", f"{FILE_COLUMN}=([^/]+)/[^/]+$", 1)
        return out.select(name.alias(FILE_COLUMN), "path",
                          F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "kb")

    def append(self, batch: DataFrame) -> list[str]:
        """Add a batch's rows to the files it names."""
        names = [r[0] for r in batch.select(FILE_COLUMN).distinct().collect()]
        if not self.exists():
            self.write(batch)
            return names
        current = self.read().where(F.col(FILE_COLUMN).isin(names))
        self.write(current.unionByName(batch.select(*current.columns)))
        return names
