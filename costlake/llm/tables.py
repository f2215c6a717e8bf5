"""Reading the text tables, and storing intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.session import new_path

#: Rows of two numbers that are sent to every task at most, some 100 MB.
SENT_ROWS = 2_000_000

#: Spark's setting that removes a query's shuffle files as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written as Parquet to the shared work folder, or a new ``path`` in it, and read again.

    The written table cuts the lineage, so a lost executor costs only the tasks that read it. The shuffle files of the
    write go with its end; else they would lie on the executors' disks until the driver collects its garbage.
    """
    spark = df.sparkSession
    path = path or new_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def sent(rows: DataFrame) -> DataFrame:
    """``rows`` of one or two numbers, marked for a copy in every task if they are few enough.

    Texts joined with them then stay where they are. With more rows, the join moves both sides.
    """
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows
