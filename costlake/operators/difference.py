"""Find the rows in which two copies of a date-partitioned table differ, opening only what differs.

Each copy is first reduced to one digest per partition. Only partitions whose digests differ are read further, by ranges
of a key hash, and only rows of differing ranges are compared. Copies that agree cost one pass each and no join of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.operators.dedup import null_safe_on
from costlake.schema import PARTITION_COLUMN

#: Key ranges of a partition.
RANGES = 256


def digests(rows: DataFrame, groups: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """Number of rows of each group and the sums of two hashes of every row, whatever the rows' order.

    Columns are told apart from NULL by a marker each, as the hashes pass over NULLs.
    """
    marked = [x for c in columns for x in (F.isnull(c), F.col(c))]
    return rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*marked).cast("decimal(20,0)")).alias("a"),
        F.sum(F.xxhash64(F.lit(1), *marked).cast("decimal(20,0)")).alias("b"))


def _differing(left: DataFrame, right: DataFrame, groups: list[str]) -> DataFrame:
    """Groups whose digests differ or that one side lacks."""
    same = left.join(right, null_safe_on(left, right, [*groups, "n", "a", "b"]), "left_semi").select(*groups)
    return left.select(*groups).union(right.select(*groups)).distinct().exceptAll(same)


def row_differences(left: DataFrame, right: DataFrame, keys: Sequence[str], partition: str = PARTITION_COLUMN) -> DataFrame:
    """Rows that only one of two tables holds, with ``side`` left or right and, as ``times``, how often more than the other.

    A changed row appears once for each side. Both tables need the same columns; rows may repeat. ``keys`` decide
    which rows fall into one range and should name what identifies a row.
    """
    columns = left.columns
    dates = [r[0] for r in _differing(digests(left, [partition], columns), digests(right, [partition], columns), [partition]).collect()]
    among = F.col(partition).isin([d for d in dates if d is not None]) | (F.isnull(partition) if None in dates else F.lit(False))
    part = F.pmod(F.xxhash64(*keys), F.lit(RANGES)).alias("_range")
    sides = [t.select(*columns).where(among).select("*", part) for t in (left, right)]
    ranges = _differing(*[digests(s, [partition, "_range"], columns) for s in sides], [partition, "_range"])
    opened = [s.join(ranges, null_safe_on(s, ranges, [partition, "_range"]), "left_semi").select(*columns, F.lit(sign).alias("_sign"))
              for s, sign in zip(sides, (1, -1))]
    more = F.sum("_sign")
    return (opened[0].union(opened[1]).groupBy(*columns).agg(more.alias("times")).where("times <> 0")
            .select(*columns, F.when(F.col("times") > 0, "left").otherwise("right").alias("side"), F.abs("times").alias("times")))
