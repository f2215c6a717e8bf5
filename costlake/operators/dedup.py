"""Keep the latest row per key.

The filter on ``row_number() == 1`` plans as a window group limit on both
sides of the shuffle, so every map task already keeps only one row per key:
a key holding a large share of the rows does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols]


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key (NULLs equal): the row that sorts last by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key (NULLs equal): the row that sorts first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching ``keys`` with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
