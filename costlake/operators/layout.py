"""Deal rows out by date, so that they can be both worked on and written where they lie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one date, about, that one task sorts and writes into one file.
SHARE_ROWS = 250_000


def date_sizes(rows: DataFrame, date: str) -> DataFrame:
    """Number of rows of each date."""
    return rows.groupBy(F.col(date).alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))


def dealt_by_date(rows: DataFrame, sizes: DataFrame, date: str, keys: Sequence[str]) -> DataFrame:
    """``rows`` with each date's rows in one task, or, where they are many, in several by ``keys``.

    ``sizes`` are the rows' ``date_sizes``. The added column ``_share`` numbers a date's tasks; windows over ``date``,
    ``_share`` and more columns move no rows again. The number of tasks follows that of the rows.
    Each task sorts its rows before they move, by the last of ``keys`` first: neighbours then have most texts in common,
    and compress to less.
    """
    share = F.pmod(F.xxhash64(*keys), F.ceil(F.col("_rows") / SHARE_ROWS)).alias("_share")
    dealt = rows.join(F.broadcast(sizes), rows[date].eqNullSafe(sizes["_day"])).select(*rows.columns, share)
    dealt = dealt.sortWithinPartitions(date, *reversed([k for k in keys if k != date]))
    # Left to itself, adaptive execution joins tasks by their compressed size, and then sorts what memory can't hold.
    tasks = 2 * -(-(sizes.agg(F.sum("_rows")).first()[0] or 0) // SHARE_ROWS)
    return dealt.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), date, "_share")
