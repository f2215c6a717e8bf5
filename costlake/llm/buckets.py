"""Packing documents into batches of similar length."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm.pieces import counted, default_vocabulary
from costlake.llm.tables import read, stored

#: Tokens of a batch with its padding, and number of length buckets.
BATCH_TOKENS, BUCKETS = 65_536, 16
#: Leading bits by which lengths are told apart: exact below 4096, within 0.05% beyond.
LENGTH_BITS = 12
#: Rows ranked together when batches are filled.
RANKED_ROWS = 50_000


def best_bounds(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least padding.

    ``longest`` has the distinct lengths, ascending, and ``counts`` their documents. Dynamic programming over
    the last length of each bucket; since the best start of a last bucket never moves back as its end moves on, each
    round searches halves between known neighbours.
    """
    n = len(longest)
    upto = np.concatenate(([0], np.cumsum(counts))).astype(float)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    starts = []
    for _ in range(min(buckets, n)):
        after, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        after[0] = 0
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            end = (low + high) // 2
            begins = np.arange(first, min(last, end - 1) + 1)
            # Padded size of the last bucket; the documents' own tokens are the same for every choice.
            sums = cost[begins] + longest[end - 1] * (upto[end] - upto[begins])
            best = int(np.argmin(sums))
            after[end], start[end] = sums[best], begins[best]
            todo += [(low, end - 1, first, start[end]), (end + 1, high, start[end], last)]
        cost = after
        starts.append(start)
    bounds, end = [], n
    for start in reversed(starts):
        if end == 0:
            break
        bounds.append(int(longest[end - 1]))
        end = int(start[end])
    return bounds[::-1]


def packed(lengths: DataFrame, length: str = "n_tokens", buckets: int = BUCKETS, budget: int = BATCH_TOKENS) -> DataFrame:
    """``lengths`` (doc_id, ``length`` and other columns) with bucket, bucket_length, batch and slot.

    Bucket bounds minimise the padding over the histogram of all lengths. A batch holds as many documents of
    one bucket as fit ``budget`` when padded to the bucket's length; only a bucket's last batch may have
    room left. A document longer than the budget is a batch of its own. A null length counts as 0. Equal
    rows, null ids and ties get slots of their own; existing columns with these four names are replaced. ``lengths``
    is read several times, so it should be a stored table.
    """
    lengths = (lengths.drop("bucket", "bucket_length", "batch", "slot")
               .withColumn("_length", F.coalesce(F.col(length), F.lit(0)).cast("long")))
    drop = F.greatest(F.lit(0), F.length(F.bin("_length")) - LENGTH_BITS)
    histogram = (lengths.groupBy(F.call_function("shiftright", F.col("_length"), drop).alias("head"), drop.alias("drop"))
                 .agg(F.count("*").alias("n"), F.max("_length").alias("longest")).collect())
    histogram.sort(key=lambda r: r.longest)
    bounds = best_bounds(np.array([r.longest for r in histogram], np.int64), np.array([r.n for r in histogram], np.int64),
                         buckets) or [0]
    shares = max(1, -(-sum(r.n for r in histogram) // RANKED_ROWS))
    rows = (lengths.withColumn("bucket", sum(((F.col("_length") > b).cast("int") for b in bounds[:-1]), F.lit(0)))
            .withColumn("bucket_length", F.element_at(F.array(*map(F.lit, bounds)), F.col("bucket") + 1).cast("long"))
            .withColumn("_draw", F.xxhash64("doc_id", "_length"))
            .withColumn("_share", F.pmod("_draw", F.lit(shares))))
    before = Window.partitionBy("bucket").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("bucket", "_share").count()
               .select("bucket", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy("bucket", "_share").orderBy("_draw", "doc_id")) - 1 + F.col("_before")
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.lit(1), "bucket_length"))).cast("long")
    return (rows.join(offsets, ["bucket", "_share"]).withColumn("_rank", rank)
            .withColumn("batch", F.floor(F.col("_rank") / room)).withColumn("slot", F.col("_rank") % room)
            .select(*[c for c in lengths.columns if c != "_length"], "bucket", "bucket_length", "batch", "slot"))


def length_batches(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed by their token counts."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return packed(stored(counted(docs, vocabulary or default_vocabulary()), "lengths"))
