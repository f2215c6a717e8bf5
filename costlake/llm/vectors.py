"""What the vector searches share: usable vectors, blocks of them, and the best candidates of each query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One vector in so many is a query.
QUERY_RATE = 50


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) without null ids, null vectors, and vectors with null or non-finite
    components. Vectors of another length than most cannot be compared and are left out too."""
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
        "AND abs(x) < double('Infinity'))")
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.filter(F.size("embedding") == (common.n if common else 0)).distinct()


def candidates(vectors: DataFrame, k: int) -> DataFrame:
    """``vectors`` with only the k + 1 smallest ids of equal vectors. Equal vectors score alike and ties go to
    smaller ids, so no others can be among the k best of a query, itself left out."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    return vectors.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1).drop("_n")


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of vectors as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def vector_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, np.ndarray, np.ndarray]]:
    """Rows (group, part, asks, vec_id, embedding) that come sorted by group and part, queries first, as blocks: the
    group, whether they are queries, ids and vectors."""
    for batch in batches:
        if not len(batch):
            continue
        keys = np.column_stack([batch[c].cast(pa.int64()).to_numpy() for c in ("group", "part", "asks")])
        ids, rows = batch["vec_id"].to_numpy(), matrix(batch["embedding"])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            yield (int(keys[a, 0]), int(keys[a, 1])), keys[a, 2] == 0, ids[a:b], rows[a:b]


class Best:
    """The k best candidates so far of each of some queries; ties go to smaller ids."""

    def __init__(self, ids: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.ids, self.k = ids, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        #: Scores that k candidates are known to reach.
        self.floor = np.full(len(ids), -np.inf) if floor is None else floor

    def worst(self, rows) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self.floor[rows])

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer candidates ``ids`` with ``scores`` (queries by candidates) to the queries at ``rows``."""
        scores = np.where(self.ids[rows][:, None] == ids[None, :], -np.inf, scores)
        busy = np.flatnonzero(scores.max(axis=1) >= self.worst(rows))
        for i in busy.tolist():
            row = rows[i]
            near = np.flatnonzero(scores[i] >= max(self.scores[row, -1], self.floor[row], -1.7e308))
            both, names = np.concatenate((self.scores[row], scores[i, near])), np.concatenate((self.found[row], ids[near]))
            order = np.lexsort((names, -both))[:self.k]
            self.scores[row], self.found[row] = both[order], names[order]

    def batch(self, kind: pa.DataType) -> pa.RecordBatch:
        kept = np.isfinite(self.scores)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, kept.sum(axis=1))), pa.array(self.found[kept]), pa.array(self.scores[kept]).cast(kind)],
            ["query_id", "vec_id", "score"])


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query: query_id, rank, vec_id, score."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
