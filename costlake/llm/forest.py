"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample and then hold every vector. A query searches all trees through one
priority queue, which always opens the node nearest to the query across the whole forest, and the vectors of
the leaves reached are ranked by their exact cosine. How far a query reaches is measured on the sample, where the true
neighbours are known: far where neighbours are spread out, and near where vectors form clusters.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.tables import read, stored
from costlake.llm.vectors import QUERY_RATE, Best, candidates, matrix, ranked, usable, vector_groups

#: Vectors the trees are fitted on at most; trees; sample vectors in a leaf at most, and leaves of a large sample's tree.
FIT_VECTORS, TREES, LEAF_ROWS, LEAVES = 40_000, 8, 64, 128
#: The share of true neighbours within reach of their query, measured with so many queries and neighbours of each.
WITHIN_REACH, TEST_QUERIES, TEST_NEIGHBOURS = 0.96, 256, 5
#: Queries whose scores are worked out at a time.
BLOCK = 1024


class Forest:
    """Random-projection trees over unit vectors. A node splits at the median of its sample's projections on
    the line between two of its vectors. Negative children are leaves."""

    def __init__(self, sample: np.ndarray, seed: int = 3):
        self.normals, self.offsets, self.children, self.leaf_count, self.roots = [], [], [], 0, []
        draw = np.random.default_rng(seed)
        self.leaf_size = max(LEAF_ROWS, len(sample) // LEAVES)
        for _ in range(TREES):
            self.roots.append(self._grow(sample, np.arange(len(sample)), draw))
        self.normals = np.array(self.normals).reshape(len(self.offsets), sample.shape[1])
        self.offsets, self.children = np.array(self.offsets), np.array(self.children, np.int64).reshape(-1, 2)
        self.reach = self._measured_reach(sample, draw)

    def _grow(self, sample: np.ndarray, rows: np.ndarray, draw) -> int:
        for _ in range(5 if len(rows) > self.leaf_size else 0):
            a, b = sample[rows[draw.integers(len(rows), size=2)]]
            normal = a - b
            length = np.linalg.norm(normal)
            if length < 1e-9:
                continue
            sides = sample[rows] @ (normal / length)
            middle = float(np.median(sides))
            right = sides > middle
            if right.any() and not right.all():
                at = len(self.offsets)
                self.normals.append(normal / length)
                self.offsets.append(middle)
                self.children.append((0, 0))
                self.children[at] = (self._grow(sample, rows[~right], draw), self._grow(sample, rows[right], draw))
                return at
        self.leaf_count += 1
        return -self.leaf_count

    def _measured_reach(self, sample: np.ndarray, draw) -> float:
        """How far queries must reach to find ``WITHIN_REACH`` of their nearest neighbours in the sample."""
        near = min(TEST_NEIGHBOURS, len(sample) - 1)
        if near < 1:
            return np.inf
        asking = draw.permutation(len(sample))[:TEST_QUERIES]
        scores = sample[asking] @ sample.T
        scores[np.arange(len(asking)), asking] = -np.inf
        found = np.argpartition(-scores, near - 1, axis=1)[:, :near]
        return float(np.quantile(self._distances(np.repeat(sample[asking], near, axis=0), sample[found.ravel()]), WITHIN_REACH))

    def _distances(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """How far each query must reach for the leaf that holds the vector beside it, in the tree where it is nearest."""
        least = np.full(len(queries), np.inf)
        for root in self.roots:
            at, far = np.full(len(queries), root), np.full(len(queries), -np.inf)
            while len(row := np.flatnonzero(at >= 0)):
                node = at[row]
                right = np.einsum("ij,ij->i", vectors[row], self.normals[node]) > self.offsets[node]
                side = np.einsum("ij,ij->i", queries[row], self.normals[node]) - self.offsets[node]
                far[row] = np.maximum(far[row], np.where(right, -side, side))
                at[row] = self.children[node, right.astype(int)]
            least = np.minimum(least, far)
        return least

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        out = np.repeat(np.array(self.roots)[None, :], len(vectors), axis=0)
        while True:
            row, tree = np.nonzero(out >= 0)
            if not len(row):
                return -out - 1
            at = out[row, tree]
            sides = np.einsum("ij,ij->i", vectors[row], self.normals[at]) > self.offsets[at]
            out[row, tree] = self.children[at, sides.astype(int)]

    def nearest_leaves(self, vector: np.ndarray) -> list[int]:
        """Leaves in which to look for neighbours of a vector, from one queue over all trees."""
        sides = self.normals @ vector - self.offsets if len(self.offsets) else self.offsets
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        found = []
        while queue and queue[0][0] <= self.reach:
            far, at = heapq.heappop(queue)
            if at < 0:
                found.append(-at - 1)
                continue
            side = sides[at]
            heapq.heappush(queue, (max(far, -side), int(self.children[at, 1])))
            heapq.heappush(queue, (max(far, side), int(self.children[at, 0])))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(vectors: DataFrame, k: int = 5, query_rate: int = QUERY_RATE) -> DataFrame:
    """The ``k`` nearest neighbours by cosine found for each query: query_id, rank, vec_id and score.

    Queries are the rows of ``vectors`` (vec_id, embedding) whose vec_id is divisible by ``query_rate``; all other
    rows are their candidates. Ties go to the smaller vec_id. Null ids, null or zero vectors, vectors with
    null or non-finite components and vectors of another length than most take no part; equal rows count once; other columns are not
    read. An empty table gives no rows, and a query with fewer candidates than ``k`` gets them all.
    """
    vectors = stored(usable(vectors).filter("exists(embedding, x -> x != 0)"), "vectors")
    held = candidates(vectors, k)
    sample = held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("embedding").toArrow()
    forest = vectors.sparkSession.sparkContext.broadcast(
        Forest(_unit(matrix(sample["embedding"].combine_chunks())) if len(sample) else np.zeros((0, 1))))

    def place(asks: bool):
        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    rows = batch.slice(at, 1024)
                    units = _unit(matrix(rows["embedding"]))
                    leaves = ([forest.value.nearest_leaves(v) for v in units] if asks else forest.value.leaves(units).tolist())
                    taken = rows.take(pa.array(np.repeat(np.arange(len(rows)), [len(x) for x in leaves])))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x for own in leaves for x in own], pa.int64()), *taken.columns], ["group", *taken.schema.names])
        return placed

    kind = "group long, vec_id long, embedding array<double>"
    queries = vectors.filter(F.col("vec_id") % query_rate == 0).mapInArrow(place(True), kind)
    rows = queries.withColumn("asks", F.lit(0)).union(held.mapInArrow(place(False), kind).withColumn("asks", F.lit(1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, asking, best = None, [], None
        for group, asks, ids, vectors in vector_groups(batches):
            if group != now:
                if best:
                    yield best.batch(pa.float64())
                now, asking, best = group, [], None
            if asks:
                asking.append((ids, vectors))
            elif asking:
                if best is None:
                    own = np.concatenate([v for _, v in asking])
                    lengths = np.linalg.norm(own, axis=1)
                    best = Best(np.concatenate([i for i, _ in asking]), k)
                # Unlike a matrix product, this sums every pair in one order, so equal vectors score exactly alike.
                sizes = np.linalg.norm(vectors, axis=1)
                for some in np.split(np.arange(len(own)), range(BLOCK, len(own), BLOCK)):
                    best.add(some, ids, np.einsum("ij,kj->ik", own[some], vectors) / (lengths[some, None] * sizes))
        if best:
            yield best.batch(pa.float64())

    found = (rows.withColumn("part", F.lit(0)).repartition("group").sortWithinPartitions("group", "part", "asks")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest(read(spark, folder, "embeddings"))
