"""Exact top-k inner products by a dual search of cover trees.

Candidates are split into cells around far-apart centres, the top level of their cover tree; each cell grows its own
tree below. Queries form a tree as well. A pair of nodes is left out when even the best inner product that
their centres and covering radii allow is below the worst kth score of the queries in the node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.tables import read, stored
from costlake.llm.vectors import QUERY_RATE, Best, candidates, matrix, ranked, usable, vector_groups

#: Vectors from which cell centres and first scores are taken at most, and number of cells.
SAMPLE_VECTORS, CELLS = 4096, 64
#: Queries searched together, candidates in one tree, and vectors in a leaf, at most.
QUERY_ROWS, TREE_ROWS, LEAF_ROWS = 4096, 8192, 128
#: From one level of a tree to the next, radii shrink by this factor at least.
SHRINK = 0.8


def far_centres(vectors: np.ndarray, most: int, radius: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows taken as centres, each the farthest from those before, until ``most`` or all are within ``radius``; then
    the nearest centre of every vector, and its distance."""
    centres = [0]
    distance = np.linalg.norm(vectors - vectors[0], axis=1)
    own = np.zeros(len(vectors), np.int64)
    while len(centres) < most and distance.max() > radius:
        centres.append(int(np.argmax(distance)))
        new = np.linalg.norm(vectors - vectors[centres[-1]], axis=1)
        own[new < distance] = len(centres) - 1
        distance = np.minimum(distance, new)
    return np.array(centres), own, distance


class Node:
    """A ball around one of its vectors that covers them all."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: int):
        self.centre, self.rows = vectors[centre], rows
        self.norm = float(np.linalg.norm(self.centre))
        self.radius = float(np.linalg.norm(vectors[rows] - self.centre, axis=1).max()) * (1 + 1e-9) + 1e-9
        self.children: list[Node] = []
        if len(rows) > LEAF_ROWS and self.radius > 1e-6:
            centres, own, _ = far_centres(vectors[rows], 16, self.radius * SHRINK)
            if len(centres) > 1:
                self.children = [Node(vectors, rows[own == k], rows[c]) for k, c in enumerate(centres)]

    def reach(self, other: Node) -> float:
        """No inner product between vectors of the two nodes is above this."""
        return (float(self.centre @ other.centre) + self.radius * other.norm + other.radius * self.norm
                + self.radius * other.radius) * (1 + 1e-12) + 1e-6


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors: exact in double precision up to 2**53, beyond that as 64-bit integers."""
    if len(a) and len(b) and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0 ** 53:
        return (a.astype(np.int64) @ b.astype(np.int64).T).astype(float)
    return a @ b.T


def dual_search(queries: np.ndarray, asking: Node, vectors: np.ndarray, ids: np.ndarray, held: Node, best: Best) -> None:
    """Offer ``best`` every vector below ``held`` that can matter to a query below ``asking``."""
    todo = [(asking.reach(held), asking, held)]
    while todo:
        reach, left, right = todo.pop()
        if reach < best.worst(left.rows).min():
            continue
        if not left.children and not right.children:
            best.add(left.rows, ids[right.rows], products(queries[left.rows], vectors[right.rows]))
        elif left.children and (not right.children or left.radius > right.radius):
            todo += sorted(((c.reach(right), c, right) for c in left.children), key=lambda t: t[0])
        else:
            todo += sorted(((left.reach(c), left, c) for c in right.children), key=lambda t: t[0])


def best_products(vectors: DataFrame, k: int = 5, query_rate: int = QUERY_RATE, scale: int = 256) -> DataFrame:
    """The ``k`` candidates with the largest inner products for each query: query_id, rank, vec_id, score.

    Each component x of ``vectors`` (vec_id, embedding) counts as floor(scale * x). Queries are the rows whose
    vec_id is divisible by ``query_rate``; all other rows are their candidates; ties go to the smaller vec_id. Null ids,
    null vectors, vectors with null or non-finite components and vectors of another length than most take no part; equal rows count
    once; other columns are not read. An empty table gives no rows; a query with fewer candidates gets them all.
    """
    vectors = stored(usable(vectors).withColumn("embedding", F.expr(f"transform(embedding, x -> floor({scale} * x))")
                                                .cast("array<double>")), "whole-vectors")
    held = candidates(vectors, k)
    sample = held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    first_ids = sample["vec_id"].to_numpy()
    first = matrix(sample["embedding"].combine_chunks()) if len(sample) else np.zeros((1, 1))
    centres = first[far_centres(first, CELLS)[0]]
    shared = vectors.sparkSession.sparkContext.broadcast((first_ids, first, centres))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value[2]
        for batch in batches:
            for at in range(0, len(batch), 4096):
                rows = batch.slice(at, 4096)
                x = matrix(rows["embedding"])
                apart = np.sqrt(np.maximum(0, (x ** 2).sum(1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(1)))
                cell = apart.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(cell), *rows.columns, pa.array(apart[np.arange(len(x)), cell])],
                                                 ["group", *rows.schema.names, "apart"])

    cells = stored(held.mapInArrow(to_cells, "group long, vec_id long, embedding array<double>, apart double"), "cells")
    radii = dict(cells.groupBy("group").agg(F.max("apart")).collect())
    queries = vectors.filter(F.col("vec_id") % query_rate == 0)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with its kth score in the sample, for every cell that may hold more than that."""
        ids, first, centres = shared.value
        lengths, reach = np.linalg.norm(centres, axis=1), np.array([radii.get(c, -np.inf) for c in range(len(centres))])
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.slice(at, 1024)
                x = matrix(rows["embedding"])
                scores = np.where(rows["vec_id"].to_numpy()[:, None] == ids, -np.inf, products(x, first))
                floor = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(x), -np.inf)
                most = x @ centres.T + np.linalg.norm(x, axis=1)[:, None] * (reach + 1e-6) + 1e-6
                row, cell = np.nonzero((most >= floor[:, None]) & (reach >= 0))
                taken = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(cell), *taken.columns, pa.array(floor[row])],
                                                 ["group", *taken.schema.names, "apart"])

    kind = "group long, vec_id long, embedding array<double>, apart double"
    asking = queries.mapInArrow(ask, kind).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = cells.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    # A query brings its known score as one more component.
    rows = (asking.withColumn("asks", F.lit(0)).union(asked.withColumn("apart", F.lit(0.0)).withColumn("asks", F.lit(1)))
            .withColumn("embedding", F.array_append("embedding", F.col("apart"))).drop("apart"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, asking, waiting, best, tree = None, [], [], None, None

        def offer():
            nonlocal best, tree, waiting
            if waiting and asking:
                own = np.concatenate([v for _, v in asking])
                if best is None:
                    best = Best(np.concatenate([i for i, _ in asking]), k, own[:, -1])
                    tree = Node(own[:, :-1], np.arange(len(own)), 0)
                ids, vectors = np.concatenate([i for i, _ in waiting]), np.concatenate([v for _, v in waiting])[:, :-1]
                dual_search(own[:, :-1], tree, vectors, ids, Node(vectors, np.arange(len(ids)), 0), best)
            waiting = []

        for group, asks, ids, vectors in vector_groups(batches):
            if group != now:
                offer()
                if best:
                    yield best.batch(pa.int64())
                now, asking, waiting, best, tree = group, [], [], None, None
            (asking if asks else waiting).append((ids, vectors))
            if sum(len(i) for i, _ in waiting) >= TREE_ROWS:
                offer()
        offer()
        if best:
            yield best.batch(pa.int64())

    found = (rows.repartition("group", "part").sortWithinPartitions("group", "part", "asks")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    return ranked(found, k)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in whole numbers."""
    return best_products(read(spark, folder, "embeddings"))
