"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned in integers, so every result is exact and does not depend on how rows are spread. Distances
from all parts to a few fixed pivots are worked out once and stored. By the triangle inequality, the difference between
a part's and an entry's distance to the same pivot is a lower bound of the distance between the two. Each round only
measures the entries' distances to the pivots, tries entries in order of their bounds, and stops where no bound is low
enough any more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.tables import read, stored
from costlake.llm.vectors import matrix

#: Parts of a vector, entries of a codebook (one byte names an entry), learning rounds and pivots.
PARTS, ENTRIES, ROUNDS, PIVOTS = 4, 256, 4, 8
#: A component x is read as the integer floor(SCALE * x).
SCALE = 1024
#: Components must be smaller in size, so that squared distances of whole vectors fit 64-bit integers.
LARGEST = 16384
#: Vectors compared at a time.
BLOCK = 1024
#: The relative error that bounds allow for, as pivot distances are stored as 32-bit floats.
ROUNDING = np.float32(1e-6)


def whole_numbers(vectors: DataFrame, keep: tuple[str, ...] = (), parts: int = PARTS) -> DataFrame:
    """(vec_id, *keep, numbers): the vectors as integers, in ``parts`` parts of equal length.

    Rows stay as often as they occur. Left out are null vectors, vectors with null or non-finite components or with
    components of ``LARGEST`` or more in size, and vectors of another length than most, which cannot be compared.
    Vectors whose length ``parts`` does not divide end in zeros, which change no distance.
    """
    named = vectors.select("vec_id", *keep, F.col("embedding").cast("array<double>").alias("numbers"))
    named = named.filter(f"size(numbers) > 0 AND forall(numbers, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST})")
    length = named.agg(F.mode(F.size("numbers"), True)).first()[0] or 0
    return named.filter(F.size("numbers") == length).withColumn("numbers", F.concat(
        F.transform("numbers", lambda x: F.floor(x * SCALE).cast("int")), F.array_repeat(F.lit(0), -length % parts)))


def distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between integer ``rows`` and ``others``, as 32-bit floats."""
    out = np.empty((len(rows), len(others)), np.float32)
    for k, other in enumerate(others):
        gap = rows - other
        out[:, k] = np.sqrt(np.einsum("ij,ij->i", gap, gap).astype(float))
    return out


def spread_out(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the ``entries`` that lie far from each other: each next one is farthest from those before."""
    chosen = [0] if len(entries) else []
    near = distances(entries, entries[chosen]).min(axis=1, initial=np.inf)
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(rows: np.ndarray, away: np.ndarray, entries: np.ndarray, pivots: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the ``entries`` to each row and its squared distance; ties go to the smaller number.

    ``away`` holds the rows' distances to the ``pivots``.
    """
    reach = distances(entries, pivots)
    bounds = np.zeros((len(rows), len(entries)), np.float32)
    for k in range(len(pivots)):
        np.maximum(bounds, np.abs(away[:, k, None] - reach[:, k]), out=bounds)
    bounds -= (away.max(axis=1) + reach.max())[:, None] * ROUNDING
    order = np.argsort(bounds, axis=1)
    best, found = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), len(entries))
    left, start, width = np.arange(len(rows)), 0, 16
    while len(left):
        tried = order[left, start:start + width]
        gaps = rows[left, None, :] - np.take(entries, tried, axis=0)
        far = np.einsum("ijk,ijk->ij", gaps, gaps)
        least = far.min(axis=1)
        first = np.where(far == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < best[left]) | ((least == best[left]) & (first < found[left]))
        best[left[better]], found[left[better]] = least[better], first[better]
        start, width = start + width, width * 2
        if start >= len(entries):
            break
        bound = np.maximum(bounds[left, order[left, start]], 0).astype(float)
        left = left[bound * bound <= best[left]]
    return found, best


class Codebooks:
    """Entries and pivots of every part position, as integers: (parts, entries, part length)."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots

    def parts(self, column: pa.Array) -> np.ndarray:
        """An Arrow column of whole vectors as (vectors, parts, part length)."""
        return matrix(column).astype(np.int64).reshape(len(column), len(self.entries), -1)

    def assigned(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of a batch of (numbers, away): number of the first row, parts, codes and squared distances."""
        away = matrix(batch["away"]).reshape(len(batch), len(self.pivots), -1)
        rows = self.parts(batch["numbers"])
        for at in range(0, len(batch), BLOCK):
            some = slice(at, at + BLOCK)
            found = [nearest_entries(rows[some, p], away[some, p], self.entries[p], self.pivots[p])
                     for p in range(len(self.entries))]
            yield at, rows[some], np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def digest(self) -> str:
        """SHA-256 of all entries' components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def with_pivot_distances(numbers: DataFrame, books: Codebooks) -> DataFrame:
    """``numbers`` and, as ``away``, each part's distance to each pivot of its position."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = books.parts(batch["numbers"])
            away = np.concatenate([distances(rows[:, p], pivots) for p, pivots in enumerate(books.pivots)], axis=1)
            ends = np.arange(0, away.size + 1, max(away.shape[1], 1), np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, away.ravel())],
                                             [*batch.schema.names, "away"])

    return numbers.mapInArrow(measured, numbers.select("*", F.lit(None).cast("array<float>").alias("away")).schema)


def improved(numbers: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, entries, length = books.entries.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, length), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, rows, codes, _ in books.assigned(batch):
                for p in range(parts):
                    np.add.at(sums[p], codes[:, p], rows[:, p])
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "members", "sums"])

    total = (numbers.select("numbers", "away").mapInArrow(summed, "part long, entry long, members long, sums array<long>")
             .groupBy("part", "entry").agg(F.sum("members"), F.array(*(F.sum(F.col("sums")[i]) for i in range(length)))))
    learned = books.entries.copy()
    for part, entry, members, sums in total.collect():  # at most parts * entries rows
        learned[part, entry] = [s // members for s in sums]
    return Codebooks(learned, books.pivots)


def compressed(vectors: DataFrame, keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
               rounds: int = ROUNDS, pivots: int = PIVOTS) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors`` (vec_id, embedding, and the columns to ``keep``), and the codebooks they refer to.

    Returns vec_id, the kept columns, code (two hex digits for each part) and error, the squared distance between the
    vector and what its code stands for. ``whole_numbers`` says which vectors have no code. The codebooks start as the
    parts of the rows with the smallest vec_id, null last and equal ids by vector; fewer rows make fewer entries. An
    entry that no part is nearest to stays as it is. An empty table has no codes.
    """
    numbers = whole_numbers(vectors, keep, parts)
    first = numbers.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(entries).select("numbers").collect()
    start = np.array([row.numbers for row in first], np.int64).reshape(len(first), parts, -1 if first else 0)
    start = start.transpose(1, 0, 2)
    books = Codebooks(start, np.stack([spread_out(part, pivots) for part in start]))
    numbers = stored(with_pivot_distances(numbers, books), "vector_parts")
    for _ in range(rounds if first else 0):
        books = improved(numbers, books)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows, codes, errors in books.assigned(batch):
                own = batch.slice(at, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(own[c] for c in ("vec_id", *keep)), pa.array([bytes(c).hex() for c in codes.astype(np.uint8)], pa.string()),
                     pa.array(errors.sum(axis=1))], ["vec_id", *keep, "code", "error"])

    shape = numbers.select("vec_id", *keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return numbers.mapInArrow(named, shape), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and the total error of its label."""
    codes, books = compressed(read(spark, folder, "embeddings"), keep=("label",))
    codes = stored(codes, "vector_codes")
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
