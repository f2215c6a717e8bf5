"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import numpy as np

from costlake.llm.part_codes import compressed, nearest_entries, distances, spread_out, vector_codes

SHAPE = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of integer ``rows`` in order of vec_id."""
    cut = rows.reshape(len(rows), parts, -1)
    codes, errors, books = [], 0, []
    for p in range(parts):
        part, book = cut[:, p], cut[:entries, p].copy()
        for step in range(rounds + 1):
            far = ((part[:, None] - book[None]) ** 2).sum(-1)
            near = far.argmin(1)
            for e in range(len(book) if step < rounds else 0):
                if (near == e).any():
                    book[e] = part[near == e].sum(0) // (near == e).sum()
        codes.append(near)
        errors = errors + far.min(1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in code) for code in zip(*codes)], errors.tolist(), np.stack(books)


def test_codes_equal_all_comparisons(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(0, 0.1, (700, 12)).astype(np.float32)
    vectors[200:450] = vectors[7]  # a large group of copies
    rows = [(i, v.tolist(), None if i % 3 == 0 else i % 2, "own") for i, v in enumerate(vectors)]
    unusable = [(800, None, 1, ""), (801, [None] * 12, 1, ""), (802, [float("nan")] * 12, 1, ""),
                (803, [float("inf")] * 12, 1, ""), (804, [0.5] * 3, 1, ""), (805, [1e30] * 12, 1, ""), (806, [], 1, "")]
    table = spark.createDataFrame(rows[::-1] + unusable, SHAPE)
    codes, books = compressed(table, keep=("label",), entries=40, rounds=3)
    want, errors, entries = plain_codes(np.floor(vectors.astype(float) * 1024).astype(np.int64), 4, 40, 3)
    got = sorted(codes.collect())
    assert [r.code for r in got] == want and [r.error for r in got] == errors
    assert (books.entries == entries).all()
    assert {r.label for r in got} == {None, 0, 1}


def test_ties_go_to_the_smaller_number_and_bounds_are_safe():
    draw = np.random.default_rng(2)
    entries = np.repeat(draw.integers(-3, 3, (30, 2)), 3, axis=0)
    rows = draw.integers(-4, 4, (500, 2))
    pivots = spread_out(entries, 5)
    found, far = nearest_entries(rows, distances(rows, pivots), entries, pivots)
    every = ((rows[:, None] - entries[None]) ** 2).sum(-1)
    assert (found == every.argmin(1)).all() and (far == every.min(1)).all()


def test_few_repeated_and_no_vectors(spark):
    few = spark.createDataFrame([(2, [1.0, 2.0, 3.0], 1, ""), (2, [1.0, 2.0, 3.0], 1, ""), (None, [0.0, 0.0, 9.0], 1, "")], SHAPE)
    codes, books = compressed(few)
    assert sorted(r.error for r in codes.collect()) == [0, 0, 0]
    assert books.entries.shape == (4, 3, 1)  # a zero completes the fourth part
    assert compressed(few.limit(0))[0].count() == 0


def test_errors_of_equal_labels_add_up(spark, scratch):
    draw = np.random.default_rng(9)
    rows = [(i, draw.normal(0, 1, 8).tolist(), [None, 1, 2][i % 3], "") for i in range(400)]
    spark.createDataFrame(rows, SHAPE).write.parquet(f"{scratch}/embeddings.parquet")
    got = vector_codes(spark, scratch).collect()
    assert len(got) == 400 and len({r.codebooks_sha256 for r in got}) == 1
    for k in range(3):
        of_label = [r for r in got if r.vec_id % 3 == k]
        assert {r.label_error for r in of_label} == {sum(r.error for r in of_label)}
