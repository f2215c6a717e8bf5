"""Periodic runs against a plain version that tries every period at every word."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from costlake.llm.periodic import SHORTEST, periodic_runs, word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(SHORTEST, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looped(draw, words, times):
    """``words`` with some stretches replaced by repetitions of what stands before them."""
    for _ in range(times):
        start, period = draw.randrange(len(words)), draw.randrange(1, max(2, len(words) // 2))
        for i in range(start + period, min(len(words), start + draw.randrange(2, 5) * period + draw.randrange(period))):
            words[i] = words[i - period]
    return words


@given(st.integers(0, 10**9), st.integers(1, 300), st.integers(1, 6), st.integers(0, 3))
@settings(max_examples=300, deadline=None)
def test_runs_equal_all_periods_at_all_words(seed, size, letters, loops):
    draw = random.Random(seed)
    words = looped(draw, [draw.randrange(letters) for _ in range(size)], loops)
    assert [tuple(r) for r in word_runs(np.array(words), size).tolist()] == plain_runs(words)


def test_long_runs_take_no_pair_of_every_two_places():
    for words, run in ((np.zeros(100_000), (0, 100_000, 1)), (np.arange(100_000) % 7001, (0, 100_000, 7001))):
        assert word_runs(words, len(words)).tolist() == [list(run)]


def test_runs_and_collapsed_texts_of_odd_rows(spark):
    draw = random.Random(4)
    texts = [None, "", " \t\n ", "one", "ab " * 30, "Ab ab " * 30, "a b é " * 12, "no loop at all in here",
             " ".join(looped(draw, [draw.choice("abcdefgh") for _ in range(5000)], 6)),
             *(" ".join(looped(draw, [draw.choice("abcd") for _ in range(80)], 2)) for _ in range(60))]
    rows = [(i // 2 if i else None, t, "own", "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    want = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert periodic_runs(docs.limit(0)).collect() == []
