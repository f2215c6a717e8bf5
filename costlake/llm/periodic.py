"""Find stretches of words that repeat with a period, such as loops in generated or scraped text, and collapse them.

Words that lie one period apart are equal over at least six words of any run, and over at least a period's length of
runs with longer periods. So equal word n-grams of the same document are seeds: two places of one n-gram name a lag,
and the equal stretch around them is followed in both directions. N-grams get longer with the lags looked for, which
keeps the places of one n-gram within reach few. A run with a short period inside the n-gram would still pair all its
places; pairs in which neither place is the run's first tell nothing new and are not formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costlake.llm.words import text_slices

#: Words of the shortest run.
SHORTEST = 12
#: Words that are equal, at least, one period apart in any run.
SEED = SHORTEST // 2
RUNS = "array<struct<start: long, length: long, period: long>>"


def repeated(pairs: np.ndarray) -> np.ndarray:
    """A number for each of the ``pairs``, the same for equal ones; -1 for those that occur once."""
    _, number, count = np.unique(pairs, return_inverse=True, return_counts=True)
    return np.where(count[number] > 1, number, -1)


def doubled(grams: np.ndarray, step: int) -> np.ndarray:
    """Numbers of the n-grams made of an n-gram and the one ``step`` words on; -1 where it occurs once."""
    longer = np.full(len(grams), -1)
    places = np.flatnonzero((grams[:-step] >= 0) & (grams[step:] >= 0)) if len(grams) > step else np.zeros(0, np.int64)
    longer[places] = repeated(grams[places] * len(grams) + grams[places + step])
    return longer


def seeds(grams: np.ndarray, low: int, high: int, near: int) -> tuple[np.ndarray, np.ndarray]:
    """Lags from ``low`` to below ``high`` between places of one n-gram, and the earlier places, in this order.

    Places of one n-gram at most ``near`` words apart form a chain, which lies in a run of its own. Pairs join two
    chains, and one of the two places opens its chain.
    """
    n = len(grams)
    places = np.flatnonzero(grams >= 0)
    index = np.sort(grams[places] * n + places)
    opening = np.diff(index, prepend=-n) > near
    opens, chain = index[opening], np.cumsum(opening) - 1
    gram, place = opens // n * n, opens % n
    found = []
    for nearest, farthest in ((place + low, np.minimum(place + high - 1, n - 1)),
                              (np.maximum(place - high + 1, 0), place - low)):
        first = np.searchsorted(index, gram + nearest)
        count = np.maximum(np.searchsorted(index, gram + farthest, "right") - first, 0)
        own = np.repeat(np.arange(len(opens)), count)
        other = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + first[own]
        own, other = own[chain[other] != own], other[chain[other] != own]
        other = index[other] % n
        found.append(np.abs(other - place[own]) * n + np.minimum(other, place[own]))
    both = np.unique(np.concatenate(found))
    return both // n, both % n


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` share before they differ or one of them ends."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        same = a[at:min(at + step, n)] == b[at:min(at + step, n)]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + step, step * 2
    return n


def word_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in ``words`` (numbers that tell words apart) as rows (start, length, period), by start and period.

    A run is a stretch of at least ``SHORTEST`` words and two periods that repeats with its smallest period and that no
    neighbouring word continues. Only runs of up to ``longest`` words are sure to be found.
    """
    words = words.astype(np.int64)
    pairs = doubled(words, 1)
    triples = np.full(len(words), -1)
    places = np.flatnonzero(pairs[:-2] >= 0)
    triples[places] = repeated(pairs[places] * len(words) + words[places + 2])
    grams, size, low, high, near = doubled(triples, 3), SEED, 1, SHORTEST, 0
    found = []
    while low <= longest // 2 and (grams >= 0).any():
        lags, places = seeds(grams, low, high, near)
        # Seeds at consecutive places belong to one stretch.
        cuts = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(lags, prepend=0) != 0))
        ends = places[np.append(cuts[1:], len(places)) - 1] if len(places) else places
        covered = (0, 0)  # the lag in hand, and how far its stretches are known
        for lag, first, last in zip(lags[cuts].tolist(), places[cuts].tolist(), ends.tolist()):
            if covered[0] == lag and first < covered[1]:
                continue
            start = first - equal_words(words[:first][::-1], words[:first + lag][::-1])
            end = last + size + equal_words(words[last + size:], words[last + size + lag:])
            covered = (lag, end)
            if end + lag - start >= max(SHORTEST, 2 * lag):
                found.append((start, end + lag - start, lag))
        grams, size = (doubled(grams, size), size * 2)
        low, high, near = high, high * 2, size // 2
    # Multiples of a run's period find the same stretch.
    runs = np.array(sorted(found), np.int64).reshape(-1, 3)
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every row of ``docs`` (doc_id, text), and its text without their repetitions.

    Returns doc_id, runs (start, length and period in words, by start and period) and collapsed, the words joined by one
    space without those that any run repeats: of a run, the first period stays. Words are separated by spaces and the
    control characters 9 to 13; their letter case counts. Null and empty texts have no runs and collapse to an empty
    text. Repeated rows stay, and other columns are not read. A row is worked on whole, whatever its length.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch["text"]):
                texts = [data[a:b].tobytes().split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                sizes = np.array([len(t) for t in texts])
                # A number of its own after each text keeps runs from reaching into the next.
                first = np.cumsum(sizes + 1) - sizes - 1
                words = np.zeros(int(sizes.sum()) + len(texts), np.int64)
                stops = first + sizes
                inside = np.ones(len(words), bool)
                inside[stops] = False
                known = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode()
                words[inside] = known.indices.to_numpy()
                words[stops] = len(known.dictionary) + np.arange(len(texts))
                runs = word_runs(words, int(sizes.max()))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                stays = np.cumsum(change) == 0
                collapsed = [b" ".join(compress(t, stays[a:b].tolist()) if not stays[a:b].all() else t)
                             for t, a, b in zip(texts, first.tolist(), stops.tolist())]
                cuts = np.searchsorted(runs[:, 0], np.append(first, len(words)))
                own = np.searchsorted(first, runs[:, 0], "right") - 1
                fields = [runs[:, 0] - first[own], runs[:, 1], runs[:, 2]]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(texts)),
                     pa.ListArray.from_arrays(cuts.astype(np.int32), pa.StructArray.from_arrays(
                         [pa.array(f) for f in fields], ["start", "length", "period"])),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id {kind}, runs {RUNS}, collapsed string")
