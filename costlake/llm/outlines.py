"""Which sets of shingles could be similar, told from short outlines before any text moves.

An outline counts the shingles of a set in equal ranges of their hashes. Two sets differ in as many shingles at least as
their counts differ, so outlines that are too far apart rule a link out for certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.llm.tables import sent, stored

#: Ranges of an outline at least and at most. In between there is one for two to four shingles.
FEWEST, MOST = 16, 4096
#: Outlines of one group that one task compares at most.
GROUP_OUTLINES = 10_000


def outline(shingles: np.ndarray) -> bytes:
    """The number of shingles in each range of hashes, one byte each; 255 stands for all higher numbers."""
    bits = min(max(len(shingles) // 2, FEWEST), MOST).bit_length() - 1
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _folded(counts: bytes, ranges: int) -> np.ndarray:
    """An outline with neighbouring ranges joined until ``ranges`` are left."""
    found = np.frombuffer(counts, np.uint8)
    return found if len(found) == ranges else np.minimum(found.reshape(ranges, -1).sum(axis=1, dtype=np.int64), 255)


def possible_groups(sizes: np.ndarray, outlines: list[bytes], percent: int) -> np.ndarray:
    """A group number for each set. Sets that links of ``percent`` similarity could connect, directly or by way of
    others, have the same number. ``sizes`` ascend."""
    group = np.arange(len(sizes))
    ranges = np.array([len(o) for o in outlines])
    reach = np.searchsorted(sizes * percent, sizes * 100, "right")  # larger sets can't link
    first = 0
    while first < len(sizes):
        behind = int(np.searchsorted(ranges, ranges[first], "right"))
        counts = np.array([_folded(o, ranges[first]) for o in outlines[first:reach[behind - 1]]], np.int16)
        for i in range(first, behind):
            others = np.flatnonzero(group[i + 1:reach[i]] != group[i]) + i + 1
            if not len(others):
                continue
            apart = np.abs(counts[others - first] - counts[i - first]).sum(axis=1, dtype=np.int64)
            near = others[apart * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])]
            if len(near):
                group[np.isin(group, group[near])] = group[i]
        first = behind
    return group


def _regrouped(percent: int):
    """Each run of rows with one leader, split into groups that could hold links; sets without a possible partner go."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def close() -> list[tuple[int, int]]:
            rows.sort()
            names = np.array([node for _, node, _ in rows])
            group = possible_groups(np.array([size for size, _, _ in rows]), [o for _, _, o in rows], percent)
            leaders = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(leaders, group, names)
            return [(a, b) for a, b in zip(names.tolist(), leaders[group].tolist()) if a != b]

        def table(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], pa.int64()) for k in (0, 1)],
                                              ["node", "leader"])

        for batch in batches:
            found = []
            for leader, node, size, counts in zip(*(batch[c].to_pylist() for c in ("leader", "node", "size", "outline"))):
                if leader != now:
                    if len(rows) > 1:
                        found += close()
                    now, rows = leader, []
                rows.append((size, node, counts))
            yield table(found)
        if len(rows) > 1:
            yield table(close())
    return split


def possible_meetings(meets: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """``meets`` (node, leader) without the nodes that can't link with any other of their leader's group.

    ``outlines`` has a row (node, size, outline) for every node. What is left of a group may get another of its nodes as
    leader, and several groups one. Groups of more than GROUP_OUTLINES nodes stay as they are.
    """
    large = sent(stored(meets.groupBy("leader").count().filter(F.col("count") >= GROUP_OUTLINES).select("leader"), "large-groups"))
    members = meets.join(large, "leader", "left_anti").select("node", "leader")
    members = members.union(members.select("leader", "leader").distinct())
    regrouped = (members.join(outlines, "node").repartition("leader").sortWithinPartitions("leader")
                 .mapInArrow(_regrouped(percent), "node long, leader long"))
    return stored(regrouped.union(meets.join(large, "leader", "left_semi").select("node", "leader")).distinct(), "possible-meetings")
