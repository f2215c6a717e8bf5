"""Outlines of sets never rule out a link."""

from __future__ import annotations

import numpy as np
import pytest

from costlake.llm.outlines import outline, possible_groups


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    return 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))


@pytest.mark.parametrize("percent", [50, 80, 90])
@pytest.mark.parametrize("crowded", [False, True])
def test_linked_sets_stay_together(percent, crowded):
    draw = np.random.default_rng(percent)
    sets = []
    for size in draw.integers(1, 900, 40):
        # Crowded sets have all hashes in one range, whose count then passes 255.
        base = draw.integers(0, 1 << (40 if crowded else 63), size).astype(np.uint64)
        for share in (1, 0.97, 0.9, 0.7):
            other = draw.integers(0, 1 << (40 if crowded else 63), int(size * (1 - share) * draw.random())).astype(np.uint64)
            sets.append(np.unique(np.concatenate([base[:max(int(size * share), 1)], other])))
    sets.sort(key=len)
    group = possible_groups(np.array([len(s) for s in sets]), [outline(s) for s in sets], percent)
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j], percent)]
    assert len(linked) > 30
    assert all(group[i] == group[j] for i, j in linked)


def test_unrelated_sets_are_told_apart():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 1 << 63, 320).astype(np.uint64) * np.uint64(2)) for _ in range(200)]
    sets.sort(key=len)
    assert len(set(possible_groups(np.array([len(s) for s in sets]), [outline(s) for s in sets], 80))) == 200
