"""Signatures of weighted sets whose agreement estimates weighted Jaccard similarity without bias.

A weight is cut into levels (0, 1], (1, 2], (2, 4], (4, 8] and so on. Every element has an independent
Poisson process on each level, with a rate equal to the level's width, and each of its points falls on
one component of the signature and on one unit of weight. A point counts if its unit lies within the
element's weight; a component keeps the earliest point that counts. Two sets agree on a component with
the probability of the sum of the smaller weights over the sum of the larger ones. Points come in order
of time, so a process ends once it is later than every component of its set.
"""

from __future__ import annotations

import numpy as np

from innsight.llm.windows import mixed

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures of ``n`` sets: one row of ``size`` times each, infinite for a set without elements.

    The arrays list every element with the index of its set and its whole weight, 1 or more.
    """
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    rows = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(rows)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.where(level > 0, low, 1)
    owner, weight = owner[rows], weights[rows]
    state = mixed(mixed(elements)[rows] + level.astype(np.uint64) * _STEP)
    time = np.zeros(len(rows))
    out = np.full((n, size), np.inf)
    while len(owner):
        state = mixed(state + _STEP)
        time = time - np.log1p((state >> np.uint64(11)) / -float(1 << 53)) / width
        place = mixed(state)
        component = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        unit = low + 1 + ((place >> np.uint64(32)) * width.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        going = time < out.max(axis=1)[owner]
        counts = going & (unit <= weight)
        np.minimum.at(out, (owner[counts], component[counts]), time[counts])
        owner, weight, low, width, state, time = (a[going] for a in (owner, weight, low, width, state, time))
    return out
