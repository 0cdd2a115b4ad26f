"""Ordering all suffixes of a sequence by induced sorting."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> list[int]:
    """Start places of all suffixes in order. The last symbol must be the least one and occur only there.

    A suffix is small if it comes before its right neighbour's, else large. The small ones that follow a
    large one are sorted first: each piece of text between two of them gets a name by its rank, and the
    sequence of names is ordered in the same way, recursively, if names repeat. All other suffixes are
    induced: taking suffixes in order, each puts its left neighbour in the queue of that one's first
    symbol, where it keeps its turn. One pass upwards settles the large ones, one downwards the small.
    """
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int64)))
    turns = np.where(step != 0, np.arange(n - 1), n - 1)
    turns = np.minimum.accumulate(turns[::-1])[::-1]
    small = np.append(np.append(step, 1)[turns] > 0, True)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if not len(seeds):
        return [0]

    written, ends = text.astype(">u4").tobytes(), [*(4 * (seeds[1:] + 1)).tolist(), 4 * n]
    # If one piece begins another, the longer one is the smaller: the mark makes it so.
    pieces = [written[4 * a:b] + b"\xff\xff\xff\xff" for a, b in zip(seeds.tolist(), ends)]
    names = {piece: i for i, piece in enumerate(sorted(set(pieces)))}
    named = np.fromiter(map(names.__getitem__, pieces), np.int64, len(pieces))
    first = seeds[suffix_order(named) if len(names) < len(pieces) else np.argsort(named)]

    symbols, place = np.unique(text, return_inverse=True)
    symbol, is_small = place.tolist(), small.tolist()
    seeded: list[list[int]] = [[] for _ in symbols]
    for i in first.tolist():
        seeded[symbol[i]].append(i)
    large: list[list[int]] = [[] for _ in symbols]
    for c in range(len(symbols)):
        for queue in (large[c], seeded[c]):
            for i in queue:  # the queue grows meanwhile
                if i and not is_small[i - 1]:
                    large[symbol[i - 1]].append(i - 1)
    little: list[list[int]] = [[] for _ in symbols]
    little[0].append(n - 1)
    for c in range(len(symbols) - 1, -1, -1):
        for i in little[c]:
            if i and is_small[i - 1]:
                little[symbol[i - 1]].append(i - 1)
        for i in reversed(large[c]):
            if i and is_small[i - 1]:
                little[symbol[i - 1]].append(i - 1)
    return [i for c in range(len(symbols)) for queue in (large[c], reversed(little[c])) for i in queue]
