"""Numpy helpers for runs of consecutive units (words or bytes) of one text, given as 64-bit codes."""

from __future__ import annotations

import numpy as np
import pandas as pd

_BASE = 0x9E3779B97F4A7C15 | 1


def word_codes(words: list[str]) -> np.ndarray:
    """A 64-bit code per word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def rolling(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive codes; runs are joined from runs of doubled length."""
    count = len(codes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, done, block, size = None, 0, codes.astype(np.uint64, copy=False), 1
    while True:
        if n & size:
            part = block[done:done + count]
            out = part.copy() if out is None else out * np.uint64(pow(_BASE, size, 1 << 64)) + part
            done += size
        if done == n:
            return mixed(out)
        block = block[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + block[size:]
        size *= 2


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated(hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether it occurs twice or more."""
    if len(hashes) < 2:
        return np.zeros(len(hashes), bool)
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def covered(starts: np.ndarray, n: int, length: int) -> np.ndarray:
    """Units covered by the runs of ``n`` units that begin at the marked starts."""
    edges = np.zeros(length + 1, np.int32)
    edges[:len(starts)] += starts
    edges[n:n + len(starts)] -= starts
    return np.cumsum(edges[:length]) > 0
