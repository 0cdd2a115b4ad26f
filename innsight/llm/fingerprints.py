"""Document fingerprints by consistent weighted sampling.

A text's terms are its five-word runs, weighted by how often they occur, and its single words at a
quarter of that, so that very short texts can be compared too. Each sample draws for every term two
gamma variates and an offset from a 64-bit hash of term and sample, and keeps the term and weight level with the least
value. Two texts agree on a sample with the probability of their generalised Jaccard similarity:
the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.common import WORD, map_rows
from innsight.llm.windows import mixed, rolling, word_codes

SAMPLES = 64
RUN, WORD_WEIGHT = 5, 0.25
# Both gamma variates are drawn from this many cells of equal probability, and then exactly within the cell.
CELL_BITS = 9
# Terms hashed at a time: few enough for their hashes to stay in a processor's cache.
BLOCK = 1_000
# Characters of the texts whose fingerprints are drawn together.
BATCH_CHARS = 200_000


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    return mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def _gamma(above: np.ndarray) -> np.ndarray:
    """The values that a gamma variate of shape 2 exceeds with the given probabilities, by Newton's method."""
    rest = -np.log(above)
    x = rest + np.sqrt(2 * rest) + 1e-300
    for _ in range(5):
        x -= (x - np.log1p(x) - rest) * (1 + x) / x
    return x


@lru_cache(maxsize=1)
def _cells() -> tuple[np.ndarray, np.ndarray]:
    """Pairs of cells by the least value that a term of weight 1 can have there, and these values' logarithms."""
    n = 1 << CELL_BITS
    edges = np.array([np.inf, *_gamma(np.arange(1, n) / n), 0.0])
    with np.errstate(divide="ignore"):
        least = (np.log(edges[1:])[None, :] - edges[:-1, None]).ravel()
    order = np.argsort(least, kind="stable")
    return order, least[order]


def _uniform(hashes: np.ndarray, number: int) -> np.ndarray:
    """Numbers above 0 and up to 1, from all bits of the hashes."""
    return ((mixed(hashes ^ np.uint64(number * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53


def _values(hashes: np.ndarray, log_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value (the least wins) and weight level of terms, from their hashes for a sample."""
    cells, n = _cells()[0][hashes >> np.uint64(64 - 2 * CELL_BITS)], 1 << CELL_BITS
    r = _gamma(((cells >> CELL_BITS) + _uniform(hashes, 1)) / n)
    c = _gamma(((cells & n - 1) + _uniform(hashes, 2)) / n)
    offset = _uniform(hashes, 3)
    level = np.floor(log_weight / r + offset)
    return np.log(c) - r * (level - offset + 1), level


def weighted_terms(text: str) -> dict[float, np.ndarray]:
    """The distinct terms of a text by weight."""
    codes = word_codes(WORD.findall(text))
    out: dict[float, list[np.ndarray]] = {}
    for terms, unit in ((rolling(codes, RUN), 1.0), (mixed(codes), WORD_WEIGHT)):
        terms, counts = np.unique(terms, return_counts=True)
        for count in np.unique(counts):
            out.setdefault(unit * float(count), []).append(terms[counts == count])
    return {w: np.sort(np.concatenate(t)) for w, t in out.items()}


def _candidates(terms: np.ndarray, log_weights: np.ndarray, samples: np.ndarray, bound: float) -> Iterator[tuple]:
    """Hash, term, log weight and sample of all terms whose value in a sample may be up to ``bound``."""
    cells = np.searchsorted(_cells()[1], bound + log_weights, "right").astype(np.uint64)
    most = ((cells - np.uint64(1)) << np.uint64(64 - 2 * CELL_BITS)) + np.uint64((1 << 64 - 2 * CELL_BITS) - 1)
    for start in range(0, len(terms), BLOCK):
        part = slice(start, start + BLOCK)
        hashes = terms[part, None] * _multipliers()[samples]
        found = np.flatnonzero(hashes <= most[part, None])
        term, sample = np.divmod(found, len(samples))
        yield hashes.ravel()[found], terms[part][term], log_weights[part][term], samples[sample]


def fingerprints(texts: list[str | None]) -> list[str]:
    """Four hexadecimal digits for each sample of each text. All texts without words have the same fingerprint."""
    weighted = [weighted_terms(text or "") for text in texts]
    terms = [np.concatenate(list(own.values())) if own else np.zeros(0, np.uint64) for own in weighted]
    log_weights = [np.log(np.repeat(list(own), [len(t) for t in own.values()])) for own in weighted]
    totals = np.array([sum(weight * len(t) for weight, t in own.items()) for own in weighted])
    winner = np.zeros((len(texts), SAMPLES), np.uint64)
    # The least value of a sample is exponential with the total weight as its rate. Terms that cannot be below
    # a bound are left out by their hash alone; samples without a value below it are searched with a higher one.
    bounds, unsettled = np.log(3 / np.maximum(totals, WORD_WEIGHT)), np.repeat(totals[:, None] > 0, SAMPLES, axis=1)
    while unsettled.any():
        owners, parts = [], []
        for i in np.flatnonzero(unsettled.any(axis=1)).tolist():
            for part in _candidates(terms[i], log_weights[i], np.flatnonzero(unsettled[i]), bounds[i]):
                parts.append(part)
                owners.append(i)
        owner = np.repeat(owners, [len(part[0]) for part in parts])
        hashes, found, log_weight, samples = map(np.concatenate, zip(*parts))
        values, levels = _values(hashes, log_weight)
        below = np.flatnonzero(values <= bounds[owner])
        below = below[np.argsort(-values[below])]
        # Of the entries written to one sample the last, with the least value, stays.
        place = owner[below], samples[below]
        winner[place] = found[below] + levels[below].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        unsettled[place] = False
        bounds += np.log(4)
    digits = (mixed(winner) >> np.uint64(48)).astype(">u2")
    return [own.tobytes().hex() for own in digits]


def fingerprint(text: str | None) -> str:
    return fingerprints([text])[0]


def fingerprint_columns(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each of the given text columns (text column: new name).

    Null and empty texts are alike. Every row is treated by itself, so repeated rows give repeated
    results; all other columns stay.
    """
    def fingerprinted(texts: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0

        def finished() -> Iterator[tuple]:
            prints = fingerprints([text for row in held for text in row[:len(names)]])
            for i, row in enumerate(held):
                yield *row[len(names):], *prints[i * len(names):(i + 1) * len(names)]

        for row in texts:
            held.append(row)
            size += sum(len(text or "") for text in row[:len(names)])
            if size >= BATCH_CHARS or len(held) >= 1000:
                yield from finished()
                held, size = [], 0
        if held:
            yield from finished()

    kept = [c for c in rows.columns if c not in names]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(kept).schema), *(f"`{n}` string" for n in names.values())])
    return map_rows(rows.select(*names, *kept), fingerprinted, schema)


def likeness(one: Column, other: Column) -> Column:
    """The share of samples on which two fingerprints agree: an estimate of the texts' similarity."""
    agree = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: F.substr(one, i * 4 + 1, F.lit(4)) == F.substr(other, i * 4 + 1, F.lit(4)))
    return F.size(agree) / F.lit(float(SAMPLES))
