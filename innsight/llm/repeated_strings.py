"""Removing byte strings that recur, found in the order of suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from innsight.llm.common import map_rows
from innsight.llm.recurring import Units, marked, with_runs
from innsight.llm.suffix_order import suffix_order
from innsight.llm.windows import covered

LENGTH, GRAM = 400, 200
# Bytes whose suffixes are ordered at a time; Spark's sort brings what belongs together and holds the rest on disk.
ORDERED_BYTES = 200_000


def runs_of(inside: np.ndarray) -> list[tuple[int, int]]:
    """First place and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def locate_strings(length: int):
    """Find the places covered by strings of ``length`` bytes that start twice or more."""
    def found(stretches: list[tuple]) -> Iterator[tuple]:
        sizes = np.array([len(s[-1]) + 1 for s in stretches])
        ends = np.cumsum(sizes)
        joined = b"\x00".join(s[-1] for s in stretches) + b"\x00"
        text = np.frombuffer(joined, np.uint8).astype(np.int64) + 2
        text[ends - 1] = 1
        own = np.ones(len(text), bool)
        for end in ends.tolist():
            own[end - length:end] = False
        order = np.array(suffix_order(np.append(text, 0)))[1:]
        order = order[own[order]].tolist()
        copies = np.repeat([s[2] for s in stretches], sizes).tolist()
        recurs = np.zeros(len(text), bool)
        for i in order:
            recurs[i] = copies[i] > 1
        for i, j in zip(order, order[1:]):
            if joined[i:i + length] == joined[j:j + length]:
                recurs[i] = recurs[j] = True
        for end, size, (anchor, stretch, *_) in zip(ends.tolist(), sizes.tolist(), stretches):
            starts = recurs[end - size:end - length]
            if starts.any():
                for run in runs_of(covered(starts, length, size - 1)):
                    yield anchor, stretch, *run

    def rows(stretches: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for _, group in groupby(stretches, key=lambda s: s[0]):
            group = list(group)
            if len(group) == 1 and group[0][2] > 1:
                # Every document with this anchor has the same text around it.
                yield *group[0][:2], 0, len(group[0][-1])
                continue
            held += group
            size += sum(len(s[-1]) for s in group)
            if size >= ORDERED_BYTES:
                yield from found(held)
                held, size = [], 0
        if held:
            yield from found(held)

    return rows


def drop_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut from every text, as UTF-8, the bytes covered by a string of ``length`` bytes that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the remaining bytes, which
    may begin or end within a character) and kept_sha256. Every copy of a string goes, the first one too,
    and strings are judged on the texts as given; they never reach from one document into another. A null
    text counts as an empty one. ``doc_id`` must be unique; extra columns are ignored.
    """
    units = Units(length, max(length // 2, 1), words=False)

    def cut(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, runs in given:
            data = (text or "").encode()
            gone = runs_of(marked(runs, len(data))) if runs else []
            kept = b"".join(data[a:b] for a, b in zip([0, *(end for _, end in gone)], [*(first for first, _ in gone), len(data)]))
            yield doc_id, len(data), len(data) - len(kept), len(gone), kept, hashlib.sha256(kept).hexdigest()

    return map_rows(with_runs(docs.select("doc_id", "text"), units, locate_strings(length), "runs"), cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
