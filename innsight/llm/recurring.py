"""Finding passages that recur anywhere in a set of documents, without comparing documents.

A text is a sequence of units (words or bytes). A window is a run of ``length`` units; it recurs if the
same run also starts elsewhere. Each window belongs to one anchor: the run of ``gram`` units with the
least hash inside it. Equal windows have equal anchors, so:

1. every text lists its anchors, each with the stretch of text that its windows cover;
2. anchors found once are dropped, which leaves little more than the repeated text itself;
3. equal stretches are counted, and one copy of each is fetched from a document that has it;
4. the stretches of an anchor meet in one task, where a ``locate`` function finds recurring windows;
5. what it finds goes back to every document that has the stretch.

A common phrase can be the anchor of very many different stretches. These are then treated as texts of
their own, with longer anchors that tell them apart, and so on until few share one: at the latest when
anchors are as long as windows, since the windows of such an anchor are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.common import WORD, free_name, map_rows, split_by_id, stored
from innsight.llm.windows import mixed, rolling, word_codes

PLACE_BITS = np.uint64(28)
# Units in the different stretches of one anchor that one task takes together; with more, anchors get longer.
GROUP_UNITS = 200_000
# Windows of a stretch, in window lengths, where a text repeats a phrase over and over.
LONGEST_STRETCH = 4
LOCATED = "anchor bigint, stretch bigint, start int, stop int"
_BASE = 0xD1342543DE82EF95
_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class Units:
    """What texts consist of: words (joined by spaces) or UTF-8 bytes."""

    length: int
    gram: int
    words: bool

    def split(self, text: str | bytes | None) -> list[str] | bytes:
        """The units of a text, or of units that were joined before."""
        if isinstance(text, bytes):
            return text.decode().split(" ") if self.words else text
        return WORD.findall(text or "") if self.words else (text or "").encode()

    def join(self, units: list[str] | bytes) -> bytes:
        return " ".join(units).encode() if self.words else units

    def codes(self, units: list[str] | bytes) -> np.ndarray:
        return word_codes(units) if self.words else _BYTE_CODES[np.frombuffer(units, np.uint8)]

    def with_longer_anchors(self) -> Units:
        """Anchors half way to the length of windows; as long as these if that is near."""
        missing = self.length - self.gram
        return replace(self, gram=self.length if 4 * missing < self.length else self.gram + (missing + 1) // 2)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def anchors(codes: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash, first unit, end and number of the anchor's places, for each stretch of one text."""
    n = len(codes)
    if n < units.length:
        return (np.empty(0, np.uint64),) * 5
    grams = rolling(codes, units.gram)
    low = np.uint64((1 << int(PLACE_BITS)) - 1)
    ranked = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    least = _sliding_min(ranked, units.length - units.gram + 1)
    window = np.arange(len(least))
    place = window + ((least - window.astype(np.uint64)) & low).astype(np.int64)
    anchor, moved = grams[place], np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    other = np.append(True, anchor[moved[1:]] != anchor[moved[:-1]])
    # Where a phrase repeats, its anchor does too. Stretches then begin at places of the anchor, and what stands before and behind
    # the repeats has stretches of its own, so that those in between are the same in all texts.
    runs = np.flatnonzero(other)
    run = np.cumsum(other) - 1
    since = moved - place[moved[runs]][run] - 1
    left = np.append(moved[runs[1:]], len(least))[run] - moved
    longest, behind = LONGEST_STRETCH * units.length, units.length - units.gram + 1
    block = np.where(left > behind + longest, since // longest, np.where(left > behind, n + since // -(-units.length // 2), 2 * n))
    first = moved[other | np.append(True, block[1:] != block[:-1])]
    end = np.append(first[1:], len(least)) - 1 + units.length
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(_BASE, n))])
    stretch = (sums[end] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), n)[first]
    return anchor[first], mixed(stretch ^ (end - first).astype(np.uint64)), first, end, np.diff(np.searchsorted(moved, np.append(first, len(least))))


def _anchor_rows(texts: DataFrame, units: Units) -> DataFrame:
    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, n, text in given:
            anchor, stretch, first, end, places = anchors(units.codes(units.split(text)), units)
            for row in zip(anchor.view(np.int64).tolist(), stretch.view(np.int64).tolist(), first.tolist(), end.tolist(), places.tolist()):
                yield doc_id, n, *row

    return map_rows(texts.select("doc_id", "n", "text"), rows, "doc_id bigint, n bigint, anchor bigint, stretch bigint, first int, end int, places int")


def _stretch_texts(texts: DataFrame, stretches: DataFrame, units: Units) -> DataFrame:
    """Fetch each stretch from the text that carries it."""
    wanted = stretches.groupBy("carrier.doc_id").agg(
        F.collect_list(F.struct("anchor", "stretch", "n", "carrier.first", "carrier.end")).alias("wanted")).withColumnRenamed("doc_id", "_id")
    carriers, _ = split_by_id(texts.select("doc_id", "text"), stretches.select("carrier.doc_id"))
    carriers = carriers.join(wanted, F.col("doc_id") == F.col("_id")).select("text", "wanted")

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for text, stretches in given:
            parts = units.split(text)
            for s in stretches:
                yield s["anchor"], s["stretch"], s["n"], units.join(parts[s["first"]:s["end"]])

    return map_rows(carriers, rows, "anchor bigint, stretch bigint, n bigint, part binary", chunk=200)


def _joined(runs: DataFrame) -> DataFrame:
    """Runs of the same text that overlap or touch, made into one."""
    by_place = Window.partitionBy("doc_id").orderBy("first")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    apart = runs.withColumn("apart", F.when(F.col("first") <= reached, 0).otherwise(1))
    return apart.withColumn("run", F.sum("apart").over(by_place.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "run").agg(
        F.min("first").alias("first"), F.max("end").alias("end")).drop("run")


def _covered_runs(texts: DataFrame, units: Units, locate: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Runs that recurring windows cover, as rows (doc_id, first, end), in texts of which there are ``n`` copies each."""
    found = stored(_anchor_rows(texts, units), "anchors")
    # Written before the join, so that Spark can split an anchor that holds much of all text.
    again = stored(found.groupBy("anchor").agg(F.sum(F.col("n") * F.col("places")).alias("times")).filter("times > 1").select(F.col("anchor").alias("_anchor")),
                   "recurring-anchors")
    repeated = stored(found.join(again, F.col("anchor") == F.col("_anchor"), "left_semi"), "repeated-anchors")
    stretches = stored(repeated.groupBy("anchor", "stretch").agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "first", "end")).alias("carrier")), "stretches")
    # Anchors as long as windows have few different stretches: these only differ in how often one unit is repeated.
    crowded = stored(stretches.groupBy("anchor").agg(F.sum(F.col("carrier.end") - F.col("carrier.first")).alias("units"), F.count(F.lit(1)).alias("stretches"))
                     .filter((F.col("units") > GROUP_UNITS) & (F.col("stretches") > 1) & F.lit(units.gram < units.length)).select(F.col("anchor").alias("_anchor")), "crowded-anchors")
    is_crowded = F.col("anchor") == F.col("_anchor")
    together = _stretch_texts(texts, stretches.join(crowded, is_crowded, "left_anti"), units).repartition("anchor").sortWithinPartitions("anchor")
    located = stored(map_rows(together, locate, LOCATED), "located")
    if not crowded.isEmpty():
        parts = _stretch_texts(texts, stretches.join(crowded, is_crowded, "left_semi"), units)
        parts = stored(parts.select(F.monotonically_increasing_id().alias("doc_id"), "anchor", "stretch", "n", F.col("part").alias("text")), "crowded-stretches")
        inside = _joined(_covered_runs(parts, units.with_longer_anchors(), locate)).withColumnRenamed("doc_id", "_id")
        located = located.union(parts.join(inside, F.col("doc_id") == F.col("_id")).select("anchor", "stretch", F.col("first").alias("start"), F.col("end").alias("stop")))
    return repeated.join(located, ["anchor", "stretch"]).select(
        "doc_id", (F.col("first") + F.col("start")).alias("first"), (F.col("first") + F.col("stop")).alias("end"))


def recurring_runs(docs: DataFrame, units: Units, locate: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """The units of each document that recurring windows cover: doc_id and runs of (first, end).

    ``docs`` has a unique doc_id. ``locate`` gets the rows (anchor, stretch, n, part) of a partition, those
    of an anchor next to each other, and yields (anchor, stretch, first, end) for covered runs within a
    stretch. Documents without recurring windows have no row.
    """
    texts = docs.select("doc_id", F.lit(1).cast("bigint").alias("n"), "text")
    return _covered_runs(texts, units, locate).groupBy("doc_id").agg(F.collect_set(F.struct("first", "end")).alias("runs"))


def with_runs(docs: DataFrame, units: Units, locate: Callable[[Iterator[tuple]], Iterator[tuple]], name: str) -> DataFrame:
    """``docs`` with their recurring runs in a column ``name``, null where there are none; only texts that may have some are shuffled."""
    own = free_name(docs, "_id")
    runs = stored(recurring_runs(docs, units, locate), "runs")
    likely, others = split_by_id(docs, runs)
    runs = runs.select(F.col("doc_id").alias(own), F.col("runs").alias(name))
    found = likely.join(runs, F.col("doc_id") == F.col(own), "left").drop(own)
    return found.union(others.withColumn(name, F.lit(None).cast(runs.schema[name].dataType)))


def marked(runs: list | None, n: int) -> np.ndarray:
    """Which of a text's ``n`` units the given runs cover."""
    edges = np.zeros(n + 1, np.int64)
    if runs:
        np.add.at(edges, [r["first"] for r in runs], 1)
        np.add.at(edges, [r["end"] for r in runs], -1)
    return np.cumsum(edges[:n]) > 0
