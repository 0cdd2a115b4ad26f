"""Near-duplicate documents: weighted signatures, bands, and a check of the shared five-word runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.bag_minhash import signatures
from innsight.llm.common import WORD, free_name, map_rows, sent_if_few, stored
from innsight.llm.components import components
from innsight.llm.windows import mixed, rolling, word_codes

SHINGLE, SIMILARITY = 5, 0.8
# Texts of similarity 0.8 share no band once in 20,000 times.
BANDS, ROWS = 25, 5
BATCH_WORDS = 300_000
# Texts of each side that one task compares at a time; a larger band is dealt over several.
BLOCK = 500
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word runs of a text and their counts; a shorter text is one run."""
    codes = word_codes(WORD.findall(text or ""))
    return np.unique(rolling(codes, min(SHINGLE, len(codes))) if len(codes) else codes, return_counts=True)


def counted_runs(text: str | None) -> np.ndarray:
    """A text's five-word runs as a sorted set, in which every further copy of a run has a code of its own."""
    elements, counts = shingles(text)
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(mixed(np.repeat(elements.astype(np.uint64), counts) + copy.astype(np.uint64) * _STEP))


def _bands(docs: DataFrame) -> DataFrame:
    """A digest of each text and its band keys; texts without words have no bands."""
    def finish(held: list[tuple]) -> Iterator[tuple]:
        owner = np.repeat(np.arange(len(held)), [len(h[2]) for h in held])
        times = signatures(owner, np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held]), len(held), BANDS * ROWS)
        keys = np.zeros((len(held), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for column in range(ROWS):
            keys = mixed(keys ^ times.view(np.uint64)[:, column::ROWS])
        for (doc_id, digest, elements, _), bands in zip(held, keys.view(np.int64).tolist()):
            yield doc_id, digest, bands if len(elements) else []

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for doc_id, text in texts:
            held.append((doc_id, hashlib.blake2b((text or "").encode(), digest_size=16).digest(), *shingles(text)))
            size += len(held[-1][2])
            if size > BATCH_WORDS or len(held) >= 2000:
                yield from finish(held)
                held, size = [], 0
        if held:
            yield from finish(held)

    return map_rows(docs.select("doc_id", "text"), rows, "doc_id bigint, digest binary, bands array<bigint>")


def _links_to_centres(members: DataFrame, runs: DataFrame) -> DataFrame:
    """Links (a, b) of texts to the centre of each of their bands, the text that shares bands with most others."""
    def similar(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, one, other in pairs:
            shared = len(np.intersect1d(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64), assume_unique=True))
            if shared / ((len(one) + len(other)) // 8 - shared) >= SIMILARITY:
                yield a, b

    centres = members.groupBy("band").agg(F.max_by("doc_id", F.struct("near", "doc_id")).alias("b")).withColumnRenamed("band", "_band")
    pairs = members.join(centres, F.col("band") == F.col("_band")).filter("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    one, other = (runs.select(F.col("doc_id").alias(f"_{side}"), F.col("runs").alias(f"runs_{side}")) for side in "ab")
    both = pairs.join(one, F.col("a") == F.col("_a")).join(other, F.col("b") == F.col("_b"))
    return map_rows(both.select("a", "b", "runs_a", "runs_b"), similar, "a bigint, b bigint", chunk=100)


def _links_between_groups(members: DataFrame, runs: DataFrame) -> DataFrame:
    """Links (a, b) of groups that still meet in a band.

    In every such band, the texts outside its commonest group are looked up among all its texts, by counting
    shared runs in an inverted list. No pair of texts is written out, only links. Of bands with the same
    texts one is enough, and bands of two texts are settled by their centre.
    """
    held = members.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("texts"))
    bands = (held.groupBy("band").agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("group", F.struct("n", "group")).alias("common"), F.bit_xor("texts").alias("texts"))
             .filter("size > 2 and most < size")
             .groupBy("texts", "size", "most", "common").agg(F.min("band").alias("_band"))
             .select("_band", "common", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"), F.ceil((F.col("size") - F.col("most")) / BLOCK).cast("int").alias("seekers")))
    dealt = stored(members.join(bands, F.col("band") == F.col("_band")).select("doc_id", "group", "band", "common", "blocks", "seekers"), "near-open")

    def cells(sought: bool) -> DataFrame:
        own, every = ("blocks", "seekers") if sought else ("seekers", "blocks")
        place = F.pmod(F.xxhash64("doc_id"), own).cast("int").alias(own)
        return (dealt if sought else dealt.filter(F.col("group") != F.col("common"))).select(
            "doc_id", "group", "band", place, F.explode(F.sequence(F.lit(0), F.col(every) - 1)).alias(every), F.lit(sought).alias("sought")).select(
            "doc_id", "group", "band", "blocks", "seekers", "sought")

    def compare(texts: list[tuple]) -> set[tuple]:
        sought = [t for t in texts if t[3]]
        if not sought:
            return set()
        sizes, groups = np.array([len(t[5]) // 8 for t in sought]), np.array([t[4] for t in sought])
        codes = np.frombuffer(b"".join(t[5] for t in sought), np.uint64)
        order = np.argsort(codes)
        codes, owner = codes[order], np.repeat(np.arange(len(sought)), sizes)[order]
        links = set()
        for *_, is_sought, group, written in texts:
            if is_sought:
                continue
            own = np.frombuffer(written, np.uint64)
            first = np.searchsorted(codes, own)
            found = np.searchsorted(codes, own, "right") - first
            places = np.arange(found.sum()) + np.repeat(first - (np.cumsum(found) - found), found)
            shared = np.bincount(owner[places], minlength=len(sought))
            near = (shared / (len(own) + sizes - shared) >= SIMILARITY) & (groups != group)
            links.update((group, other) for other in np.unique(groups[near]).tolist())
        return links

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for _, cell in groupby(texts, key=lambda t: t[:3]):
            yield from compare(list(cell))

    keyed = cells(True).union(cells(False)).join(runs.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"))
    cell = ["band", "blocks", "seekers"]
    together = keyed.select(*cell, "sought", "group", "runs").repartition(*cell).sortWithinPartitions(*cell)
    return map_rows(together, rows, "a bigint, b bigint", chunk=100)


def _joined(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the groups that ``links`` connect made one."""
    return members.join(components(links), F.col("group") == F.col("id"), "left").select("doc_id", "band", F.coalesce("component", "group").alias("group"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: doc_id and group_id, the least doc_id of the group.

    Documents belong together if their texts are equal or are linked by pairs of a similarity of 0.8 or
    more on counted five-word runs. Equal texts are first reduced to one. Texts that share a band are first
    compared with one text of the band, its centre: of many edited copies, the one nearest to their common
    original. That joins nearly all of a large group, however large, by one comparison each. In bands that
    still hold several groups, all texts of different groups are then compared, so no link within a band is
    missed. A document without a similar one is a group by itself. Null texts count as empty, and all empty
    texts are equal. ``doc_id`` must be unique; extra columns are ignored.
    """
    signed = stored(_bands(docs), "near-bands")
    first = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("first")), "near-texts")
    distinct = signed.join(first.select(F.col("first").alias("_id")), F.col("doc_id") == F.col("_id"), "left_semi")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().filter("count > 1").select(F.col("band").alias("_band"), "count")
    near = F.sum("count").over(Window.partitionBy("doc_id"))
    members = stored(banded.join(shared, F.col("band") == F.col("_band"))
                     .select("doc_id", "band", near.alias("near"), F.col("doc_id").alias("group")), "near-members")
    ids = sent_if_few(members.select(F.col("doc_id").alias("_id")).distinct(), "near-candidates")
    candidates = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id"), "left_semi")
    runs = stored(map_rows(candidates, lambda texts: ((doc_id, counted_runs(text).tobytes()) for doc_id, text in texts), "doc_id bigint, runs binary"), "near-runs")

    members = stored(_joined(members, _links_to_centres(members, runs)), "near-members")
    members = _joined(members, _links_between_groups(members, runs))
    labels = members.select(F.col("doc_id").alias("_id"), "group").distinct()
    groups = signed.join(first.withColumnRenamed("digest", "_digest"), F.col("digest") == F.col("_digest")).select("doc_id", "first")
    return groups.join(labels, F.col("first") == F.col("_id"), "left").select("doc_id", F.coalesce("group", "first").alias("group_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose document is the first of its group."""
    own = free_name(docs, "_id")
    is_first = F.max(F.col("doc_id") == F.col("group_id"))
    # Documents to drop are far fewer than those to keep.
    dropped = near_duplicate_groups(docs).groupBy(F.col("doc_id").alias(own)).agg(is_first.alias("first")).filter("not first").select(own)
    return docs.filter("doc_id is not null").join(sent_if_few(dropped, "near-dropped"), F.col("doc_id") == F.col(own), "left_anti")
