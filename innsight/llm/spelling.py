"""Spelling variants: words of a corpus that are one letter apart, each traced to its commonest form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.common import map_rows, stored

# Runs of Latin letters, as a pattern and as the alphabet whose letters are counted (lower-cased by A-Z only).
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
ALPHABET = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
COLUMN = np.zeros(0x100, np.int64)
COLUMN[ALPHABET] = np.arange(len(ALPHABET))
# Distinct words that a task counts before it passes them on.
COUNTED = 200_000
# Words of a group that meet in one task at a time; larger groups are dealt over pairs of slices.
SLICE = 20_000
# Words and letters of one block of the Gram matrix.
BLOCK, BLOCK_LETTERS = 512, 1 << 18


def lower_ascii(text: str) -> str:
    """Lower-case A-Z and leave every other letter as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame) -> DataFrame:
    """How often each run of Latin letters occurs in ``text``: word, n. Null texts have none."""
    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        counts: Counter[str] = Counter()
        for (text,) in given:
            counts.update(LETTERS.findall(lower_ascii(text or "")))
            if len(counts) > COUNTED:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    return map_rows(docs.select("text"), rows, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _groups(words: DataFrame) -> DataFrame:
    """Deal words to groups in which all pairs one edit apart meet.

    If the shorter of two such words has m letters, either its first m // 2 letters open both words or its
    other letters end both. A word of m letters thus meets words of m and m + 1 letters in two groups, and
    as the longer one it joins the two groups of m - 1 letters. Groups of more than SLICE words are cut into
    slices, and every pair of slices forms a group of its own.
    """
    size = F.char_length("word")
    shares = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        shares += [F.concat_ws(" ", F.lit("begins"), shorter, F.substring("word", F.lit(1), half)),
                   F.concat_ws(" ", F.lit("ends"), shorter, F.right("word", shorter - half))]
    dealt = words.select("word", "n", F.explode(F.array(*shares)).alias("share"))
    large = dealt.groupBy("share").count().filter(F.col("count") > SLICE).select(F.col("share").alias("_share"), F.ceil(F.col("count") / SLICE).alias("slices"))
    sliced = dealt.join(large, F.col("share") == F.col("_share"), "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    sliced = sliced.withColumn("slice", F.pmod(F.xxhash64("word"), F.col("slices")))
    met = sliced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return met.select("share", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "slice", "word", "n")


class _Block:
    """Words side by side: letter counts, letters from the left and from the right, and where they belong."""

    def __init__(self, rows: list[tuple]):
        self.words = [r[3] for r in rows]
        self.size = np.array([len(w) for w in self.words])
        width, n = int(self.size.max()), len(rows)
        letters = np.frombuffer("".join(self.words).encode("latin-1"), np.uint8)
        line = np.repeat(np.arange(n), self.size)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        self.left, self.right = np.zeros((n, width), np.uint8), np.zeros((n, width), np.uint8)
        self.left[line, place] = letters
        self.right[line, np.repeat(self.size, self.size) - 1 - place] = letters
        self.counts = np.bincount(line * len(ALPHABET) + COLUMN[letters], minlength=n * len(ALPHABET)).reshape(n, -1).astype(float)
        self.squares = (self.counts ** 2).sum(1)
        self.group = np.array([r[0] for r in rows])
        self.slice = np.array([r[1] for r in rows])
        self.shorter = np.array([r[2] for r in rows])


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading letters each pair of rows has in common."""
    width = min(a.shape[1], b.shape[1])
    differ = a[:, :width] != b[:, :width]
    return np.where(differ.any(1), differ.argmax(1), width)


def _near_pairs(a: _Block, b: _Block, ends: bool, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of words one edit apart, each pair once when both blocks are the same.

    The product of the letter counts gives the squared distance of every pair: one edit changes it by 1 or
    2. What passes is compared letter by letter.
    """
    distance = a.squares[:, None] + b.squares - 2 * (a.counts @ b.counts.T)
    i, j = np.nonzero((distance > 0) & (distance <= 2))
    keep = (a.group[i] == b.group[j]) & (np.minimum(a.size[i], b.size[j]) == a.shorter[i]) & (np.abs(a.size[i] - b.size[j]) <= 1)
    if a is b:
        keep &= i < j
    if across:
        keep &= a.slice[i] != b.slice[j]
    i, j = i[keep], j[keep]
    short = np.minimum(a.size[i], b.size[j])
    before = np.minimum(_agreeing(a.left[i], b.left[j]), short)
    after = np.minimum(_agreeing(a.right[i], b.right[j]), short)
    keep = before + after >= np.maximum(a.size[i], b.size[j]) - 1
    if ends:
        # These pairs were already found in the group of their common beginning.
        keep &= before < short // 2
    return i[keep], j[keep]


def _near_words(rows: list[tuple], ends: bool, across: bool, most: int) -> Iterator[tuple]:
    """For (group, slice, shorter size, word, n) rows: word, number of near words, n and text of the commonest."""
    step = max(1, min(most, BLOCK_LETTERS // max(len(r[3]) for r in rows)))
    order = sorted(range(len(rows)), key=lambda k: (-rows[k][4], rows[k][3]))
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.arange(len(rows))
    found, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))
    blocks = [(start, _Block(rows[start:start + step])) for start in range(0, len(rows), step)]
    for k, (at, a) in enumerate(blocks):
        for start, b in blocks[k:]:
            i, j = _near_pairs(a, b, ends, across)
            for one, other in ((i + at, j + start), (j + start, i + at)):
                np.add.at(found, one, 1)
                np.minimum.at(best, one, rank[other])
    for k in np.flatnonzero(found):
        near = rows[order[best[k]]]
        yield rows[k][3], int(found[k]), near[4], near[3]


def near_words(words: DataFrame) -> DataFrame:
    """The words of a table (word, n) that have others one edit apart: word, n_near, and the commonest of these.

    The commonest is the one with the greatest n, then the least in code-point order: near_n, near_word.
    """
    most = BLOCK

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        # Small groups share a block; a large one has blocks of its own.
        waiting: list[tuple] = []
        group: list[tuple] = []
        key, kind, number = None, None, 0
        for share, low, high, part, word, n in chain(given, [("", 0, 0, 0, "", 0)]):
            if (share, low, high) != key:
                if len(group) > 1:
                    if waiting and (kind != waiting_kind or len(waiting) + len(group) > most):
                        yield from _near_words(waiting, *waiting_kind, most)
                        waiting = []
                    waiting, waiting_kind = waiting + group, kind
                group, key, kind, number = [], (share, low, high), (share.startswith("ends"), low != high), number + 1
            group.append((number, part, int(share.split(" ", 2)[1]) if share else 0, word, n))
        if waiting:
            yield from _near_words(waiting, *waiting_kind, most)

    keys = ["share", "low", "high"]
    partial = map_rows(_groups(words).repartition(*keys).sortWithinPartitions(*keys), rows, "word string, n_near bigint, near_n bigint, near_word string")
    nearest = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), nearest.alias("near")).select(
        "word", "n_near", (-F.col("near.n")).alias("near_n"), F.col("near.word").alias("near_word"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow a table of word and form to the end: word, root. Every turn doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("_word"), F.col("root").alias("_further"))
        turned = stored(reached.join(further, F.col("root") == F.col("_word"), "left")
                        .select("word", F.coalesce("_further", "root").alias("root"), F.col("_word").isNotNull().alias("moved")), "spelling-roots")
        reached = turned.select("word", "root")
        if turned.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """The words of all texts and the form that each is probably a variant of: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters, lower-cased by A-Z only, with at least ``least_letters`` letters and
    ``least_count`` occurrences (``n``). Two words are near if one inserted, deleted or replaced letter turns
    one into the other; ``n_near`` counts a word's near words. ``form`` is the commonest of them (ties: the
    least in code-point order), provided that it is at least ``ratio`` times as common, else null. ``root`` is
    where the forms of forms end, the word itself if it has none.

    Null and empty texts have no words, repeated rows count each time, and an empty table gives an empty
    result. Only ``text`` is read, so other columns may have any names.
    """
    if ratio <= 1:
        raise ValueError("a form must be commoner than its variants")
    words = stored(count_words(docs).filter((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), "spelling-words")
    near = near_words(words).withColumnRenamed("word", "_word")
    formed = F.col("near_n") >= ratio * F.col("n")
    placed = stored(words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", F.when(formed, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = _last_forms(placed.filter("form is not null")).withColumnRenamed("word", "_word")
    return placed.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
