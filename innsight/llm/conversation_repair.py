"""Cheapest repair of conversations, so that user and assistant take turns after an optional system turn.

Every row of a conversation is a symbol: who speaks and what is wrong with it. For a stretch of symbols, a
4 x 4 matrix holds the cheapest edits from each state of the conversation to each other one, and the matrix
of two stretches in a row is their min-plus product. Stretches are built by Re-Pair: the commonest pair of
neighbours becomes a symbol of its own, whose matrix is worked out once for all conversations that have it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import count, groupby, islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.common import map_rows, stored

KEEP, REROLE, DELETE, INSERT, COMPLETE = 0, 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn by each speaker; other turns may not follow.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SPEAKERS = {"u": "user", "a": "assistant"}
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
SPACE = r"\x20\x09-\x0D"
# Rows whose symbols are paired together, and the rules that a task keeps for later rows.
BATCH, RULES = 20_000, 100_000


class Rope:
    """A text made of two others, joined only when it is read."""

    __slots__ = "text", "halves"

    def __init__(self, text: str | None, halves: tuple[Rope, Rope] | None = None):
        self.text, self.halves = text, halves

    def __str__(self) -> str:
        if self.text is None:
            pieces, ahead = [], [self]
            while ahead:
                rope = ahead.pop()
                if rope.text is None:
                    ahead += reversed(rope.halves)
                else:
                    pieces.append(rope.text)
            self.text, self.halves = "".join(pieces), None
        return self.text


# From each state to each state: (cost, edits), or None if there is no way.
Matrix = list[list["tuple[int, Rope] | None"]]


def product(first: Matrix, second: Matrix) -> Matrix:
    """Cheapest ways through both; of equally cheap ones, the least edits in ASCII order.

    Equally cheap edits of the same rows never begin with one another, so what is least for a part is least
    for the whole.
    """
    out = []
    for row in first:
        best: list = [None] * 4
        for reached, further in zip(row, second):
            if reached is None:
                continue
            for state, more in enumerate(further):
                if more is None:
                    continue
                cost, known = reached[0] + more[0], best[state]
                if known is None or cost < known[0]:
                    best[state] = cost, Rope(None, (reached[1], more[1]))
                elif cost == known[0]:
                    best[state] = cost, min(known[1], Rope(None, (reached[1], more[1])), key=str)
        out.append(best)
    return out


def _inserts() -> Matrix:
    """No inserted turn, or one or two of them, whichever lead from state to state."""
    ways: Matrix = [[(0, Rope("")) if p == q else None for q in range(4)] for p in range(4)]
    for p in range(4):
        if p != USER:
            ways[p][USER] = ways[p][USER] or (INSERT, Rope("I"))
            ways[p][ASSISTANT] = ways[p][ASSISTANT] or (2 * INSERT, Rope("II"))
    ways[USER][ASSISTANT] = INSERT, Rope("I")
    return ways


INSERTS = _inserts()


def row_matrix(initial: str, fault: int) -> Matrix:
    """Edits of one row, after any inserted turns."""
    ways: Matrix = [[None] * 4 for _ in range(4)]
    for p in range(4):
        ways[p][p] = DELETE, Rope("D")
        if fault in (FINE, TRUNCATED):
            more = COMPLETE if fault == TRUNCATED else 0
            for speaker, q in FOLLOWS[p].items():
                if speaker == initial:
                    ways[p][q] = KEEP + more, Rope("K")
                elif speaker in SPEAKERS:
                    ways[p][q] = REROLE + more, Rope("R")
    return product(INSERTS, ways)


class Grammar:
    """Symbols with their matrices; a symbol for two others is made once."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.matrices: list[Matrix] = []

    def row(self, initial: str, fault: int) -> int:
        return self._number((initial, fault), lambda: row_matrix(initial, fault))

    def pair(self, left: int, right: int) -> int:
        return self._number((left, right, None), lambda: product(self.matrices[left], self.matrices[right]))

    def _number(self, key: tuple, matrix) -> int:
        if key not in self.numbers:
            self.matrices.append(matrix())
            self.numbers[key] = len(self.matrices) - 1
        return self.numbers[key]

    def roots(self, symbols: np.ndarray, ends: np.ndarray) -> list[int]:
        """One symbol for each stretch of ``symbols``; ``ends`` marks the last symbol of every stretch."""
        while True:
            pairs = symbols[:-1] << 32 | symbols[1:]
            inside = np.flatnonzero(~ends[:-1])
            kinds, often = np.unique(pairs[inside], return_counts=True)
            if not len(kinds) or often.max() < 2:
                break
            chosen = int(kinds[often.argmax()])
            at = inside[pairs[inside] == chosen]
            # In a run of one symbol, pairs overlap and every other one is taken.
            breaks = np.diff(at, prepend=-2) != 1
            at = at[(at - at[breaks][np.cumsum(breaks) - 1]) % 2 == 0]
            symbols[at] = self.pair(chosen >> 32, chosen & 0xFFFFFFFF)
            ends[at] = ends[at + 1]
            symbols, ends = np.delete(symbols, at + 1), np.delete(ends, at + 1)
        out, start = [], 0
        for end in np.flatnonzero(ends) + 1:
            rest = symbols[start:end].tolist()
            while len(rest) > 1:
                rest = [self.pair(*rest[i:i + 2]) if i + 1 < len(rest) else rest[i] for i in range(0, len(rest), 2)]
            out.append(rest[0])
            start = end
        return out


STRETCH = ("conv_id {id}, part int, batch int, costs array<bigint>, edits array<string>, initials string, first_turn bigint, last_turn bigint, "
           "turns bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint")


def _illegal(initials: list[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _stretches(rows: Iterator[tuple], most: int) -> Iterator[tuple]:
    """For sorted (conv_id, turn, initial, fault) rows, one row per conversation and batch, with its matrix."""
    grammar, part = Grammar(), TaskContext.get().partitionId()
    for batch in count():
        given = list(islice(rows, most))
        if not given:
            return
        if len(grammar.matrices) > RULES:
            grammar = Grammar()
        parts = [list(g) for _, g in groupby(given, key=lambda r: r[0])]
        ends = np.zeros(len(given), bool)
        ends[np.cumsum([len(p) for p in parts]) - 1] = True
        roots = grammar.roots(np.array([grammar.row(r[2], r[3]) for r in given], np.int64), ends)
        for rows_here, root in zip(parts, roots):
            ways = [way for row in grammar.matrices[root] for way in row]
            initials, turns = [r[2] for r in rows_here], [r[1] for r in rows_here if r[1] is not None]
            faults = Counter(r[3] for r in rows_here)
            yield (rows_here[0][0], part, batch, [w and w[0] for w in ways], [w and str(w[1]) for w in ways], f"{initials[0]:1}{initials[-1]:1}",
                   turns[0] if turns else None, turns[-1] if turns else None, len(set(turns)),
                   faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], _illegal(initials))


def _conversations(stretches: Iterator[tuple]) -> Iterator[tuple]:
    """Put the stretches of every conversation together and choose the cheapest way to an allowed end."""
    for conv_id, parts in groupby(stretches, key=lambda s: s[0]):
        ways: list = [(0, Rope("")), None, None, None]
        first = last = ended = None
        turns, sums = 0, [0] * 4
        for _, _, _, costs, edits, initials, first_turn, last_turn, n_turns, *counts in parts:
            flat = [None if cost is None else (cost, Rope(text)) for cost, text in zip(costs, edits)]
            ways = product([ways], [flat[i:i + 4] for i in range(0, 16, 4)])[0]
            sums = [a + b for a, b in zip(sums, counts)]
            if ended is not None:
                sums[3] += _illegal([ended, initials[0]])
            ended = initials[1]
            if n_turns:
                turns += n_turns - (first_turn == last)
                first, last = first_turn if first is None else first, last_turn
        done = product([ways], INSERTS)[0]
        cost, edits = min((done[q] for q in (START, ASSISTANT) if done[q]), key=lambda way: (way[0], str(way[1])))
        yield conv_id, last - first + 1 - turns if turns else 0, *sums, cost, str(edits)


def _with_order(rows: DataFrame) -> DataFrame:
    """Conversation rows without nulls in role and text (one space instead) and with a digest that orders equal turns."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("mark"))


def conversation_edits(rows: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``rows`` has conv_id, turn, role and text. Rows stand in order of turn (null first), then role and a digest
    of the text. The first of these faults counts for each: blank (white space only), duplicate (role and text
    seen earlier), truncated (the last visible character is none of ``.!?``). The edits are, by initial: Keep
    (0), Rerole to user or assistant (3), Delete (4; blank and duplicate rows must go), Insert an empty user
    or assistant turn (3). A truncated row that stays costs 3 more. What remains is empty, or an optional system turn
    and then user and assistant by turns. Roles are told apart by their first letter.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours that may not follow
    each other), cost and audit (the edits in order; of equally cheap ones, the least in ASCII order). A null conv_id
    is a conversation of its own, null roles and texts count as one space, repeated rows are duplicates, and an
    empty table gives an empty result. Other columns are ignored.

    Copies of a row are counted before they are shuffled. Conversations are sorted across tasks, so a long one
    is spread over many; only one row for each of its stretches meets in one task.
    """
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    fault = F.when(blank, BLANK).when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED).otherwise(FINE)
    keys = ["conv_id", "turn", "role", "mark"]
    counted = _with_order(rows).withColumn("fault", fault).groupBy(*keys, "fault").count()
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy("turn")) > 1
    single = counted.withColumn("seen", seen).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    faulty = F.when((F.col("fault") != BLANK) & (F.col("seen") | (F.col("copy") > 1)), DUPLICATE).otherwise(F.col("fault"))
    marked = stored(single.select(*keys, "copy", F.substring("role", 1, 1).alias("initial"), faulty.alias("fault")), "conversation-rows")

    kind = rows.schema["conv_id"].dataType.simpleString()
    ordered = marked.repartitionByRange(*keys, "copy").sortWithinPartitions(*keys, "copy").select("conv_id", "turn", "initial", "fault")
    most = BATCH
    stretches = map_rows(ordered, lambda rows: _stretches(rows, most), STRETCH.format(id=kind))
    joined = stretches.repartition("conv_id").sortWithinPartitions("conv_id", "part", "batch")
    return map_rows(joined, _conversations, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that remain after ``edits`` (of :func:`conversation_edits` for the same rows): conv_id, place, role, text.

    The turns of a conversation come one after the other in one task, which reads them as a stream.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    audits = edits.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("mark"), F.lit(0).alias("kind"))
    both = audits.unionByName(_with_order(rows).withColumn("kind", F.lit(1)))
    sorted_rows = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "mark").select("conv_id", "role", "text")

    def run(given: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(given, key=lambda r: r[0]):
            (_, _, audit), last, place = next(turns), "", count(1)
            for edit in audit:
                _, role, text = (None, None, "") if edit == "I" else next(turns)
                if edit == "D":
                    continue
                if edit != "K":
                    role = SPEAKERS["a" if last == "u" else "u"]
                last = role[0]
                yield conv_id, next(place), role, text

    return map_rows(sorted_rows, run, f"conv_id {kind}, place bigint, role string, text string")


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 over the ``role:text`` lines of each conversation in :func:`repaired_turns`: conv_id, repaired_sha256."""
    def run(given: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, lines in groupby(given, key=lambda r: r[0]):
            digest = sha256()
            for _, place, role, text in lines:
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return map_rows(turns, run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
