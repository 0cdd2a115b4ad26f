"""Removing word passages that recur, found by automata compiled from the recurring phrases."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
from pyspark.sql import DataFrame

from innsight.llm.common import WORD, free_name, map_rows
from innsight.llm.recurring import Units, marked, with_runs

LENGTH, GRAM = 35, 8
# Words compiled into one automaton.
AUTOMATON_WORDS = 100_000
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def locate_phrases(length: int):
    """Confirm the phrases of ``length`` words that recur and find every place where they stand."""
    def found(stretches: list[tuple]) -> Iterator[tuple]:
        letters: dict[str, str] = {}
        written, counts = [], Counter()
        for _, _, n, words in stretches:
            # Each word gets a character of its own; surrogates are left out.
            text = "".join([letters.setdefault(w, chr(len(letters) + (1 if len(letters) < 0xD7FF else 0x801))) for w in words])
            written.append(text)
            for i in range(len(text) - length + 1):
                counts[text[i:i + length]] += n
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase, n in counts.items():
            if n > 1:
                automaton.add_word(phrase)
        if not len(automaton):
            return
        automaton.make_automaton()
        for (anchor, stretch, *_), text in zip(stretches, written):
            start = stop = -1
            for end, _ in automaton.iter(text):
                if end + 1 - length > stop:
                    if stop > 0:
                        yield anchor, stretch, start, stop
                    start = end + 1 - length
                stop = end + 1
            if stop > 0:
                yield anchor, stretch, start, stop

    def rows(stretches: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for _, group in groupby(stretches, key=lambda s: s[0]):
            for anchor, stretch, n, part in group:
                held.append((anchor, stretch, n, part.decode().split(" ")))
                size += len(held[-1][-1])
            if size >= AUTOMATON_WORDS:
                yield from found(held)
                held, size = [], 0
        if held:
            yield from found(held)

    return rows


def drop_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut from every text the words covered by a run of ``length`` words that also starts elsewhere.

    Returns all columns of ``docs`` with the shortened ``text``, and adds n_words and n_removed; where
    ``docs`` has a column of that name, it stays and the count's name begins with an underscore. Every
    copy of a passage goes, the first one too, and runs are judged on the texts as given. Kept words keep
    the white space behind them; a text without recurring runs, null included, stays as it is. ``doc_id``
    must be unique: rows that share one are cut alike.
    """
    found, words, removed = (free_name(docs, name) for name in ("runs", "n_words", "n_removed"))

    def cut(given: Iterator[tuple]) -> Iterator[tuple]:
        for text, runs, *others in given:
            words = SPACED_WORD.findall(text) if runs else WORD.findall(text or "")
            gone = marked(runs, len(words))
            if runs:
                text = "".join([w for w, g in zip(words, gone.tolist()) if not g])
            yield text, len(words), int(gone.sum()), *others

    others = [c for c in docs.columns if c != "text"]
    schema = ", ".join([f"text string, {words} bigint, {removed} bigint", *(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(others).schema)])
    joined = with_runs(docs, Units(length, min(GRAM, length), words=True), locate_phrases(length), found).select("text", found, *others)
    return map_rows(joined, cut, schema).select(*docs.columns, words, removed)
