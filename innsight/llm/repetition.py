"""Quality rules on repetition: how much of a text lies in n-grams and lines that occur twice or more."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.common import WORD, map_rows
from innsight.llm.windows import covered, repeated, rolling, word_codes
from innsight.session import ship_package

# Largest share of word characters that may lie in repeated n-grams, by n-gram length, and in repeated lines: the
# limits published for the MassiveText corpus (Rae et al. 2021, "Scaling Language Models", table A1).
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_SHARE = 0.20
# Also reported, without a limit of its own: what lies in longer repeated runs lies in those of ten words too.
LONG_RUN = 20
MIN_WORDS = 10
MAX_REPEAT_WORDS_PERCENT = 20

FIGURES = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "ngram_shares array<double>, line_share double, base_failed boolean, kept boolean")


def _line_figures(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the non-space characters in them."""
    seen, lines, chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            lines += 1
            chars += sum(map(len, WORD.findall(line)))
        elif line.strip(" \t\n\v\f\r"):
            seen.add(line)
    return lines, chars


def repetition(text: str | None) -> tuple:
    """The figures of one text, in the order of ``FIGURES`` without the id."""
    text = text or ""
    words = WORD.findall(text)
    n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
    chars = int(lengths.sum())
    codes, shares, repeat_words = word_codes(words), [], 0
    for size in (*MAX_NGRAM_SHARE, LONG_RUN):
        inside = covered(repeated(rolling(codes, size)), size, n)
        shares.append(float(lengths[inside].sum()) / chars if chars else 0.0)
        if size == 5:
            repeat_words = int(inside.sum())
    dup_lines, line_chars = _line_figures(text)
    line_share = line_chars / chars if chars else 0.0
    failed = n < MIN_WORDS or 100 * repeat_words > MAX_REPEAT_WORDS_PERCENT * n
    kept = not failed and line_share <= MAX_LINE_SHARE and all(s <= m for s, m in zip(shares, MAX_NGRAM_SHARE.values()))
    return n, chars, sum(map(text.count, "#*$%&|<>")), dup_lines, repeat_words, shares, line_share, failed, kept


def repetition_figures(docs: DataFrame) -> DataFrame:
    """Repetition figures and the verdict ``kept`` for every document, computed where its row is read.

    A text fails if it has fewer than 10 words, if over 20 % of its words lie in five-word windows
    found twice or more in it, or if repeated n-grams or lines hold more of its characters than the
    limits above allow. ``ngram_shares`` holds the shares for runs of 5 to 10 and of 20 words. A null or empty text has no words and fails. Repeated rows give repeated
    results; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def rows(documents: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in documents:
            yield doc_id, *repetition(text)

    return map_rows(docs.select("doc_id", "text"), rows, FIGURES)


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the rules of ``repetition``."""
    ship_package(docs.sparkSession)

    @F.udf("boolean", useArrow=True)
    def passes(text):
        return repetition(text)[-1]

    return docs.filter(passes("text"))
