"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from innsight.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, letters, least, ratio=2):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def made_up_texts():
    draw = random.Random(11)
    words = ["".join(draw.choices("abÉé", k=draw.randint(1, 7))) for _ in range(400)] + ["ß" * 3000, "ß" * 2999, "ÿ×÷à"]
    common = [draw.choice(words) for _ in range(60)]
    texts = [" 1".join(draw.choices(words, k=200) + draw.choices(common, k=draw.randint(0, 300))) for _ in range(12)]
    return [None, "", " \n", "12 日本", texts[0], *texts]


@pytest.mark.parametrize("part, block", [(20_000, 512), (7, 3)])
def test_variants_match_all_pairs(spark, monkeypatch, part, block):
    monkeypatch.setattr(spelling, "SLICE", part)
    monkeypatch.setattr(spelling, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n long, word string")
    for letters, least in ((5, 3), (1, 2)):
        found = [tuple(r) for r in spelling.spelling_variants(docs, letters, least).collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected(texts, letters, least)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, ratio=1)
