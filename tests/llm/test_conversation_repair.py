"""Conversation repair against a plain search over all edits, on chat turns made up for the test."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from innsight.llm import conversation_repair as repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def ordered(rows):
    import hashlib
    filled = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    return sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))


def plain_repair(rows):
    """Row by row, the cheapest (cost, audit, turns) for each last speaker."""
    rows, seen, counts, faults = ordered(rows), set(), [0, 0, 0], []
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]+", "", text)
        fault = 0 if not visible else 1 if (role, text) in seen else 2 if visible[-1] not in ".!?" else 3
        seen.add((role, text))
        faults.append(fault)
        if fault < 3:
            counts[fault] += 1

    def with_inserts(best):
        for _ in range(2):
            for last, (cost, audit, turns) in list(best.items()):
                for new in NEXT[last].replace("s", ""):
                    way = cost + 3, audit + "I", turns + [({"u": "user", "a": "assistant"}[new], "")]
                    best[new] = min(best.get(new, way), way, key=lambda w: w[:2])
        return best

    best = with_inserts({"": (0, "", [])})
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, turns) in best.items():
            ways = [(last, cost + 4, "D", turns)]
            if fault >= 2:
                more = 3 * (fault == 2)
                if role[:1] and role[0] in NEXT[last]:
                    ways.append((role[0], cost + more, "K", turns + [(role, text)]))
                ways += [(new, cost + more + 3, "R", turns + [({"u": "user", "a": "assistant"}[new], text)]) for new in NEXT[last].replace("s", "")]
            for new, total, edit, kept in ways:
                way = total, audit + edit, kept
                after[new] = min(after.get(new, way), way, key=lambda w: w[:2])
        best = with_inserts(after)
    cost, audit, turns = min((best[e] for e in ("", "a") if e in best), key=lambda w: w[:2])
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *counts, illegal, cost, audit), turns


def made_up_rows():
    draw, rows = random.Random(4), []
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Well. \t\n", "é. x", " "]
    for conv in range(160):
        for turn in range(draw.choice([1, 2, 3, 5, 8, 13])):
            row = (conv if conv else None, draw.choice([turn, turn, turn, turn + 3, None]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Line {turn}.")
            rows += [row] * draw.choice([1, 1, 1, 1, 2])
    return rows + [(500, t, "user" if t % 3 else "assistant", f"Long {t % 70}{'.' * (t % 4 > 0)}") for t in range(700)]


@pytest.mark.parametrize("batch", [20_000, 7])
def test_repair_matches_plain_search(spark, monkeypatch, batch):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn int, role string, text string, part int, mark string")
    monkeypatch.setattr(repair, "BATCH", batch)
    edits = repair.conversation_edits(table).cache()
    given, turns = defaultdict(list), defaultdict(list)
    for conv, *row in rows:
        given[conv].append(row)
    for r in sorted(repair.repaired_turns(table, edits).collect(), key=lambda r: r.place):
        turns[r.conv_id].append((r.role, r.text))
    found = {r.conv_id: tuple(r)[1:] for r in edits.collect()}
    assert found.keys() == given.keys()
    for conv in given:
        assert (found[conv], turns[conv]) == plain_repair(given[conv])


def test_stretches_of_any_length_give_the_same():
    draw = random.Random(8)
    symbols = [(draw.choice("sua?"), draw.randrange(4)) for _ in range(400)]
    grammar = repair.Grammar()
    rows = np.array([grammar.row(*s) for s in symbols])
    whole = grammar.matrices[grammar.roots(rows.copy(), np.arange(400) == 399)[0]]
    step = grammar.matrices[rows[0]]
    for row in rows[1:]:
        step = repair.product(step, grammar.matrices[row])
    text = lambda m: [[w and (w[0], str(w[1])) for w in r] for r in m]
    assert text(whole) == text(step)


def test_no_rows(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    edits = repair.conversation_edits(table)
    assert edits.count() == repair.turn_digests(repair.repaired_turns(table, edits)).count() == 0
