"""Each text operator on small tables made up for the test, against plain versions of the same rule."""

import os
import random
import re
import sys
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.llm import fingerprints, lm_scoring, main_text, merge_dropout, mixing, near_duplicates, passages, repeated_strings, repetition, token_counts
from innsight.llm.bag_minhash import signatures
from innsight.llm.common import map_rows, split_by_id
from innsight.llm.fingerprints import SAMPLES, fingerprint, fingerprint_columns
from innsight.llm.recurring import Units, anchors
from innsight.llm.suffix_order import suffix_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizer files")


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))


def odd_texts():
    """Made-up texts: null, empty, spaces only, repeats, copies, shared passages, other scripts, one long text."""
    draw = random.Random(3)
    passage, base = prose(draw, 60), [prose(draw, 150) for _ in range(4)]
    near = base[0].split(" ")
    near[70] = "changed"
    return [None, "", " \n\t ", "one", "a a a " * 40, *base, base[1], " ".join(near), base[2] + "\n" + passage, passage + "  " + prose(draw, 30),
            "Größe ▁ mark here \U0001f600 日本 </s>\ttab", "ABC def ABC", prose(draw, 9000), passage]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "src%d" % (i % 3) if i % 5 else None, i) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n bigint")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def covered_by_recurring(units, length):
    seen = {}
    for u in units:
        for i in range(len(u) - length + 1):
            seen[tuple(u[i:i + length])] = seen.get(tuple(u[i:i + length]), 0) + 1
    marks = []
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - length + 1):
            if seen[tuple(u[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        marks.append(gone)
    return marks


def test_recurring_passages_match_plain_search(docs, empty):
    words = [WORD.findall(t or "") for t in odd_texts()]
    gone = covered_by_recurring(words, 35)
    for row in passages.drop_passages(docs).collect():
        kept = [w for w, g in zip(words[row.doc_id], gone[row.doc_id]) if not g]
        assert (row.n_words, row.n_removed, WORD.findall(row.text or "")) == (len(words[row.doc_id]), sum(gone[row.doc_id]), kept)
        assert row.n == row.doc_id
    assert passages.drop_passages(empty).count() == 0


def test_recurring_strings_match_plain_search(docs, empty):
    data = [(t or "").encode() for t in odd_texts()]
    gone = covered_by_recurring(data, 40)
    for row in repeated_strings.drop_strings(docs, length=40).collect():
        assert bytes(row.kept) == bytes(b for b, g in zip(data[row.doc_id], gone[row.doc_id]) if not g)
        assert row.n_removed == sum(gone[row.doc_id])
    assert repeated_strings.drop_strings(empty).count() == 0


def test_longer_anchors_give_the_same(docs, monkeypatch):
    whole = {r.doc_id: r.n_removed for r in passages.drop_passages(docs).collect()}
    cut = {r.doc_id: r.kept_sha256 for r in repeated_strings.drop_strings(docs, length=40).collect()}
    monkeypatch.setattr("innsight.llm.recurring.GROUP_UNITS", 1)
    assert {r.doc_id: r.n_removed for r in passages.drop_passages(docs).collect()} == whole
    assert {r.doc_id: r.kept_sha256 for r in repeated_strings.drop_strings(docs, length=40).collect()} == cut


def test_phrase_with_a_hundred_thousand_contexts(spark, monkeypatch):
    # Made-up texts: one phrase stands in each, between words that no other text has; every thousandth text comes twice.
    sizes = spark.sparkContext.accumulator(0)
    made = spark.range(100_000).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: F.concat_ws("x", F.col("id"), i)),
                    F.lit(" ".join(f"common{i}" for i in range(12))),
                    F.transform(F.sequence(F.lit(40), F.lit(79)), lambda i: F.concat_ws("x", F.col("id"), i))).alias("text"))
    docs = made.union(made.filter("doc_id % 1000 = 0").withColumn("doc_id", F.col("doc_id") + 100_000))
    locate = passages.locate_phrases

    def bounded(length):
        def rows(stretches):
            anchor, words = None, 0
            for row in stretches:
                anchor, words = row[0], (words if row[0] == anchor else 0) + row[-1].count(b" ") + 1
                sizes.add(words > 200_000)
                yield row

        return lambda stretches: locate(length)(rows(stretches))

    monkeypatch.setattr(passages, "locate_phrases", bounded)
    removed = passages.drop_passages(docs).groupBy("n_removed").count().collect()
    assert {r.n_removed: r["count"] for r in removed} == {0: 99_900, 92: 200} and sizes.value == 0


def test_monotonous_text_has_few_stretches():
    units = Units(40, 20, words=False)
    found = anchors(units.codes(b"a" * 100_000), units)
    assert len(found[0]) < 700 and found[4].sum() == 100_000 - 39


def test_repeats_have_the_same_stretches_in_all_texts():
    # Made-up texts: a short phrase over and over, each time a different number of times and between other words.
    draw, units = random.Random(5), Units(400, 200, words=False)
    texts = [f"{prose(draw, 100)} {'again. ' * draw.randint(300, 600)}{prose(draw, 100)}".encode() for _ in range(100)]
    different = {}
    for text in texts:
        _, stretch, first, end, _ = anchors(units.codes(text), units)
        assert first[0] == 0 and end[-1] == len(text) and (end[:-1] - first[1:] == 399).all()
        different |= zip(stretch.tolist(), (end - first - 399).tolist())
    assert sum(different.values()) < sum(map(len, texts)) / 2


def test_repeats_between_many_contexts_match_plain_search(spark, monkeypatch):
    # Made-up texts, as above; groups are small, so that anchors become as long as strings.
    draw = random.Random(6)
    texts = [f"{prose(draw, 9)} {'again. ' * draw.randint(0, 90)}{prose(draw, 9)}" for _ in range(60)]
    gone = covered_by_recurring([t.encode() for t in texts], 40)
    monkeypatch.setattr("innsight.llm.recurring.GROUP_UNITS", 500)
    cut = repeated_strings.drop_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), length=40)
    assert {r.doc_id: r.n_removed for r in cut.collect()} == {i: sum(g) for i, g in enumerate(gone)}


def test_only_texts_that_are_looked_for_leave_their_place(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.concat(F.lit("d"), "id")).alias("doc_id"), F.lit("text").alias("part"))
    wanted = {f"d{i}" for i in range(7, 20_000, 50)}
    likely, others = split_by_id(docs, docs.filter(F.substring("doc_id", 2, 9).cast("int") % 50 == 7))
    likely, others = [r.doc_id for r in likely.collect()], [r.doc_id for r in others.collect()]
    assert wanted <= set(likely) and len(likely) < len(wanted) + 10 and len(likely) + len(others) == 20_000 and None in others


def test_suffix_order():
    draw = random.Random(1)
    for _ in range(300):
        text = [draw.randint(1, draw.choice([1, 2, 9])) for _ in range(draw.randint(0, 30))] + [0]
        assert suffix_order(np.array(text)) == sorted(range(len(text)), key=lambda i: text[i:])


def test_near_duplicates(docs, empty):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert len(groups) == len(odd_texts())
    assert groups[0] == groups[1] == 0 and groups[9] == 6 and groups[10] == 5
    assert all(groups[i] == i for i in (2, 3, 4, 5, 6, 7, 8, 11, 12, 13, 14, 15, 16))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_copies_are_dropped_without_moving_texts(spark, docs, monkeypatch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_duplicates.keep_one_of_each_group(docs)
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        rows = sorted(kept.collect())
        # With more ids than may be sent, texts are moved to them instead.
        monkeypatch.setattr("innsight.llm.common.MOST_SENT", 0)
        assert sorted(near_duplicates.keep_one_of_each_group(docs).collect()) == rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_near_duplicates_link_through_any_copy(spark, monkeypatch):
    # Made-up versions of two texts: each version changes a little more, so that the first and last ones differ much.
    draw, texts = random.Random(5), []
    for _ in range(2):
        words = prose(draw, 300).split(" ")
        for _ in range(40):
            words = list(words)
            for _ in range(draw.randint(1, 12)):
                words[draw.randrange(300)] = prose(draw, 1)
            texts.append(" ".join(words))
    runs = [Counter(tuple(t.split(" ")[i:i + 5]) for i in range(296)) for t in texts]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (runs[i] & runs[j]).total() >= 0.8 * (runs[i] | runs[j]).total() and group[i] != group[j]:
            least, other = sorted((group[i], group[j]))
            group = [least if g == other else g for g in group]
    assert 2 < len(set(group)) < len(texts)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.group_id for r in sorted(found)] == group


def test_signatures_estimate_weighted_overlap():
    elements, a, b = np.arange(1, 61, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.arange(60) % 7 + 1, np.arange(60) % 5 + 1
    one, other = (signatures(np.zeros(60, int), elements, w, 1, 4000)[0] for w in (a, b))
    assert abs((one == other).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_fingerprints(docs):
    texts = odd_texts()
    agree = lambda a, b: sum(a[4 * i:4 * i + 4] == b[4 * i:4 * i + 4] for i in range(SAMPLES)) / SAMPLES
    assert fingerprint(None) == fingerprint("") and fingerprint(texts[6]) == fingerprint(texts[9])
    assert agree(fingerprint(texts[5]), fingerprint(texts[10])) > 0.75 > 0.1 > agree(fingerprint(texts[5]), fingerprint(texts[6]))
    made = {r.doc_id: r.mark for r in fingerprint_columns(docs, {"text": "mark"}).collect()}
    assert made == {i: fingerprint(t) for i, t in enumerate(texts)}


def test_texts_drawn_together_have_the_fingerprints_of_single_texts(monkeypatch):
    texts, calls = odd_texts(), []
    single = [fingerprint(t) for t in texts]
    values = fingerprints._values
    monkeypatch.setattr(fingerprints, "_values", lambda *given: calls.append(1) or values(*given))
    assert fingerprints.fingerprints(texts) == single and len(calls) < len(texts)


def test_fingerprints_of_long_texts_with_mixed_weights(monkeypatch):
    # Made-up terms: two texts share 200,000 of weight 1, and each has 50,000 of weight 2 of its own.
    same = 0
    for seed in range(6):
        terms = np.random.default_rng(seed).integers(1, 1 << 63, 300_000).astype(np.uint64) * np.uint64(2)
        texts = {name: {1.0: terms[:200_000], 2.0: own} for name, own in (("one", terms[200_000:250_000]), ("other", terms[250_000:]))}
        monkeypatch.setattr(fingerprints, "weighted_terms", texts.get)
        one, other = fingerprint("one"), fingerprint("other")
        same += sum(one[i:i + 4] == other[i:i + 4] for i in range(0, 4 * SAMPLES, 4))
    assert abs(same / (6 * SAMPLES) - 0.5) < 0.08


def test_mixing_meets_targets(spark, empty):
    # Made-up sizes: one source holds most words, one has none.
    rows = [(i, "w " * (1 + i % 9) if s else None, s) for i, s in enumerate(["a"] * 900 + ["b"] * 60 + ["c"] * 60 + ["d"] * 60 + [None] * 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs)
    found = mixed.collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r.size for r in found)
    for row in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect():
        assert abs(row.taken - row.target) <= 9 and row.target <= 2 * row.size
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    assert {(r.doc_id, r.taken) for r in mixing.mix_sources(docs).collect()} == {(r.doc_id, r.taken) for r in found}
    assert mixing.mix_sources(empty).count() == 0


def test_repetition_figures(docs, empty):
    for row in repetition.repetition_figures(docs).collect():
        text = odd_texts()[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} if len(words) < 1000 else set()
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.kept == (len(words) >= 10 and row.doc_id != 4)
    assert repetition.repetition_figures(empty).count() == 0
    assert repetition.repetition("x y\n\nx y\n z\nx y")[3] == 2


def test_repeated_runs_and_lines_have_limits_of_their_own():
    # Made-up texts of 200 different words, in which some words, all of one length, come twice.
    def text(*runs):
        words = [f"w{i:03}" for i in range(200)]
        for start, n in runs:
            words[start + 100:start + 100 + n] = words[start:start + n]
        return " ".join(words)

    failed_and_kept = lambda t: repetition.repetition(t)[-2:]
    assert failed_and_kept(text()) == (False, True)
    assert failed_and_kept(text((0, 6), (20, 6))) == (False, True)  # 12 % in runs of 5 and 6 words
    assert failed_and_kept(text((0, 5), (20, 5), (40, 6))) == (False, False)  # 16 % in runs of 5 words
    assert failed_and_kept(text((0, 9))) == (False, True)  # 9 % in runs of 5 to 9 words
    assert failed_and_kept(text((0, 11))) == (False, False)  # 11 % in runs of 10 words
    lines = lambda n: "\n".join(x for i in range(40) for x in (f"line{i:02} own{i:03} text{i:02}", *["again"] * (i < n)))
    assert failed_and_kept(lines(20)) == (False, True)
    assert failed_and_kept(lines(40)) == (False, False)


@needs_model
def test_encoding_is_lossless_and_matches_the_library(docs, empty):
    import sentencepiece

    library, texts = sentencepiece.SentencePieceProcessor(model_file=MODEL), odd_texts()
    plain = merge_dropout.encoder(MODEL)
    assert all(plain.encode(t) == library.encode(t) for t in texts if t and "▁" not in t)
    encoded = merge_dropout.encode_documents(docs, MODEL, dropout=0.3, seed=5)
    rows = merge_dropout.decode_documents(encoded, MODEL).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert any(r.ids != library.encode(texts[r.doc_id] or "") for r in rows)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {r.doc_id: r.ids for r in rows}
    assert merge_dropout.encode_documents(empty, MODEL).count() == 0


@needs_model
def test_batches_are_encoded_like_single_texts_in_little_memory():
    draw = random.Random(8)
    # Made-up words, nearly all different, as in a large collection.
    texts = [("".join(draw.choices("etaoinshr  ", k=30_000)), i, i % 2) for i in range(40)] + [(t or "", i, 0) for i, t in enumerate(odd_texts())]
    encode = merge_dropout.MergeEncoder(MODEL, 0.1, 0)
    encode.encode("some words")
    tracemalloc.start()
    for text in texts:
        encode.encode(*text)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 30e6
    assert [ids.tolist() for ids in encode.encode_all(texts[-15:])] == [encode.encode(*t) for t in texts[-15:]]


@needs_model
def test_dropout_draws_anew_at_every_place_document_and_copy(spark):
    # A made-up text of one word takes many forms, each as often as with the library's own dropout.
    encode, word = merge_dropout.MergeEncoder(MODEL, 0.1, 0), "understanding"
    forms = Counter(tuple(encode.encode(word, doc_id)) for doc_id in range(20_000))
    library = Counter(tuple(encode.model.encode(word, enable_sampling=True, alpha=0.1)) for _ in range(20_000))
    assert len(forms) > 100 and all(abs(forms[f] - library[f]) < 500 for f in forms | library)
    text = " ".join([word] * 200)
    rows = spark.createDataFrame([(1, text, 1), (1, text, 2), (2, text, 1), (1, text, 1)], "doc_id bigint, text string, copy int")
    one, copy, other, again = (tuple(r.ids) for r in merge_dropout.encode_documents(rows.coalesce(1), MODEL).collect())
    assert len({one, copy, other}) == 3 and one == again


@needs_model
def test_long_and_short_chunks_merge_alike():
    encode, draw = merge_dropout.MergeEncoder(MODEL, 0.1, 0), random.Random(4)
    for _ in range(300):
        chunk, skips = "▁" + "".join(draw.choices("abcdeinorst日", k=draw.randint(1, 30))), sorted(draw.sample(range(12), 3))
        assert encode._merge_short(chunk, iter(skips)) == encode._merge_long(chunk, iter(skips))


def test_copies_of_the_mix_are_numbered(docs):
    copies = {}
    for row in mixing.mixed_documents(docs).collect():
        copies.setdefault(row.doc_id, []).append(row.copy)
    assert max(map(len, copies.values())) > 1 and all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())


@needs_model
def test_token_counts_encode_only_what_the_cache_lacks(spark, docs, tmp_path):
    import sentencepiece

    library, cache = sentencepiece.SentencePieceProcessor(model_file=MODEL), str(tmp_path / "counts")
    first = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs.filter("doc_id < 9"), MODEL, cache).collect()}
    stored = spark.read.parquet(cache).count()
    rows = token_counts.count_tokens(docs, MODEL, cache).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "")) for i, t in enumerate(odd_texts())}
    assert first.items() <= {r.doc_id: r.n_tokens for r in rows}.items()
    assert stored == 8 and spark.read.parquet(cache).count() == len(set(t or "" for t in odd_texts()))


@needs_model
def test_lattice_scores(docs, empty):
    lattice = lm_scoring.Lattice({"a": -1.0, "b": -2.0, "ab": -2.5}, -9.0)
    assert lattice.forward("ab")[-1] == pytest.approx(np.logaddexp(-3.0, -2.5))
    assert lattice.forward("é")[-1] == -18.0
    rows = lm_scoring.score_documents(docs.withColumn("held_out", F.col("doc_id") % 4 == 1), MODEL).collect()
    tokens = {i: [*WORD.findall((t or "").lower() if (t or "").isascii() else (t or "")), ""] for i, t in enumerate(odd_texts())}
    counts = {}
    for i, words in tokens.items():
        for w in words if i % 4 != 1 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in rows:
        if (odd_texts()[r.doc_id] or "").isascii():
            base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
            assert r.base_score == pytest.approx(base) and r.n_known == sum(w in counts for w in tokens[r.doc_id])
        assert r.train_tokens == total and r.score < 0 and r.n_tokens == len(tokens[r.doc_id])
    assert lm_scoring.score_documents(empty.withColumn("held_out", F.lit(False)), MODEL).count() == 0


def test_main_text(spark):
    # Made-up pages; data-main marks what the model shall learn.
    page = ('<nav><a href="/">Home</a></nav><article data-main><h1>Title {0}</h1><p>A sentence of the story,&nbsp;number {0} &amp; more.</p>'
            '<p>Another   one.</article><div class="comments"><p>I liked this story a lot, {0}.</p></div><footer>&copy; Paper</footer><script>x="</p>"</script>')
    labelled = spark.createDataFrame([(page.format(i),) for i in range(20)] + [(None,)], "html string")
    model = main_text.fit_page_model(labelled)
    given = spark.createDataFrame([(1, "u", page.format(99).replace(" data-main", "")), (2, None, None), (3, "v", "")], "page_id bigint, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(given, model).collect()}
    text = "Title 99\nA sentence of the story, number 99 & more.\nAnother one."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_pages_without_head_end_tag_and_with_formulas():
    # Made-up pages.
    blocks = lambda html: [text for text, *_ in main_text.page_blocks(html)]
    for start in ("<body>", "<article>", "<img src=x>", ""):
        assert blocks(f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{start}Story<p>More") == ["Story", "More"]
    assert blocks("<head><noscript><p>Hidden</p></noscript><title>Name</title></head><body><p>Story") == ["Story"]
    formula = "<math><mrow><mi>a</mi><mo>=</mo><mfrac><mn>1</mn><mi>b</mi></mfrac></mrow></math>"
    assert blocks(f"<p>Let {formula} hold.</p><p>Then") == ["Let a=1b hold.", "Then"]


def test_only_block_elements_end_a_block():
    # Made-up pages.
    blocks = lambda html: [text for text, *_ in main_text.page_blocks(html)]
    assert blocks("<p>one <svg><title>x</title><g><path d='1'/><text>icon</text></g></svg> two</p><p>three") == ["one two", "three"]
    assert blocks("<p>one <script>x='</p>'</script>two <button><div>Share</div></button> three</p>") == ["one two three"]
    assert blocks("<p><ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby> is <label>one</label> sign</p>") == ["漢kan is one sign"]
    assert blocks("<p>See <object data=x>the fallback</object> here</p>") == ["See the fallback here"]
    assert blocks("<div><p>one <svg><g>icon</p><p>two</p></div>three") == ["one", "two", "three"]


def test_stages_keep_clashing_columns_and_odd_rows(docs, empty):
    # Columns named like the operators' own ones keep their values.
    names = ["_id", "runs", "n_words", "n_removed", "copy", "_repeats", "group_id", "kept"]
    own = docs.select("doc_id", "text", "source", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for stage in (repetition.keep_unrepetitive, near_duplicates.keep_one_of_each_group, passages.drop_passages, mixing.mixed_documents):
        for row in stage(own).select(own.columns).collect():
            assert all(row[name] == f"{name}{row.doc_id}" for name in names)
        assert stage(own.limit(0)).count() == 0


def test_workers_return_memory_after_a_task(spark):
    def megabytes():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    def fill(rows):
        before, held = megabytes(), [bytes(1000) for _ in range(200_000)]
        sys.last_of_test = held[-1]  # what is still in use behind freed memory keeps the C library from shrinking it
        yield from ((os.getpid(), before) for _ in rows)

    def look(rows):
        yield from ((os.getpid(), megabytes()) for _ in rows)

    schema = "pid long, mb long"
    before = dict(map(tuple, map_rows(spark.range(0, 1, 1, 1), fill, schema).collect()))
    after = dict(map(tuple, map_rows(spark.range(0, 64, 1, 64), look, schema).collect()))
    assert before.keys() <= after.keys() and all(after[pid] < mb + 100 for pid, mb in before.items())
