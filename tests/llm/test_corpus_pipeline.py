"""Each stage on made-up documents, with a case that it must act on beside ones that it must leave alone."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_small_cases import needs_model, prose


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    passage, changed = prose(draw, 60), prose(draw, 200).split(" ")
    edited = [*changed[:100], "edited", *changed[101:]]
    return {0: None, 1: "", 2: "too short", 3: "again and again it says so " * 20, 4: " ".join(changed), 5: " ".join(edited), 6: " ".join(changed),
            7: f"{prose(draw, 50)} {passage} {prose(draw, 50)}", 8: f"{prose(draw, 90)}\n{passage}", **{i: prose(draw, 120) for i in range(9, 40)}}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 9 else "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")


def test_quality_rules(spark, docs, texts):
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id: r.text for r in kept.collect()} == {i: t for i, t in texts.items() if i > 3}


def test_near_duplicates(spark, docs, texts):
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id: r.text for r in kept.collect()} == {i: t for i, t in texts.items() if i not in (1, 5, 6)}


def test_repeated_passages(spark, docs, texts):
    rows = {r.doc_id: r for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert set(rows) == set(texts) and rows[0].text is None
    assert [len(rows[i].text.split()) for i in (3, 4, 5, 6, 7, 8)] == [0, 0, 1, 0, 100, 90]
    assert all(rows[i].text == texts[i] for i in (1, 2, *range(9, 40))) and all(r.n_chars == len(r.text) for r in rows.values() if r.text is not None)


def test_source_mix(spark, docs, texts):
    taken = corpus_pipeline.source_mix(spark, docs, "")
    rows = taken.collect()
    assert set(docs.columns) <= set(taken.columns) and all(r.text == texts[r.doc_id] for r in rows)
    words = sum(len((t or "").split()) for t in texts.values())
    assert abs(sum(len((r.text or "").split()) for r in rows) - 1.5 * words) < 200


@needs_model
def test_tokens(spark, docs, texts):
    rows = corpus_pipeline.tokens(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == set(texts) and all((r.n_pieces > 0) == bool(texts[r.doc_id]) for r in rows)


@needs_model
def test_all_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found and found <= {4, *range(7, 40)}
