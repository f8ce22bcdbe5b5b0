"""The corpus pipeline's stages on small documents with odd rows."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, lines int, mix_pass string"


def prose(seed: int, words: int = 80) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abdeilmnorstu"), 6)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    stock = "All rights reserved by the made up press of this test"
    texts = {i: f"{prose(i)}\n{stock}\n{prose(i + 500)}" for i in range(60)}
    # A made-up credential; near and exact copies; texts without enough words; a very long one.
    texts |= {100: f"{prose(100)} password = hunter2hunter2", 101: prose(101, 200), 102: prose(101, 200) + " end", 103: prose(101, 200)}
    texts |= {104: None, 105: "", 106: " \n ", 107: "one", 108: prose(108, 30_000)}
    rows = [(i, t, None, "web" if i % 4 else None, None, "x", i, "y") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3], (None, prose(900), *rows[0][2:])], SCHEMA)


def test_every_stage_does_its_part(spark, documents):
    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "").collect()
        docs = spark.createDataFrame(result, SCHEMA)
        kept.append(result)
    good, distinct, masked, mixed = kept
    assert {r.doc_id for r in good} == {*range(60), 100, 101, 102, 103, 108, None}
    texts = {r.doc_id: r.text for r in good}
    assert all(texts[i] == f"{prose(i)}\n{prose(i + 500)}" for i in range(60) if i % 4)
    assert all(r.n_chars == len(r.text) and r.kept == "x" and r.lines == (r.doc_id or 0) for r in good)
    assert {r.doc_id for r in distinct} == {*range(60), 100, 101, 108, None}
    assert [r.text for r in masked if r.doc_id == 100] == [f"{prose(100)} [secret]"]
    assert {r.doc_id for r in mixed} == {r.doc_id for r in masked}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in mixed}


def test_copies_that_share_four_fifths_are_one_document(spark):
    words = prose(7, 200).split()
    edited = ["changed" if i in (40, 80, 120, 160) else w for i, w in enumerate(words)]  # 176 of 216 shingles
    more = ["changed" if i in (20, 50, 80, 110, 140) else w for i, w in enumerate(words[::-1])]  # 171 of 221
    texts = [words, edited, words[::-1], more]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()} == {0, 2, 3}


def test_rows_are_removed_by_their_own_text(spark):
    a, b = prose(1, 200), prose(2, 200)
    rows = [(5, a), (5, b), (3, b + " end"), (7, a[::-1]), (7, a[::-1]), (8, "too short"), (8, prose(3, 90)), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'s' as source", "1L as n_chars")
    good = corpus_pipeline.good_documents(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in good.collect()) == sorted([*rows[:5], rows[6]])
    distinct = corpus_pipeline.distinct_documents(spark, good, "")
    assert sorted((r.doc_id, r.text) for r in distinct.collect()) == sorted([rows[0], rows[2], rows[3], rows[6]])


def test_stages_on_an_empty_table(spark, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), "").count() == 0
