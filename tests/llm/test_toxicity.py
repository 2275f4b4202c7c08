"""Accuracy on held-out documents. All texts are made up for the test."""

import random

import pytest

from tripgraph.llm import toxicity


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(7)
    plain = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    bad = ["idiot", "scum", "worthless", "dummkopf", "salaud"]
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        words = [rng.choice(plain) for _ in range(rng.choice([15, 80, 400, 3000]))]
        if toxic:  # only in one part, even of a long text
            for _ in range(2 + min(len(words), 150) // 30):
                words.insert(rng.randrange(min(len(words), 150)), rng.choice(bad))
        rows.append((i, " ".join(words), "x", int(toxic)))
    return rows


def test_held_out_accuracy(spark, documents):
    docs = spark.createDataFrame([r[:3] for r in documents] + [(1000, None, "x"), (1001, "", "x")],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in documents[:600]] + [(5000, 1), (None, 0), (3, None)],
                                   "doc_id long, toxic int")
    chain = toxicity.fit_chain(*toxicity.sample_labelled(docs, labels, 1000))
    rows = {r.doc_id: r for r in toxicity.score_documents(docs, chain).collect()}
    held_out = documents[600:]
    missed = [r[0] for r in held_out if r[3] and not rows[r[0]].toxic]
    wrong = [r[0] for r in held_out if not r[3] and rows[r[0]].toxic]
    assert len(missed) <= 3 and len(wrong) <= 2
    assert not rows[1000].toxic and not rows[1001].toxic
    kept = toxicity.drop_toxic(docs, chain)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r.toxic}


def test_labels_of_one_kind_or_none(spark):
    for toxic in ([], [True] * 3, [False] * 3):
        chain = toxicity.fit_chain(["some words"] * len(toxic), toxic)
        assert chain.predict(["other words", None]).shape == (2, 5)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score_documents(docs, chain).count() == 0
