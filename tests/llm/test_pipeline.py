"""Every stage keeps what it should of a small corpus and returns the columns of documents."""

import os
import random

import corpus_pipeline
from tripgraph.llm import queries


def test_stages_in_turn(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test")
        assert docs.columns == before.columns, name
        assert docs.count() > 0.5 * before.count(), name
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()


def test_empty_corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_passages_of_fifty_words_go_and_the_rest_stays(spark):
    rng = random.Random(8)

    def words(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))

    passage, phrase = words(52), words(12)
    texts = [words(90) + " " + passage + " " + words(5), passage + words(40), words(70) + phrase, phrase + words(70), words(300)]
    docs = spark.createDataFrame([(i, t, "x", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    left = {r.doc_id: r for r in queries.without_repeated_passages(spark, docs, "").collect()}
    assert all(passage[20:-20] not in r.text for r in left.values())
    assert all(left[i].text == texts[i] for i in (2, 3, 4))
    assert texts[0].startswith(left[0].text[:400]) and left[0].n_chars == len(left[0].text)
