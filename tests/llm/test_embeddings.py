"""Links against a comparison of all pairs, and recall of the search against brute force."""

import os
import tracemalloc

import numpy as np
import pytest

from tripgraph.llm import neighbours
from tripgraph.llm.cosine_links import link_embeddings
from tripgraph.llm.neighbours import nearest_vectors

ODD = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0, 2.0]), (9006, [])]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    base = rng.standard_normal((1500, 24))
    base[300:420] = base[0] + 0.25 * rng.standard_normal((120, 24))  # many that are alike
    base[420:500] = base[rng.integers(500, 900, 80)] + 0.3 * rng.standard_normal((80, 24))
    base[500:530] = base[1]  # copies
    return base.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, v in ODD]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string").repartition(5).cache()


@pytest.mark.parametrize("together", [1024, 30])
def test_links_equal_comparison_of_all_pairs(spark, monkeypatch, vectors, table, together):
    monkeypatch.setattr("tripgraph.llm.cosine_links._TOGETHER", together)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (units @ units.T >= 0.9) | (vectors[:, None, 0] == vectors[None, :, 0])
    np.fill_diagonal(linked, True)
    root = np.arange(len(vectors))
    while True:
        new = np.where(linked, root[None, :], len(root)).min(axis=1)
        if (new == root).all():
            break
        root = new
    rows = {r.vec_id: r for r in link_embeddings(table).collect()}
    assert len(rows) == len(vectors) + len(ODD)
    found = np.array([rows[i].n_links for i in range(len(vectors))])
    wanted = linked.sum(axis=1) - 1
    assert (found <= wanted).all() and found.sum() >= 0.995 * wanted.sum()
    assert np.mean([rows[i].component_id == root[i] for i in range(len(vectors))]) > 0.995
    assert all(rows[i].kept == (rows[i].component_id == i) for i in rows)
    assert all(rows[i].n_links == 0 and rows[i].kept for i, _ in ODD)
    assert link_embeddings(table.limit(0)).count() == 0


def test_search_recall(spark, vectors, table):
    queries = table.filter("vec_id % 10 = 0")
    rows = nearest_vectors(table, queries).collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    assert set(found) == set(range(0, len(vectors), 10))
    hits = 0
    for q, some in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(distance) if i != q)[:10]
        some.sort()
        assert [r for r, _, _ in some] == list(range(1, 11))
        assert all(s == pytest.approx(distance[i], rel=1e-12) for _, s, i in some)
        assert [(s, i) for _, s, i in some] == sorted((s, i) for _, s, i in some)
        hits += len({i for _, i in best} & {i for _, _, i in some})
    assert hits >= 0.9 * 10 * len(found)


def test_search_of_few_or_no_rows(table):
    few = table.filter("vec_id < 4")
    assert nearest_vectors(few, few).count() == 12
    assert nearest_vectors(table.limit(0), few).count() == 0


def test_each_length_is_searched_by_itself(spark, vectors):
    # A third of the vectors has another length, and five have one of their own.
    rows = [(i, v.tolist()[:16] if i % 3 == 0 else v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000 + i, [float(i), 1.0]) for i in range(5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    length = {i: len(v) for i, v in rows}
    found = {}
    for r in nearest_vectors(table, table.filter("vec_id % 10 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert all(length[i] == length[q] for q, some in found.items() for i in some)
    assert found.pop(2000) == {2001, 2002, 2003, 2004}
    assert set(found) == set(range(0, len(vectors), 10)) and all(len(some) == 10 for some in found.values())
    hits = 0
    for q, some in found.items():
        others = [i for i in range(len(vectors)) if length[i] == length[q] and i != q]
        distance = ((vectors[others, :length[q]].astype(float) - vectors[q, :length[q]].astype(float)) ** 2).sum(axis=1)
        hits += len(some & {others[i] for i in np.lexsort((others, distance))[:10]})
    assert hits >= 0.9 * 10 * len(found)


def test_queries_go_on_to_further_parts_until_they_hold_enough(spark):
    # Nearly all rows are copies of one vector; the others lie in parts of very few rows.
    rng = np.random.default_rng(2)
    rows = [(i, [1.0, 2.0, 3.0, 4.0] if i >= 60 else (50 * rng.standard_normal(4)).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.filter("vec_id < 60"), recall=0.1).groupBy("query_id").count().collect()
    assert len(found) == 60 and all(r["count"] == 10 for r in found)


def test_pairs_just_above_the_limit_are_found(spark):
    rng = np.random.default_rng(3)
    first, away = rng.standard_normal((2, 4000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away -= (away * first).sum(axis=1, keepdims=True) * first
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = np.repeat([0.901, 0.92], 2000)[:, None]
    second = cosine * first + np.sqrt(1 - cosine ** 2) * away
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate((first, second)))]
    links = {r.vec_id: r.n_links for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert np.mean([links[i] > 0 for i in range(4000)]) >= 0.999


def test_routers_learn_in_tasks(spark, monkeypatch, table):
    here, fit = os.getpid(), neighbours.fit_router

    def elsewhere(*args):
        assert os.getpid() != here
        return fit(*args)

    monkeypatch.setattr(neighbours, "fit_router", elsewhere)
    assert nearest_vectors(table, table.filter("vec_id = 0")).count() == 10


def test_graph_of_a_sample_takes_little_memory():
    some = np.random.default_rng(1).standard_normal((4000, 8))
    tracemalloc.start()
    assert neighbours._nearest(some, some, 11).shape == (4000, 11)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6  # all distances take 128 MB
