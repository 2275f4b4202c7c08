"""Codebooks and codes against the same rounds in whole Python numbers."""

import math

import numpy as np
import pytest

from tripgraph.llm.vector_codes import encode_vectors, fit_codebooks


def plain_codebooks(vectors, parts, entries, rounds, scale):
    """``vectors`` in the order of their identities."""
    cut = len(vectors[0]) // parts
    pieces = [[tuple(math.floor(scale * float(x)) for x in v[p * cut:(p + 1) * cut]) for v in vectors] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), i) for i, entry in enumerate(book))[::-1]

    books = [some[:entries] for some in pieces]
    for _ in range(rounds):
        for p, some in enumerate(pieces):
            members = {}
            for piece in some:
                members.setdefault(nearest(piece, books[p])[0], []).append(piece)
            books[p] = [tuple(sum(c) // len(c) for c in zip(*members[i])) if i in members else e for i, e in enumerate(books[p])]
    codes = [[nearest(some[i], books[p]) for p, some in enumerate(pieces)] for i in range(len(vectors))]
    return books, [("".join(f"{n:02x}" for n, _ in code), sum(d for _, d in code)) for code in codes]


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 12)).astype(np.float32)
    vectors[50:200] = vectors[7]  # a third are copies
    other = rng.standard_normal((5, 6)).astype(np.float32)
    odd = [(9001, None, "x"), (9002, [float("nan")] * 12, "x"), (9003, [None] * 12, "x"), (9004, [float("inf")] * 12, "x"),
           (9005, [], "x")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd + [(800 + i, v.tolist(), "x") for i, v in enumerate(other)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(7)
    books = fit_codebooks(table, parts=4, entries=5, rounds=3)
    got = {r.vec_id: r for r in encode_vectors(table.drop("code"), books).collect()}
    assert set(got) == set(range(400)) | set(range(800, 805)) | {9005}
    assert (got[9005].code, got[9005].error) == ("00000000", 0)
    want_books, want = plain_codebooks(vectors, 4, 5, 3, 4096)
    assert [tuple(map(tuple, books.entries[12, p].tolist())) for p in range(4)] == [tuple(b) for b in want_books]
    assert [(got[i].code, got[i].error) for i in range(400)] == want
    decoded = books.decode(got[3].code, 12)
    scaled = [math.floor(4096 * float(x)) for x in vectors[3]]
    assert got[3].error == sum(round(4096 * a - b) ** 2 for a, b in zip(decoded, scaled))


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    books = fit_codebooks(table)
    assert books.entries == {} and encode_vectors(table, books).count() == 0
    assert table.select(books.digests("embedding")).first()[0] is None


def test_rounds_have_equally_many_tasks(spark):
    rng = np.random.default_rng(5)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 8)))],
                                  "vec_id long, embedding array<double>").repartition(4)
    spark.sparkContext.setJobGroup("codebooks", "")
    fit_codebooks(table, parts=2, entries=4)
    spark.sparkContext.setJobGroup("other", "")
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("codebooks") for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert len(tasks) > 6 and max(tasks) <= 8  # as many as a shuffle has
