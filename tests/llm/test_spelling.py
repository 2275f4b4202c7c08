"""Words one edit apart against a comparison of all pairs."""

import random
from collections import Counter

from tripgraph.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, times=10):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    form = {}
    for w, some in near.items():
        best = min(some, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(700)}
    words |= {"a" * n for n in range(1, 40)} | {"ab" * 600, "ab" * 600 + "a", "b" + "ab" * 600, "a" * 3000, "a" * 3001}
    counts = {w: rng.choice([1, 2, 30, 400, 5000, 60000]) for w in words}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string").repartition(6)
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(table).collect()}
    assert got == expected(counts)
    assert max(len(w) for w in got) == 3001 and any(f and r != f for f, r, *_ in got.values())


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straße, STRAßE! straSSE", "naïve-naïve NAÏVE", "a" * 100_000 + " " + "A" * 100_000, "abc1abc abc"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.frequent_words(docs, letters=3).collect()}
    assert got == {"straße": 2, "naïve": 2, "a" * 100_000: 2, "abc": 3}
    assert spelling.group_spellings(spelling.frequent_words(docs.limit(0))).count() == 0
    assert Counter(r.form for r in spelling.group_spellings(spelling.frequent_words(docs, 3)).collect()) == {None: 4}
