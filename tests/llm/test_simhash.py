"""Fingerprints against a plain count of bits, and groups against a comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from tripgraph.llm import simhash
from tripgraph.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(items, linked):
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_of_odd_texts():
    for text in ["", " \n", "One", "one TWO", "a b c", "É a b C\x1cd e\x0bf g", "x " * 5000, "漢字 かな " * 3]:
        assert simhash.fingerprint(text) == plain_fingerprint(text), text


def test_components_of_paths_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(300, 300), (5, 4), (-7, 100)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 100: -7, **{200 + i: -7 for i in range(30)}}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    long = [rng.choice(["sun", "moon", "star", "sky", "sea", "rain", "wind"]) + str(rng.randrange(90)) for _ in range(900)]
    texts = [None, "", "  ", "one two"]
    for _ in range(60):
        words = list(long)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = "new"
        texts += [" ".join(words)] * rng.choice([1, 1, 2])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _print string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.group_near_copies(docs).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    roots = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {i: (prints[i], roots[i]) for i in prints}
    assert 4 < len(set(roots.values())) < len(texts)
    kept = simhash.drop_near_copies(docs.unionByName(docs.limit(5)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))
    assert simhash.group_near_copies(docs.limit(0)).count() == 0


def test_variants_are_never_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("_print"))
    plan = simhash.linked_prints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan and "Broadcast" not in plan


def test_groups_are_never_broadcast(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), "id").alias("text"))
    for found in (simhash.group_near_copies(docs), simhash.drop_near_copies(docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
