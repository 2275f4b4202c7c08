"""Targets against a step-by-step division, copies against their expectation, and shards' evenness."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tripgraph.llm import mixing, sharding


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["a", "b", "é", None, "~"]
    rows = [(i, " \n".join(["w"] * int(rng.paretovariate(1.1) * 9)), rng.choice(sources), "x") for i in range(900)]
    return rows + [(1000, None, "a", "x"), (1001, "", "void", "x"), (1002, "\x1c \x0b\xa0 b", "one", "x")]


def divided(sizes):
    """Targets by handing out the share, taking back what is too much and handing that out again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, spare = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    while spare > 1e-9:
        room = [s for s in names if target[s] < 2 * sizes[s] - 1e-12]
        total, left = sum(weight[s] for s in room), 0.0
        for s in room:
            target[s] += spare * weight[s] / total
            left += max(0.0, target[s] - 2 * sizes[s])
            target[s] = min(target[s], 2.0 * sizes[s])
        spare = left
    return target


def test_mix_meets_targets(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, copies string")
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in texts}
    sums, taken, longest = Counter(), Counter(), defaultdict(int)
    for i, _, s, _ in texts:
        sums[s] += size[i]
        longest[s] = max(longest[s], size[i])
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    times = Counter(r.doc_id for r in rows)
    assert Counter(times) == Counter(r.doc_id for r in mixing.mix(docs.repartition(7)).collect())
    assert max(times.values()) <= 2
    for r in rows:
        taken[r.source] += size[r.doc_id]
    for s, target in divided(dict(sums)).items():
        assert abs(taken[s] - target) <= longest[s] + 0.02 * target, s
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark, texts):
    docs = spark.createDataFrame(texts + texts[:3], "doc_id long, text string, source string, shard string")
    rows = sharding.shard_by_bytes(docs).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in texts + texts[:3])
    places, load = defaultdict(list), Counter()
    for r in rows:
        places[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert sorted(places) == list(range(8))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    largest = max(r.size for r in rows)
    assert max(load.values()) - min(load.values()) <= max(40, largest if largest > sum(load.values()) / 8 else 0)
    assert sharding.shard_by_bytes(docs.limit(0)).count() == 0


def test_growing_moves_few_slots_and_maps_are_kept(spark, scratch):
    rng = random.Random(4)
    loads = [rng.randrange(1, 1000) for _ in range(sharding.SLOTS)]
    even = sharding.rebalance(sharding.first_map(8), loads)
    grown = sharding.rebalance(even, loads, 9)
    moved = [s for s, (a, b) in enumerate(zip(even.shard_of, grown.shard_of)) if a != b]
    assert len(moved) < sharding.SLOTS / 6 and (grown.version, grown.shards) == (2, 9)
    sharding.save_map(spark, grown, scratch)
    assert sharding.load_map(spark, scratch, 2) == grown


def test_next_run_edits_the_stored_map(spark, texts, scratch):
    names = "doc_id long, text string, source string, shard string"
    docs = spark.createDataFrame(texts, names)
    shard_of = lambda rows: {r.doc_id: (r.shard, r.map_version) for r in rows.collect()}
    first = shard_of(sharding.shard_by_bytes(docs, maps=scratch))
    assert shard_of(sharding.shard_by_bytes(docs, maps=scratch)) == first and sharding.latest_map(spark, scratch).version == 1
    os.makedirs(f"{scratch}/version=7")  # a map whose writing was cut off
    more = docs.union(spark.createDataFrame([(5000 + i, "w " * 40, "new", "x") for i in range(200)], names))
    rows = sharding.shard_by_bytes(more, maps=scratch).collect()
    load = Counter()
    for r in rows:
        load[r.shard] += r.size
    largest = max(r.size for r in rows)
    assert max(load.values()) - min(load.values()) <= max(40, largest if largest > sum(load.values()) / 8 else 0)
    moved = [r.doc_id for r in rows if r.doc_id in first and r.shard != first[r.doc_id][0]]
    assert {r.map_version for r in rows} == {2} and len(moved) < len(first) / 4
    fewer = sharding.shard_by_bytes(more, 5, maps=scratch).select("shard").distinct().collect()
    assert sorted(r.shard for r in fewer) == list(range(5))
