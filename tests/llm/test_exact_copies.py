"""Groups of equal texts against plain grouping."""

from collections import defaultdict

import pytest

from tripgraph.llm import exact_copies


@pytest.mark.parametrize("slots", [1 << 18, 1])
def test_groups_equal_plain_grouping(spark, monkeypatch, slots):
    monkeypatch.setattr(exact_copies, "_SLOTS", slots)  # one slot: a sieve that lets nearly all through
    start = "the same beginning of sixty-four characters and more, in all of these texts: "
    texts = [None, "", "a", "b", "a", "A", "é", "é", start + "one", start + "two", start + "one", "x" * 100_000,
             "x" * 99_999 + "y", "x" * 100_000] + ["copied"] * 300
    rows = [(i * 7 % 1009, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, group_size string").repartition(5)
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    want = {i: (max(some), len(some), i == max(some)) for some in groups.values() for i in some}
    got = exact_copies.group_copies(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies.group_copies(docs).collect()))
    assert got == [(0, 0, 2, True), (0, 0, 2, True), (0, 1, 2, False), (1, 1, 2, True), (1, 1, 2, True), (1, 1, 2, True)]
    assert sorted((r.doc_id or 0, r.text) for r in exact_copies.drop_copies(docs).collect()) == [(0, "c"), (1, "a"), (1, "b")]
    assert exact_copies.group_copies(docs.limit(0)).count() == 0
