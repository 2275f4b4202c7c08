"""Suffix order against plain sorting, and removal of repeats against a search of every string."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tripgraph.llm import repeats
from tripgraph.llm.suffixes import suffix_order


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for _ in range(3000):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(40))]
        assert suffix_order(np.array(text, dtype=np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    result = []
    for t in raw:
        covered = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                covered[i:i + length] = True
        spans = int((covered[1:] < covered[:-1]).sum())
        kept = bytes(b for b, gone in zip(t, covered) if not gone)
        result.append((len(t), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return result


def made_up_texts(rng, length):
    """Random texts with copies, edited copies, quoted passages, periodic runs and other scripts."""
    def words(n):
        return " ".join("".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 7))) for _ in range(n))
    passages = [words(rng.randint(length // 6, length)) for _ in range(6)]
    texts = [words(3) + " again" * (length // 6 + k) + words(3) for k in range(1, 5)]
    texts += [None, "", "short", "ab" * length, "ab" * (length + 3), "x" * (length + 1), "x" * length]
    for _ in range(60):
        text = words(rng.randint(1, length))
        if rng.random() < 0.6:
            text += rng.choice(passages) + words(rng.randint(0, 30))
        texts += [text] * rng.choice([1, 1, 1, 2, 3])
        if rng.random() < 0.4 and len(text) > 2:
            at = rng.randrange(len(text))
            texts.append(text[:at] + "#" + text[at + 1:])
    return texts


@pytest.mark.parametrize("crowd", [200, 3])
@pytest.mark.parametrize("length", [64, 100])
def test_equals_search_of_every_string(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeats, "_CROWD", crowd)
    texts = made_up_texts(random.Random(length), length)
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_bytes string").repartition(4)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(expected(texts, length)):
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == want, i
    assert got[texts.index(None)].text is None and got[texts.index("")].text == ""


def test_equal_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "abc " * 200), (1, "abc " * 200), (None, "only once " + "xyz" * 2)],
                                 "doc_id bigint, text string")
    got = repeats.remove_repeats(docs, 400).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 800), (1, 800)]
    assert repeats.remove_repeats(docs.limit(0), 400).count() == 0
