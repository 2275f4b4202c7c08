"""Ids against the tiktoken library, exact round trips, and packing without loss."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from tripgraph.llm import packing, tokens


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.parse_ranks(ranks),
                             special_tokens={})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    signs = "abcé -\n\t.'stremlvdZ1२漢🙂  \x1c\x85\0"
    return [None, "", " ", "word " * 30000, "x" * 3000, "<|endoftext|>"] + [
        "".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(400)]


def test_ids_offsets_and_round_trip(spark, ranks, library, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    names = ["ids", "starts", "ends", "n_tokens", "ids_sha256", "decoded", "decoded_sha256"]
    rows = tokens.encode_texts(docs, ranks, names).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        want = library.encode_ordinary(text)
        assert (r.ids, r.n_tokens, r.decoded) == (want, len(want), text)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        for token, a, b in list(zip(want, r.starts, r.ends))[:200]:
            assert library.decode_single_token_bytes(token) in text[a:b].encode()
    assert tokens.encode_texts(docs.limit(0), ranks).count() == 0


def test_packing_keeps_every_token(spark, ranks, library, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found, used, rows = defaultdict(dict), 0, packing.pack_tokens(docs, ranks, 64, padding=7).collect()
    for r in rows:
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4")
        assert len(ids) == len(positions) == 64 and set(ids[r.segment_ends[-1]:]) <= {7}
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:]):
            found[doc][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
            used += b - a
    for i, text in enumerate(texts):
        assert [t for _, some in sorted(found[i].items()) for t in some] == library.encode_ordinary(text or "")
    assert used > 0.97 * 64 * len(rows)


def test_best_fit_equals_search_of_all_rows():
    rng = random.Random(3)
    for _ in range(200):
        length = rng.randrange(1, 40)
        sizes = [rng.randint(1, length) for _ in range(rng.randrange(60))]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fitting = [r for r in rooms if r >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else length) - size)
        rows = packing.best_fit(sizes, length)
        assert sorted(length - sum(sizes[p] for p in row) for row in rows) == sorted(rooms)
