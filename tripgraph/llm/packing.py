"""Token ids packed into rows of fixed length for training, with little padding and no loss.

Each task encodes its documents and packs them by best fit, longest first: a piece goes where it
leaves the least room. Documents longer than a row are split into full rows and a rest. Nothing is
shuffled, and a task holds a bounded number of tokens at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tripgraph.llm.tokens import SPLIT_PATTERN, ByteBpe, by_size, parse_ranks

_HELD = 4 << 20  # tokens that are packed together


class _FastBpe(ByteBpe):
    """Same ids, with new chunks encoded by tiktoken, which is faster where no offsets are wanted."""

    def __init__(self, ranks: dict[bytes, int]):
        self._known = {}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _encode_new(self, chunks: list[str]) -> Iterator[list[int]]:
        return map(self._encoding.encode_ordinary, chunks)


@lru_cache(maxsize=2)
def _load(content: bytes) -> _FastBpe:
    return _FastBpe(parse_ranks(content))


class _Rooms:
    """Rows by the room that they have left, under a segment tree that finds the least sufficient room."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self._rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Room and number of a row with the least room for ``size`` tokens."""
        node = self._leaves + size
        while not self._count[node]:
            while node & 1:  # a right child: what is larger lies right of an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return room, self._rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Numbers of the pieces in each row. No size may be over ``length``."""
    rows: list[list[int]] = []
    rooms = _Rooms(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, row = rooms.take(sizes[piece]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            rooms.add(room - sizes[piece], row)
    return rows


_SCHEMA = pa.schema([("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32())),
                     ("segment_ends", pa.list_(pa.int32())), ("ids", pa.binary()), ("positions", pa.binary())])


def _pack(pieces: list[tuple[int | None, int, np.ndarray]], length: int, padding: int) -> pa.RecordBatch:
    sizes = [len(ids) for _, _, ids in pieces]
    packed = []
    for row in best_fit(sizes, length):
        ids = np.full(length, padding, dtype="<u4")
        positions = np.zeros(length, dtype="<u4")
        ends, at = [0], 0
        for piece in row:
            size = sizes[piece]
            ids[at:at + size] = pieces[piece][2]
            positions[at:at + size] = np.arange(size)
            at += size
            ends.append(at)
        packed.append(([pieces[p][0] for p in row], [pieces[p][1] for p in row], ends, ids.tobytes(), positions.tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*packed), _SCHEMA)],
                                      schema=_SCHEMA)


def pack_tokens(docs: DataFrame, ranks: bytes, length: int = 2048, padding: int = 0, identity: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Rows of ``length`` token ids that hold all documents' tokens, each once.

    ``ids`` and ``positions`` are little-endian 32-bit numbers; stacked, they make the id matrix and
    the matrix of positions, which start from 0 again with each segment. ``segment_ends`` are the
    cumulative lengths of the segments, from 0 on; ``padding`` follows the last. ``doc_ids`` and
    ``doc_starts`` say which document a segment is from and which of its tokens comes first. Null and
    empty texts have no tokens and so no segment.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(shared.value)
        held, tokens = [], 0
        for whole in batches:
            for batch in by_size(whole, "text"):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                for doc, ids in zip(batch.column("id").to_pylist(), bpe.encode(texts)):
                    held += [(doc, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                    tokens += len(ids)
                if tokens >= _HELD:
                    yield _pack(held, length, padding)
                    held, tokens = [], 0
        if held:
            yield _pack(held, length, padding)

    return docs.select(docs[identity].cast("bigint").alias("id"), docs[text].alias("text")).mapInArrow(
        rows, "doc_ids array<bigint>, doc_starts array<int>, segment_ends array<int>, ids binary, positions binary")
