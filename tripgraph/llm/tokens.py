"""Byte-level BPE: texts to token ids with character offsets, and ids back to the exact bytes.

The vocabulary comes from a rank file (one ``base64(token bytes) rank`` pair a line). The
``tokenizers`` library works on characters, so every byte is given a printable character of its
own; decoding reverses that table, and joins the bytes of all tokens before reading them as UTF-8,
so that a character whose bytes are split over several tokens comes back whole.

Texts are cut at white space into chunks that no token crosses. Each task encodes a chunk once and
remembers its ids, as a corpus repeats its words far more often than it brings new ones.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode's White_Space characters: Python's own \s also takes the separators U+001C to U+001F.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# No token crosses from a run of letters to another character, nor into white space; Latin letters
# before an ASCII character come apart from the punctuation behind them, so that chunks repeat more.
_CHUNK = re.compile(f" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]++(?=[\0-@\\[-`{{-\x7f]|\\Z)"
                    f"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_REMEMBERED = 250_000  # chunks a task keeps before it starts afresh: about 50 MB

OUTPUTS = {
    "ids": pa.list_(pa.int32()),
    "starts": pa.list_(pa.int32()),
    "ends": pa.list_(pa.int32()),
    "n_tokens": pa.int64(),
    "ids_sha256": pa.string(),
    "decoded": pa.string(),
    "decoded_sha256": pa.string(),
}
_SQL = {"ids": "array<int>", "starts": "array<int>", "ends": "array<int>", "n_tokens": "bigint",
        "ids_sha256": "string", "decoded": "string", "decoded_sha256": "string"}


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts from which ``token`` is merged when only lower ranks have been applied."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


class ByteBpe:
    """Encoder and decoder of one vocabulary, with the chunks that it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        """``ranks`` has each token's bytes and its id, which is also the order of merging."""
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shown = byte_characters()
        text = {token: "".join(shown[b] for b in token) for token in ranks}
        merges = [tuple(text[p] for p in last_merge(token, ranks))
                  for token in sorted(ranks, key=ranks.__getitem__) if len(token) > 1]
        self._model = Tokenizer(models.BPE({text[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
        self._model.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        byte_of = {c: b for b, c in enumerate(shown)}
        size = max(ranks.values()) + 1
        self._bytes = [b""] * size
        for token, rank in ranks.items():
            self._bytes[rank] = bytes(byte_of[c] for c in text[token])
        self._lengths = np.array([len(b) for b in self._bytes], dtype=np.int64)
        self._decimals = [str(i) for i in range(size)]
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text. Chunks that are new to this task are encoded together."""
        chunks = [_CHUNK.findall(text) for text in texts]
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        known = self._known
        new = list(set().union(*chunks).difference(known))
        for chunk, ids in zip(new, self._encode_new(new)):
            known[chunk] = array("i", ids).tobytes()
        return [np.frombuffer(b"".join([known[c] for c in some]), dtype=np.int32) for some in chunks]

    def _encode_new(self, chunks: list[str]) -> Iterator[list[int]]:
        return (found.ids for found in self._model.encode_batch_fast(chunks, add_special_tokens=False))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids together; a caller reads them as UTF-8 only when they are joined."""
        table = self._bytes
        return b"".join([table[i] for i in ids.tolist()])

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last; a token that holds a part of a
        character covers that character."""
        ends = np.cumsum(self._lengths[ids])
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        char = np.cumsum((raw & 0xC0) != 0x80) - 1
        starts = ends - self._lengths[ids]
        return char[starts].astype(np.int32), (char[ends - 1] + 1).astype(np.int32)

    def decimals(self, ids: np.ndarray) -> str:
        """The ids in decimal, joined by one space."""
        table = self._decimals
        return " ".join([table[i] for i in ids.tolist()])


@lru_cache(maxsize=2)
def load(content: bytes) -> ByteBpe:
    """The encoder of a rank file's content, once for each worker process."""
    return ByteBpe(parse_ranks(content))


def read_ranks(path: str) -> bytes:
    """Content of the rank file ``path``, read on the driver and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, outputs: Iterable[str] = ("ids",), text: str = "text",
                 keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of each row with what ``outputs`` names of its encoded ``text``.

    ``ids``: token ids. ``starts``, ``ends``: the characters each token covers. ``n_tokens``: their
    number. ``ids_sha256``: lowercase hex digest of the decimal ids joined by one space.
    ``decoded``, ``decoded_sha256``: the text that the ids decode to, and its bytes' digest.

    Every row gives one row. A null or empty text has no tokens. Other columns of ``docs`` are not
    read, whatever their names. The only step is a map over Arrow batches: nothing is shuffled.
    """
    keep, outputs = list(keep), list(outputs)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    narrow = docs.select(*keep, docs[text].alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema),
                        *(f"{name} {_SQL[name]}" for name in outputs)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in batches:
            for part in by_size(batch, "_text"):
                texts = [t or "" for t in part.column("_text").to_pylist()]
                found = {name: [] for name in outputs}
                for value, ids in zip(texts, bpe.encode(texts)):
                    for name, column in found.items():
                        column.append(_output(bpe, name, value, ids))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in keep),
                     *(pa.array(column, OUTPUTS[name]) for name, column in found.items())],
                    names=[*keep, *outputs])

    return narrow.mapInArrow(rows, schema)


def _output(bpe: ByteBpe, name: str, text: str, ids: np.ndarray):
    if name == "ids":
        return ids
    if name == "n_tokens":
        return len(ids)
    if name == "ids_sha256":
        return hashlib.sha256(bpe.decimals(ids).encode()).hexdigest()
    if name == "decoded":
        return bpe.decode(ids).decode()
    if name == "decoded_sha256":
        return hashlib.sha256(bpe.decode(ids)).hexdigest()
    return bpe.offsets(text, ids)[name == "ends"] if len(ids) else ids


def by_size(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts have about ``most`` bytes together, so that memory stays
    bounded where texts are long. A longer text comes alone."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    blocks = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
    for first, end in zip(cuts, cuts[1:]):
        if end > first:
            yield batch.slice(first, end - first)
