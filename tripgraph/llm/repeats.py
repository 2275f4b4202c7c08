"""Removal of long byte strings that occur more than once in a corpus, found with suffix arrays.

A string of ``length`` bytes that starts at two places is removed at both, and so is every byte that
any such string covers, in one document or over many.

Equal strings must meet in one task though the corpus fits in none. The smallest hash of the
``_GRAM``-byte grams in a string, its *anchor*, depends on nothing but the string. Neighbouring
strings mostly share it, so a text falls into *stretches* of a few hundred string starts with one
anchor each, and strings of different anchors differ. This leaves three kinds of stretches:

* The anchor occurs once: no string of the stretch repeats. (In periodic text it occurs more often even
  within a stretch.)
* The whole stretch occurs again: all its strings repeat. Copies, however many, end here.
* Another stretch shares the anchor but differs. Here a suffix array over content-defined pieces of
  text brings alike strings together, and the strings in reach are then compared exactly. Anchors
  with very many such stretches (the rim of a passage that thousands of documents quote) would make
  one task large. Their stretches are cut into short runs, of which most are whole copies or have
  nothing in common with others; Spark counts the strings of the rest one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.hashing import Hashes
from tripgraph.llm.suffixes import suffix_order
from tripgraph.llm.tokens import by_size
from tripgraph.session import materialize

_GRAM = 32  # bytes of a gram that may be an anchor, or a quarter of a string if that is less
_PIECE_GRAM = 8
_CROWD = 200  # stretches of one anchor that a suffix array takes
_SLICE = 16  # starts of strings that are told apart together where an anchor has more
_BLOCK = 1 << 20  # bytes of text in one suffix array

def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    size = len(values) - width + 1
    return np.minimum(least[:size], least[width - span:width - span + size])


def _stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first start and number of starts of each stretch of ``text``, and whether
    it could repeat a string itself, as its anchor occurs twice."""
    hashes = Hashes(np.frombuffer(text, dtype=np.uint8))
    gram = min(_GRAM, length // 4)
    reach = length - gram + 1
    grams = hashes.grams(gram)
    anchors = sliding_minimum(grams, reach)
    new = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    first = np.concatenate(([0], new))
    count = np.diff(np.concatenate((first, [len(anchors)])))
    # Only periodic text keeps an anchor for longer than its reach: such stretches are cut up.
    parts = -(-count // reach)
    if parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        count = np.minimum(np.repeat(count, parts) - nth * reach, reach)
        first = np.repeat(first, parts) + nth * reach
    lowest = np.flatnonzero(_lowest_around(grams, anchors, reach))
    again = np.concatenate(([0], np.cumsum(grams[lowest[1:]] == grams[lowest[:-1]]), [0]))
    begin, end = np.searchsorted(lowest, first), np.searchsorted(lowest, first + count + reach - 1)
    return anchors[first], hashes.at(first, first + count + length - 1), first, count, again[end - 1] > again[begin]


def _lowest_around(grams: np.ndarray, minima: np.ndarray, width: int) -> np.ndarray:
    """Which grams are the smallest of any ``width`` neighbours; ``minima`` are those of each such row."""
    none = np.zeros(width - 1, dtype=np.uint64)
    return grams == ~sliding_minimum(~np.concatenate((none, minima, none)), width)


def _repeated_starts(pieces: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``pieces`` with any: its position and the starts of strings that occur elsewhere
    in ``pieces``.

    The suffix array is not over bytes but over parts of about ``width / 2`` bytes, which start where
    the hash of a short gram is the smallest among ``width`` neighbours. Inside equal strings these
    cuts are the same, but for a rim of ``width`` bytes and a gram; so the first common cut lies at
    most ``2 * width`` bytes into them, and the parts from there on for ``core`` bytes are equal.
    """
    width = length // 7
    core = length - 4 * width - 2 * _PIECE_GRAM
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    hashes = Hashes(text)
    begins = np.cumsum(sizes) - sizes
    grams = hashes.grams(_PIECE_GRAM)
    cuts = np.unique(np.concatenate((begins, np.flatnonzero(
        _lowest_around(grams, sliding_minimum(grams, width), width)))))
    order = suffix_order(hashes.at(cuts, np.append(cuts[1:], len(text))))
    until = np.append(cuts, len(text))[np.searchsorted(cuts, cuts + core)]
    shared = hashes.at(cuts, until)[order]
    same = np.concatenate(([False], shared[1:] == shared[:-1], [False]))
    near = cuts[order[same[1:] | same[:-1]]]
    if not len(near):
        return
    # Strings that may have one of these cuts as their first common one.
    marks = np.zeros(len(text) + 2, dtype=np.int32)
    np.add.at(marks, np.maximum(near - 2 * width, 0), 1)
    np.add.at(marks, np.maximum(near - width + 2, 0), -1)
    starts = np.flatnonzero(np.cumsum(marks) > 0)
    owner = np.searchsorted(begins, starts, side="right") - 1
    inside = starts + length <= begins[owner] + sizes[owner]
    starts, owner = starts[inside], owner[inside]
    _, which, times = np.unique(hashes.at(starts, starts + length), return_inverse=True, return_counts=True)
    again = times[which] > 1
    starts, owner = starts[again], owner[again]
    edges = np.flatnonzero(np.diff(owner, prepend=-1))
    for first, end in zip(edges, np.append(edges[1:], len(owner))):
        yield int(owner[first]), starts[first:end] - begins[owner[first]]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.concatenate(([0], breaks + 1))], starts[np.concatenate((breaks, [len(starts) - 1]))]


def repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: ``_key``, ``first`` and
    ``last`` of each run of starts. ``docs`` has ``_key``, equal for equal rows only, and ``text``."""
    key = f"_key {docs.schema['_key'].dataType.simpleString()}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, "text"):
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                rows = [i for i, t in enumerate(texts) if t is not None and len(t) >= length]
                if rows:
                    found = [_stretches(texts[i], length) for i in rows]
                    owner = np.repeat(rows, [len(f[0]) for f in found])
                    anchor, content, first, count, again = (np.concatenate(column) for column in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("_key").take(pa.array(owner)), pa.array(anchor.view(np.int64)),
                         pa.array(content.view(np.int64)), pa.array(first.astype(np.int32)),
                         pa.array(count.astype(np.int32)), pa.array(again)],
                        names=["_key", "anchor", "content", "first", "count", "again"])

    stretches = materialize(docs.select("_key", "text").mapInArrow(
        cut, f"{key}, anchor bigint, content bigint, first int, count int, again boolean"), "stretches")
    anchors = stretches.groupBy("anchor").agg(F.count("*").alias("times"), F.max("again").alias("again")).filter(
        "times > 1 or again").select("anchor")
    shared = materialize(stretches.join(anchors, "anchor"), "shared")
    contents = materialize(shared.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.max("again").alias("again"), F.min(F.struct("_key", "first", "count")).alias("one")),
        "contents")
    whole = shared.join(contents.filter("times > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "_key", "first", (F.col("first") + F.col("count") - 1).alias("last"))

    differing = contents.groupBy("anchor").agg(F.count("*").alias("others"), F.max("again").alias("again")).filter(
        "others > 1 or again").select("anchor", "others")
    wanted = contents.join(differing, "anchor").select(
        "one._key", F.struct("anchor", "others", "one.first", "one.count").alias("stretch"))
    wanted = wanted.groupBy("_key").agg(F.collect_list("stretch").alias("stretches"))  # as many as a text has

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for batch in by_size(whole_batch, "text"):
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                lists = batch.column("stretches")
                flat = lists.flatten()
                owner = np.repeat(np.arange(len(texts)), pa.compute.list_value_length(lists).to_numpy())
                first, count = flat.field("first").to_numpy(), flat.field("count").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").take(pa.array(owner)), flat.field("anchor"), flat.field("others"),
                     flat.field("first"),
                     pa.array([texts[o][f:f + c + length - 1]
                               for o, f, c in zip(owner.tolist(), first.tolist(), count.tolist())], pa.binary())],
                    names=["_key", "anchor", "others", "first", "piece"])

    pieces = materialize(docs.select("_key", "text").join(wanted, "_key").mapInArrow(
        fetch, f"{key}, anchor bigint, others bigint, first int, piece binary"), "pieces")

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in anchor_blocks(batches):
            first = block.column("first").to_numpy()
            rows, begin, end = [], [], []
            for row, starts in _repeated_starts(block.column("piece").to_pylist(), length):
                low, high = _runs(starts)
                rows += [row] * len(low)
                begin.append(low + first[row])
                end.append(high + first[row])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [block.column("_key").take(pa.array(rows)), pa.array(np.concatenate(begin).astype(np.int32)),
                     pa.array(np.concatenate(end).astype(np.int32))], names=["_key", "first", "last"])

    few = pieces.filter(F.col("others") <= _CROWD).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        sort_suffixes, f"{key}, first int, last int")

    def cut_finer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column("anchor").to_numpy().view(np.uint64)
            found = [_slices(piece, anchor, length) for piece, anchor in zip(batch.column("piece").to_pylist(), anchors)]
            if found:
                row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                begin, core, content = (np.concatenate(column) for column in list(zip(*found))[:3])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").take(row), batch.column("anchor").take(row), pa.array(core.view(np.int64)),
                     pa.array(content.view(np.int64)),
                     pa.array((begin + batch.column("first").take(row).to_numpy()).astype(np.int32)),
                     pa.array([strings.view(np.int64) for f in found for strings in f[3]], pa.list_(pa.int64()))],
                    names=["_key", "anchor", "core", "content", "first", "strings"])

    slices = materialize(pieces.filter(F.col("others") > _CROWD).mapInArrow(
        cut_finer, f"{key}, anchor bigint, core bigint, content bigint, first int, strings array<bigint>"), "slices")
    kinds = slices.groupBy("anchor", "core", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("_key", "first", "strings")).alias("one"))
    alike = slices.join(kinds.filter("times > 1").select("anchor", "core", "content"), ["anchor", "core", "content"]).select(
        "_key", "first", (F.col("first") + F.size("strings") - 1).alias("last"))
    mixed = kinds.groupBy("anchor", "core").agg(F.count("*").alias("others")).filter("others > 1").select("anchor", "core")
    strings = kinds.join(mixed, ["anchor", "core"]).select(
        "anchor", "one._key", "one.first", F.posexplode("one.strings").alias("at", "string"))
    often = strings.groupBy("anchor", "string").agg(F.count("*").alias("times")).filter("times > 1")
    single = strings.join(often, ["anchor", "string"]).select(
        "_key", (F.col("first") + F.col("at")).alias("first"), (F.col("first") + F.col("at")).alias("last"))
    return whole.unionByName(few).unionByName(alike).unionByName(single)


def _slices(piece: bytes, anchor: np.uint64, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Runs of up to ``_SLICE`` starts of strings in a stretch, cut at fixed distances from the anchor:
    first start, hash of what all strings of such a run share, hash of the run, and each string's."""
    hashes = Hashes(np.frombuffer(piece, dtype=np.uint8))
    starts = np.arange(len(piece) - length + 1)
    anchors = np.flatnonzero(hashes.grams(min(_GRAM, length // 4)) == anchor)
    nearest = anchors[np.searchsorted(anchors, starts)]
    near_end = nearest - (nearest - starts) // _SLICE * _SLICE  # the last start that a run could have
    first = np.flatnonzero(np.diff(near_end, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    core = hashes.at(near_end[first], near_end[first] - _SLICE + 1 + length)
    return first, core, hashes.at(first, last + length), np.split(hashes.at(starts, starts + length), first[1:])


def anchor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, in blocks of about ``_BLOCK`` bytes that hold all rows of an anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > _BLOCK:
            block = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            anchors = block.column("anchor").to_numpy()
            sizes = np.cumsum(pa.compute.binary_length(block.column("piece")).to_numpy())
            ends = np.flatnonzero(np.diff(anchors)) + 1
            begin = 0
            while len(ends := ends[ends > begin]):
                reached = ends[sizes[ends - 1] - (sizes[begin - 1] if begin else 0) >= _BLOCK]
                end = int(reached[0] if len(reached) else ends[-1])
                yield block.slice(begin, end - begin)
                begin = end
            held = [block.slice(begin)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _covered(size: int, runs: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the strings starting in ``runs`` cover."""
    merged: list[list[int]] = []
    for first, end in sorted((r["first"], min(size, r["last"] + length)) for r in runs or ()):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    return [(a, b) for a, b in merged]


def _rest(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:first])
        at = end
    return b"".join([*kept, text[at:]])


def _whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` without characters of which they hold a part only."""
    inner = []
    for first, end in spans:
        while first < end and text[first] & 0xC0 == 0x80:
            first += 1
        while end > first and end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if first < end:
            inner.append((first, end))
    return inner


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text", identity: str = "doc_id") -> DataFrame:
    """``docs`` without the bytes that repeated strings of ``length`` bytes cover.

    All columns stay, with ``text`` replaced by what remains (characters are removed whole), and
    these are added: ``n_bytes`` of the input, ``n_removed`` bytes and ``n_spans`` maximal removed
    runs, and ``kept_sha256``, the lowercase hex digest of the remaining bytes before characters are
    made whole. Strings are judged on the input, not on what is left of it, so repeated passages go
    from every document. A null text counts as empty and stays null. Rows that are equal in
    ``identity`` and text are copies of each other like any other texts.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    keyed = docs.select(*[c for c in docs.columns if c not in added]).withColumn("_key", _row_key(identity, text))
    runs = repeated_strings(keyed.select("_key", F.col(text).alias("text")), length).groupBy("_key").agg(
        F.collect_list(F.struct("first", "last")).alias("_runs"))
    joined = keyed.join(runs, "_key", "left").drop("_key")
    columns = [c for c in joined.columns if c != "_runs"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name != "_runs"),
                        "n_bytes bigint", "n_removed bigint", "n_spans bigint", "kept_sha256 string"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, text):
                left, found = [], []
                for value, some in zip(batch.column(text).cast(pa.binary()).to_pylist(),
                                       batch.column("_runs").to_pylist()):
                    raw = value or b""
                    spans = _covered(len(raw), some, length)
                    left.append(None if value is None else _rest(raw, _whole_characters(raw, spans)).decode())
                    found.append((len(raw), sum(b - a for a, b in spans), len(spans),
                                  hashlib.sha256(_rest(raw, spans)).hexdigest()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(left, pa.string()) if c == text else batch.column(c) for c in columns),
                     *(pa.array(column, kind) for column, kind in zip(zip(*found), kinds))],
                    names=[*columns, *added])

    return joined.mapInArrow(remove, schema)


def _row_key(identity: str, text: str) -> Column:
    return F.struct(F.col(identity).alias("id"), F.xxhash64(text).alias("hash"))
