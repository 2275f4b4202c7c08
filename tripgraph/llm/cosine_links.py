"""Near-duplicate embeddings by spherical-cap filters.

The unit sphere is covered by filter directions, and a vector goes to every filter whose direction it
is close enough to. Vectors with a high cosine share filters, others seldom do; so only vectors that
meet at a filter are compared. Directions have a structure that makes them quick to find: each is a
pair of code words, one for either half of the components, and lists the pairs whose two scores add
up to enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.components import connected_components
from tripgraph.llm.vectors import is_usable, to_matrix, unit
from tripgraph.session import materialize

_CODES = 256  # code words for a half: the square of it is the number of filters
_SETS = 6  # independent sets of filters: a pair with a cosine of 0.9 shares none of a set in about one case of four
_FILTERS = 8  # filters of a set that a vector is expected at
_AT_LEAST = 4
_TOGETHER = 1024  # vectors of a filter in one comparison


class CapFilters:
    """Filter directions for vectors of ``size`` components."""

    def __init__(self, size: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        width = size + size % 2
        codes = min(_CODES, 4 ** (width // 2))  # few components have few directions
        # A random rotation spreads what a vector has over both halves.
        self._turn = np.linalg.qr(rng.standard_normal((width, width)))[0][:size]
        words = rng.standard_normal((2, codes, width // 2))
        self._words = words / np.linalg.norm(words, axis=2, keepdims=True)
        self.codes = codes
        # The score that random vectors exceed at the expected number of filters.
        halves = np.split(unit(rng.standard_normal((128, width))), 2, axis=1)
        first, second = (half @ words.T for half, words in zip(halves, self._words))
        scores = (first[:, :, None] + second[:, None, :]).ravel()
        self.least = float(np.quantile(scores, 1 - min(_FILTERS / codes ** 2, 0.25)))

    def exceeded(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector and filter numbers of all directions that are close enough, and of the ``_AT_LEAST``
        closest for each vector, in order of vectors."""
        halves = np.split(units @ self._turn, 2, axis=1)
        first, second = (half @ words.T for half, words in zip(halves, self._words))
        best = [np.partition(scores, -_AT_LEAST, axis=1)[:, -_AT_LEAST:] for scores in (first, second)]
        sums = (best[0][:, :, None] + best[1][:, None, :]).reshape(len(units), -1)
        least = np.minimum(self.least, np.partition(sums, -_AT_LEAST, axis=1)[:, -_AT_LEAST])[:, None]
        vector, code = np.nonzero(first + second.max(axis=1, keepdims=True) >= least)
        pair, other = np.nonzero(first[vector, code][:, None] + second[vector] >= least[vector])
        return vector[pair], code[pair] * self.codes + other


def linked_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """What links every ``id`` whose ``vector`` has a cosine of at least ``least`` with another's.

    ``vectors`` are usable, differ from each other, and stand for so many ``copies``. Filters that many
    vectors share are compared block by block in several tasks. Each comparison returns one row for a
    vector that it links: ``others``, the copies of the vectors linked to it there, and ``root``, an id
    that all vectors joined by these links have in common. So many vectors that are all alike don't
    become all their pairs. A pair counts at its first common filter only, so the sum of ``others`` is
    exact.
    """

    def to_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, list[CapFilters]] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                lengths = pa.compute.list_value_length(batch.column("vector")).to_numpy()
                for size in np.unique(lengths).tolist():
                    some = batch.filter(pa.array(lengths == size))
                    if size not in made:
                        made[size] = [CapFilters(size, seed) for seed in range(_SETS)]
                    units = unit(to_matrix(some.column("vector"), size))
                    found = [filters.exceeded(units) for filters in made[size]]
                    row = np.concatenate([r for r, _ in found])
                    number = np.concatenate([n + i * _CODES ** 2 for i, (_, n) in enumerate(found)])
                    order = np.lexsort((number, row))
                    row, number = row[order], number[order]
                    all_of_row = np.split(number, np.flatnonzero(np.diff(row)) + 1)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("id"), some.column("copies"), some.column("vector"),
                         pa.array(all_of_row, pa.list_(pa.int32()))],
                        names=["id", "copies", "vector", "filters"])

    kind = vectors.schema["vector"].dataType.simpleString()
    listed = materialize(vectors.select("id", "copies", "vector").mapInArrow(
        to_filters, f"id bigint, copies bigint, vector {kind}, filters array<int>"), "filters")
    met = listed.select("id", F.size("vector").alias("size"), F.explode("filters").alias("filter"))
    blocks = met.groupBy("size", "filter").agg(F.count("*").alias("n")).filter("n > 1").select(
        "size", "filter", F.ceil(F.col("n") / _TOGETHER).cast("int").alias("blocks"))
    # Row blocks of a crowded filter meet two by two. Vectors join last, so that they move once.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meetings = met.join(blocks, ["size", "filter"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "own", F.struct("size", "filter", F.least("own", "other").alias("low"),
                              F.greatest("own", "other").alias("high")).alias("meeting"))
    placed = meetings.join(listed, "id").select(
        "meeting", "own", "id", "copies", "vector", "filters")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _meetings(batches):
            ids, own = group.column("id").to_numpy(), group.column("own").to_numpy()
            meeting = group.column("meeting")[0].as_py()
            size = len(group.column("vector")[0])
            units = unit(to_matrix(group.column("vector"), size))
            left = own == meeting["low"]
            right = own == meeting["high"]
            a, b = np.nonzero(units[left] @ units[right].T >= least)
            a, b = np.flatnonzero(left)[a], np.flatnonzero(right)[b]
            once = ids[a] < ids[b] if meeting["low"] == meeting["high"] else np.ones(len(a), dtype=bool)
            a, b = a[once], b[once]
            if len(a):
                a, b = _first_meetings(a, b, group.column("filters"), meeting["filter"])
                copies = group.column("copies").to_numpy()
                others = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                linked = np.flatnonzero(others)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(others[linked].astype(np.int64)),
                     pa.array(ids[_roots(a, b, len(ids))[linked]])], names=["id", "others", "root"])

    return placed.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        compare, "id bigint, others bigint, root bigint")


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows, the first row that the links between ``a`` and ``b`` reach from it."""
    root, before = np.arange(size), None
    while not np.array_equal(root, before):
        before, low = root, np.minimum(root[a], root[b])
        root = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
    return root


def _first_meetings(a: np.ndarray, b: np.ndarray, filters: pa.Array, here: int) -> tuple[np.ndarray, np.ndarray]:
    """Those pairs that have no common filter below ``here``."""
    rows = np.repeat(np.arange(len(filters)), pa.compute.list_value_length(filters).to_numpy())
    numbers = filters.flatten().to_numpy()
    rows, numbers = rows[numbers < here], numbers[numbers < here]
    if not len(numbers):
        return a, b
    columns = np.unique(numbers, return_inverse=True)[1]
    at = np.zeros((len(filters), columns.max() + 1), dtype=bool)
    at[rows, columns] = True
    packed = np.packbits(at, axis=1)
    new = np.concatenate([~(packed[a[i:i + 65536]] & packed[b[i:i + 65536]]).any(axis=1) for i in range(0, len(a), 65536)])
    return a[new], b[new]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each ``meeting``, which are next to each other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column("meeting")
        parts = [keys.field(i).to_numpy() for i in range(4)]
        cuts = np.flatnonzero(np.any([p[1:] != p[:-1] for p in parts], axis=0)) + 1
        for first, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end == first:
                continue
            key = tuple(p[first] for p in parts)
            if held and key != last:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(first, end - first))
            last = key
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def link_embeddings(rows: DataFrame, least: float = 0.9, identity: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``identity``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows are linked if the cosine of their vectors, in double precision, is ``least`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest identity
    reachable by links, and ``kept`` marks the row that has it. Vectors that are null, zero, or hold
    null or non-finite components link with nothing, nor do vectors of different length. Equal vectors
    are merged first and count as linked to each other, so copies, however many, cost nothing.
    """
    good = F.when(is_usable(vector), F.col(vector))
    marked = rows.select(F.col(identity).cast("bigint").alias("own"), good.alias("vector"))
    merged = materialize(marked.filter("vector is not null").groupBy("vector").agg(
        F.min("own").alias("id"), F.count("*").alias("copies")), "vectors")
    links = materialize(linked_vectors(merged, least), "links")
    others = links.groupBy("id").agg(F.sum("others").alias("others"))
    roots = connected_components(links.select("id", "root")).withColumnRenamed("node", "id")
    classes = merged.join(others, "id", "left").join(roots, "id", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    joined = marked.join(classes, "vector", "left")
    component = F.coalesce("component_id", "own")
    return joined.select(F.col("own").alias(identity), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("own")).alias("kept"))
