"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that graph is cut into parts
of equal size that keep neighbours together. A small classifier learns which parts a vector's
neighbours are in. It then puts every vector of the table into a part and sends each query to the
most probable ones, whose vectors are ranked by their exact distance. How many parts a query needs is
measured on sampled vectors that the classifier has not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.llm.vectors import is_usable, to_matrix
from tripgraph.session import materialize

_SAMPLE = 32768  # most rows that routers learn from
_NEAR = 10  # neighbours in the graph
_BLOCK = 65536  # most vectors that a task searches, on average


@dataclass
class Router:
    """A linear classifier of vectors to parts, and the number of parts to search."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    probes: int = 1

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable first."""
        return np.argsort(-self._scores(vectors), axis=1, kind="stable")

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        inputs = (vectors.astype(np.float64) - self.centre) * self.scale
        return np.column_stack((inputs, np.ones(len(inputs)))) @ self.weights


def _nearest(vectors: np.ndarray, queries: np.ndarray, count: int) -> np.ndarray:
    """Rows of ``vectors`` nearest to ``queries``, in no particular order."""
    found = []
    for at in range(0, len(queries), 128):
        distance = (vectors ** 2).sum(axis=1) - 2 * queries[at:at + 128] @ vectors.T
        # A copy, as a view would keep the places of all vectors in memory.
        found.append(np.argpartition(distance, min(count, len(vectors)) - 1, axis=1)[:, :count].copy())
    return np.concatenate(found)


def balanced_parts(neighbours: np.ndarray, start: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Part of each node of a neighbour graph: no part has more than its share, and nodes move to where
    most of their neighbours are while there is room."""
    size = len(neighbours)
    most = -(-size // parts)
    part = np.empty(size, dtype=np.int64)
    part[np.argsort(start, kind="stable")] = np.arange(size) // most
    for _ in range(rounds):
        votes = np.zeros((size, parts))
        np.add.at(votes, (np.repeat(np.arange(size), neighbours.shape[1]), part[neighbours].ravel()), 1)
        np.add.at(votes, (neighbours.ravel(), np.repeat(part, neighbours.shape[1])), 1)
        votes[np.arange(size), part] += 0.5  # stay where it makes no difference
        wish = np.argsort(-votes, axis=1, kind="stable")
        top = np.sort(votes, axis=1)
        free = [most] * parts
        for node in np.argsort(top[:, -2] - top[:, -1] if parts > 1 else top[:, -1], kind="stable").tolist():
            choice = next(p for p in wish[node].tolist() if free[p])
            part[node] = choice
            free[choice] -= 1
    return part


def fit_router(sample: np.ndarray, parts: int = 16, recall: float = 0.97, seed: int = 0) -> Router:
    """Learn parts from ``sample`` so that queries find ``recall`` of their nearest vectors.

    A fifth of the sample is held out to find the number of parts to search.
    """
    rng = np.random.default_rng(seed)
    vectors = sample.astype(np.float64)[rng.permutation(len(sample))]
    centre = vectors.mean(axis=0)
    scale = 1 / max(float(np.sqrt(((vectors - centre) ** 2).mean())), 1e-300)
    vectors = (vectors - centre) * scale
    held_out, known = vectors[:len(vectors) // 5], vectors[len(vectors) // 5:]
    parts = max(1, min(parts, len(known) // (4 * _NEAR)))
    if parts == 1:
        return Router(centre, scale, np.zeros((sample.shape[1] + 1, 1)))
    neighbours = _nearest(known, known, _NEAR + 1)
    part = balanced_parts(neighbours, known @ rng.standard_normal(known.shape[1]), parts)
    target = np.zeros((len(known), parts))
    np.add.at(target, (np.repeat(np.arange(len(known)), _NEAR + 1), part[neighbours].ravel()), 1 / (_NEAR + 1))
    inputs = np.column_stack((known, np.ones(len(known))))
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(300):
        score = inputs @ weights
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - 0.2 * (inputs.T @ (chance - target) / len(known) + 1e-4 * weights)
        weights = weights + speed
    router = Router(centre, scale, weights)
    unscaled = lambda v: v / scale + centre
    home = router.order(unscaled(known))[:, 0]
    place = np.argsort(router.order(unscaled(held_out)), axis=1)  # of each part in a query's order
    needed = np.take_along_axis(place, home[_nearest(known, held_out, _NEAR)], axis=1)
    router.probes = int(np.quantile(needed, recall, method="higher")) + 1
    return router


def parts_for(rows: int) -> int:
    """Parts for a table of so many rows: they grow with its square root, as far as a sample of _SAMPLE rows can teach."""
    return min(max(16, math.isqrt(rows) // 8), _SAMPLE // 256)


def _fit_routers(usable: DataFrame, rows: int, parts: int, recall: float) -> dict[int, Router]:
    """A router for each length of vector in a sample of 256 rows a part, chosen by a hash of their identity.

    The sample is drawn and learnt from in tasks; only the routers come back, whose size doesn't depend on ``rows``.
    """
    most = 256 * parts
    share = min(1.0, (1.5 * most + 1000) / max(rows, 1))  # holds the rows with the smallest hashes, and some more
    drawn = usable.withColumn("place", F.xxhash64("id")).filter(F.col("place") / 2.0 ** 64 + 0.5 <= share)
    sample = drawn.orderBy("place", "id").limit(most)

    def fit(group: pa.Table) -> pa.Table:
        group = group.sort_by([("place", "ascending"), ("id", "ascending")])
        size = group.column("size")[0].as_py()
        router = fit_router(to_matrix(group.column("vector").combine_chunks(), size), parts, recall)
        return pa.table({"size": pa.array([size], pa.int32()), "centre": [router.centre], "scale": [router.scale],
                         "weights": [router.weights.ravel()], "probes": pa.array([router.probes], pa.int32())})

    fitted = sample.groupBy("size").applyInArrow(
        fit, "size int, centre array<double>, scale double, weights array<double>, probes int").toArrow()
    return {r["size"]: Router(np.array(r["centre"]), r["scale"], np.array(r["weights"]).reshape(r["size"] + 1, -1), r["probes"])
            for r in fitted.to_pylist()}


def _route(routers: dict[int, Router], held: dict[int, np.ndarray] | None = None, least: int = 1):
    """Send vectors to their most probable part or, with the rows ``held`` by each part, to as many parts as their router
    asks for and further ones until these hold ``least`` rows. Vectors of a length without a router are all in part 0."""
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                order = np.zeros((some.num_rows, 1), dtype=np.int64)
                wanted = np.ones(some.num_rows, dtype=np.int64)
                if size in routers:
                    order = routers[size].order(to_matrix(some.column("vector"), size))
                    if held is not None:
                        short = (np.cumsum(held[size][order], axis=1) < least).sum(axis=1) + 1
                        wanted = np.maximum(short, routers[size].probes)
                row, place = np.nonzero(np.arange(order.shape[1]) < wanted[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(order[row, place].astype(np.int32)),
                                                  *(some.column(c).take(pa.array(row)) for c in ("size", "id", "vector"))],
                                                 names=["part", "size", "id", "vector"])
    return rows_of


def nearest_vectors(rows: DataFrame, queries: DataFrame, count: int = 10, parts: int | None = None, recall: float = 0.97,
                    identity: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``identity`` and ``score``: for each of ``queries`` the ``count``
    nearest other rows found, by Euclidean distance in double precision, ties to the smaller identity.

    Routers learn from a sample of 256 rows for each of the ``parts``; all rows are indexed. Vectors that are null, zero,
    or hold null or non-finite components take no part. A vector's neighbours have its own length; lengths too rare to be
    in the sample are searched whole. A query finds fewer than ``count`` rows only if its length has no more. Parts
    that hold very many rows are searched in several tasks.
    """
    def searchable(table: DataFrame) -> DataFrame:
        return table.filter(is_usable(vector)).select(
            F.size(vector).alias("size"), F.col(identity).cast("bigint").alias("id"), F.col(vector).alias("vector"))

    usable = searchable(rows)
    size = usable.count()
    parts = parts or parts_for(size)
    routers = _fit_routers(usable, size, parts, recall)
    schema = f"part int, size int, id bigint, vector {usable.schema['vector'].dataType.simpleString()}"
    placed = usable.mapInArrow(_route(routers), schema)
    counts = materialize(placed.groupBy("size", "part").agg(F.count("*").alias("n")), "part-sizes")
    held = {size: np.zeros(router.weights.shape[1], dtype=np.int64) for size, router in routers.items()}
    for r in counts.filter(F.col("size").isin(list(routers))).collect():  # a number for each part
        held[r["size"]][r["part"]] = r["n"]
    blocks = counts.select("size", "part", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks"))
    stored = placed.join(blocks, ["size", "part"]).select(
        "size", "part", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), F.lit(True).alias("stored"), "id", "vector")
    sent = searchable(queries).mapInArrow(_route(routers, held, count + 1), schema).join(blocks, ["size", "part"]).select(
        "size", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(False).alias("stored"), "id", "vector")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting = None, []
        for batch in batches:  # the queries of a block come before its vectors
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("size", "part", "block")])
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                some = batch.slice(start, end - start)
                if current != (key := tuple(keys[start].tolist())):
                    current, waiting = key, []
                is_stored = some.column("stored")
                if (new := some.filter(pa.compute.invert(is_stored))).num_rows:
                    waiting.append(new)
                vectors = some.filter(is_stored)
                for asked in waiting if vectors.num_rows else []:
                    yield _closest(asked, vectors, key[0], count)

    found = stored.unionByName(sent).repartition("size", "part", "block").sortWithinPartitions(
        "size", "part", "block", "stored").mapInArrow(rank, "query_id bigint, id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.select("query_id", place.cast("int").alias("rank"), F.col("id").alias(identity), "score").filter(
        F.col("rank") <= count)


def _closest(queries: pa.RecordBatch, vectors: pa.RecordBatch, size: int, count: int) -> pa.RecordBatch:
    asked, stored = (to_matrix(b.column("vector"), size).astype(np.float64) for b in (queries, vectors))
    asked_ids, stored_ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
    squares = (stored ** 2).sum(axis=1)
    result = []
    for i, query in enumerate(asked):
        rough = squares - 2 * (stored @ query) + query @ query
        near = stored_ids != asked_ids[i]
        if near.sum() > count:
            last = np.partition(rough[near], count - 1)[count - 1]
            near &= rough <= last + 1e-9 * (squares + query @ query)  # what rounding could have moved
        near = np.flatnonzero(near)
        exact = np.sqrt(((stored[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((stored_ids[near], exact))[:count]
        result.append((np.full(len(best), asked_ids[i]), stored_ids[near[best]], exact[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*result)], names=["query_id", "id", "score"])
