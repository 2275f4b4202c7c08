"""Compression of vectors to short codes: each part of a vector becomes the number of a codebook entry.

Codebooks are fitted by Lloyd's rounds over all parts of all vectors. Parts live with the entry that they
belong to: rows are partitioned by position in the vector, entry and a salt, so an entry with very many
members has many owners. In a round each owner sums the members that it has, the entries become their
means, and only parts that are now nearer to another entry move there; all others stay where they are.
Everything is counted in whole numbers, so results don't depend on the order of rows or partitions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALTS = 1024
_WIDEST = 1 << 26  # scaled components below this have errors that fit a long, up to 500 a vector


@dataclass(frozen=True)
class Codebooks:
    """Entries (rows of whole numbers) by length of the vectors and position of the part."""
    scale: int
    parts: int
    entries: dict[tuple[int, int], np.ndarray]

    def digest(self, size: int) -> str:
        """SHA-256 of all components for vectors of this length, as decimal numbers with commas between."""
        numbers = np.concatenate([self.entries[size, position].ravel() for position in range(self.parts)])
        return hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()

    def digests(self, vector: str) -> Column:
        """The digest of the codebooks that a vector is coded with."""
        sizes = sorted({size for size, _ in self.entries})
        return F.coalesce(F.lit(None).cast("string"), *(F.when(F.size(vector) == size, self.digest(size)) for size in sizes))

    def decode(self, code: str, size: int) -> list[float]:
        """The vector that a code stands for."""
        numbers = np.concatenate([self.entries[size, position][n] for position, n in enumerate(bytes.fromhex(code))])
        return (numbers / self.scale).tolist()


def _scaled(vector: str, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _usable(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    outside = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= _WIDEST / scale)
    return rows.filter(F.col(vector).isNotNull() & ~F.exists(vector, outside))


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest entry; of equals the first."""
    best = np.zeros(len(points), dtype=np.int32)
    least = np.full(len(points), np.iinfo(np.int64).max)
    for number, entry in enumerate(entries):
        distance = ((points - entry) ** 2).sum(axis=1)
        closer = distance < least
        best[closer], least[closer] = number, distance[closer]
    return best, least


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _nearest_entry(books: Codebooks) -> Column:
    """The nearest entry of each part (columns ``size``, ``position``, ``part``)."""

    @F.arrow_udf("int")
    def nearest(size: pa.Array, position: pa.Array, part: pa.Array) -> pa.Array:
        sizes, positions = size.to_numpy(), position.to_numpy()
        found = np.zeros(len(part), dtype=np.int32)
        for s, p in set(zip(sizes.tolist(), positions.tolist())):
            rows = np.flatnonzero((sizes == s) & (positions == p))
            entries = books.entries[s, p]
            found[rows] = _nearest(_matrix(part.take(pa.array(rows)), entries.shape[1]), entries)[0]
        return pa.array(found)

    return nearest("size", "position", "part")


def fit_codebooks(rows: DataFrame, identity: str = "vec_id", vector: str = "embedding", parts: int = 8,
                  entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks:
    """Codebooks of ``entries`` entries for each of ``parts`` equal parts of the vectors.

    Components are multiplied by ``scale`` and rounded down. An entry starts as the part of one of the
    vectors with the smallest identities, and becomes the mean of its members (rounded down) in each of
    ``rounds`` rounds; one without members stays. Vectors of different lengths have codebooks of their
    own. If a length can't be divided evenly, the last parts are shorter. Vectors that are null, hold a
    null or a component that isn't finite or is beyond about 2**26 / ``scale`` take no part.
    """
    whole = _usable(rows, vector, scale).select(F.col(identity).alias("id"), F.size(vector).alias("size"),
                                                _scaled(vector, scale).alias("numbers"))
    first = Window.partitionBy("size").orderBy("id", "numbers")
    start = whole.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= entries).orderBy("size", "n").collect()
    found: dict[tuple[int, int], list] = {}
    for row in start:
        width = -(-row["size"] // parts)
        for position in range(parts):
            found.setdefault((row["size"], position), []).append(row["numbers"][position * width:(position + 1) * width])
    books = Codebooks(scale, parts, {key: np.array(some, dtype=np.int64).reshape(len(some), -1) for key, some in found.items()})
    if not start:
        return books

    width = F.ceil(F.col("size") / parts).cast("int")
    cut = F.array(*(F.slice("numbers", position * width + 1, width) for position in range(parts)))
    pieces = whole.select("size", F.pmod(F.xxhash64("id"), F.lit(_SALTS)).alias("salt"), F.posexplode(cut).alias("position", "part"))
    owner = ["size", "position", "entry", "salt"]
    owners = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = pieces.withColumn("entry", _nearest_entry(books)).select(*owner, "part").repartition(owners, *owner)
    widest = max(part.shape[1] for part in books.entries.values())
    before = None
    for _ in range(rounds):
        members = members.persist(StorageLevel.DISK_ONLY)
        sums = members.groupBy("size", "position", "entry").agg(
            F.count("*").alias("n"), F.array(*(F.sum(F.get("part", F.lit(i))) for i in range(widest))).alias("sums")).collect()
        if before is not None:
            before.unpersist()
        means = {key: part.copy() for key, part in books.entries.items()}
        for row in sums:
            part = means[row["size"], row["position"]]
            part[row["entry"]] = [total // row["n"] for total in row["sums"][:part.shape[1]]]
        books = Codebooks(scale, parts, means)
        judged = members.withColumn("nearest", _nearest_entry(books))
        moving = judged.filter("nearest != entry").withColumn("entry", F.col("nearest")).select(*owner, "part")
        # Only what moves is shuffled; all other parts stay where they lie. Arrivals join them, so that partitions don't get more.
        stay = judged.filter("nearest = entry").select(*owner, "part")
        before, members = members, stay.union(moving.repartition(owners, *owner)).coalesce(owners)
    before.unpersist()
    return books


def encode_vectors(rows: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """``rows`` that the codebooks apply to, with ``code``, two hex digits for each part's nearest entry,
    and ``error``, the squared distance between the scaled vector and what the code stands for."""

    @F.arrow_udf("struct<code: string, error: bigint>")
    def encode(numbers: pa.Array) -> pa.Array:
        sizes = pa.compute.list_value_length(numbers).to_numpy(zero_copy_only=False)
        codes = np.zeros((len(numbers), books.parts), dtype=np.uint8)
        errors = np.zeros(len(numbers), dtype=np.int64)
        for size in set(sizes.tolist()):
            rows = np.flatnonzero(sizes == size)
            vectors = _matrix(numbers.take(pa.array(rows)), size)
            at = 0
            for position in range(books.parts):
                entries = books.entries[size, position]
                codes[rows, position], error = _nearest(vectors[:, at:at + entries.shape[1]], entries)
                errors[rows] += error
                at += entries.shape[1]
        return pa.StructArray.from_arrays([pa.array([code.tobytes().hex() for code in codes]), pa.array(errors)], ["code", "error"])

    coded = _usable(rows, vector, books.scale).withColumn("_code", encode(_scaled(vector, books.scale)))
    return coded.select(*rows.columns, "_code.code", "_code.error")
