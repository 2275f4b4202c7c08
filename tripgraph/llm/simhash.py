"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within a distance of ``bits`` have a value between them that is within half of it
from both. So each fingerprint sends out all variants within half the distance, and those that are
alike meet at one: a join on equal values replaces a search of all pairs. At most as many
fingerprints meet at a variant as it has variants itself, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.components import connected_components
from tripgraph.llm.tokens import by_size
from tripgraph.session import materialize

_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_AT_ONCE = 1 << 20


def fingerprint(text: str, words: int = 3) -> int:
    """64-bit SimHash of a text's shingles of ``words`` words, repeats included.

    A bit is set if it is in more than half of the shingles' hashes. A text of fewer words is one
    shingle, and one without words has fingerprint zero.
    """
    found = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:max(1, len(found) - words + 1)].tolist()
    ends = ends[min(words, len(found)) - 1:].tolist()
    counts = np.zeros((8, 8), dtype=np.int64)
    hash_of = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _AT_ONCE):
        hashes = np.array([hash_of(joined[a:b], _SEED) for a, b in
                           zip(starts[at:at + _AT_ONCE], ends[at:at + _AT_ONCE])], dtype="<u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
        counts += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts > len(starts) / 2, axis=1, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, words: int, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``_print``, the fingerprint as a signed long. A null text counts as empty."""
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema), "_print bigint"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, "_text"):
                prints = np.array([fingerprint(t or "", words) for t in batch.column("_text").to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(prints.view(np.int64))],
                                                 names=[*keep, "_print"])

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(rows, schema)


def _masks(most: int) -> list[int]:
    """All 64-bit values with up to ``most`` bits set, as signed longs."""
    values = [sum(1 << b for b in some) for n in range(most + 1) for some in combinations(range(64), n)]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def linked_prints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of different values of ``_print`` that differ in at most ``bits`` bits."""
    masks = F.split(F.lit(" ".join(map(str, _masks((bits + 1) // 2)))), " ").cast("array<bigint>")
    # Fingerprints are small but have many variants, so they are spread out before these are made.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.select("_print").distinct().repartition(tasks, "_print").select(
        "_print", F.explode(masks).alias("mask")).select(
        "_print", F.col("_print").bitwiseXOR(F.col("mask")).alias("variant"))
    met = variants.groupBy("variant").agg(F.min("_print").alias("a"), F.max("_print").alias("b"),
                                          F.count("*").alias("n")).filter("n > 1")
    two = met.filter("n = 2").select("a", "b")
    # Spark takes the variants to be as few as the fingerprints and would broadcast them without the hint.
    more = variants.join(met.filter("n > 2").select("variant").hint("merge"), "variant").groupBy("variant").agg(
        F.sort_array(F.collect_list("_print")).alias("some"))
    pairs = more.select("some", F.explode("some").alias("a")).select(
        "a", F.explode(F.filter("some", lambda x: x > F.col("a"))).alias("b"))
    return two.unionByName(pairs).filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits).distinct()


def group_near_copies(docs: DataFrame, words: int = 3, bits: int = 2, identity: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``identity``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``bits`` bits; ``component_id`` is the
    smallest identity reachable by links, the row's own included (null only if all of them are).
    Texts without words have fingerprint zero and are linked like any other. Equal fingerprints are
    merged before anything is compared, so copies cost nothing.
    """
    prints = materialize(with_fingerprints(docs, words, [identity], text), "prints")
    own = prints.groupBy("_print").agg(F.min(identity).alias("_least"))
    roots = connected_components(linked_prints(own, bits)).withColumnRenamed("node", "_print")
    # These tables grow with the documents. Their files are so small that Spark would broadcast them without the hints.
    rooted = own.join(roots.hint("merge"), "_print", "left").withColumn("root", F.coalesce("root", "_print"))
    least = rooted.groupBy("root").agg(F.min("_least").alias("component_id"))
    groups = rooted.join(least.hint("merge"), "root").select("_print", "component_id")
    return prints.join(groups.hint("merge"), "_print").select(
        identity, F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, bits: int = 2, identity: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` with one row of each group: that of the smallest identity. Rows that repeat an identity
    are copies of one row, of which one stays. Rows with a null identity have nothing to tell them
    apart and stay as they are."""
    named = docs.filter(F.col(identity).isNotNull())
    groups = group_near_copies(named, words, bits, identity, text)
    first = groups.filter(F.col(identity) == F.col("component_id")).select(identity).distinct()
    kept = named.join(first.hint("merge"), identity, "left_semi").dropDuplicates([identity])
    return kept.select(*docs.columns).unionByName(docs.filter(F.col(identity).isNull()))
