"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken equally often. Summed up along the source, these
expectations pass an integer once for every copy that is taken, after one random offset. So a source
gets its share to within a document, and no document is taken more than once above or below
expectation. Documents are lined up by size, which makes the words taken as even as the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPLITS = 64  # parts of documents of like size in a source: bounds what one task sorts
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                   source: str = "source") -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source of ``sized``, which has ``size``.

    Sources in code point order, null last, get ``weights`` in turn and divide ``share`` times all
    sizes by them. None gets more than ``most`` times its own size; what it can't take goes to the
    others by weight. A source without words has target zero.
    """
    sums = sized.groupBy(source).agg(F.sum("size").alias("source_size"))  # the rest has a row for each source
    turn = (F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1) % len(weights)
    weighted = sums.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)) \
        .withColumn("_most", F.col("source_size") * F.lit(float(most)))
    # The common level of size for weight that fills the share: it rises as sources that fill up
    # drop out, in order of their room for weight, and falls if one drops out that had room left.
    by_room = Window.orderBy(F.col("_most") / F.col("_weight"), F.col(source))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(
        F.sum("_most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return weighted.withColumn("_level", level).select(
        source, "source_size",
        F.least("_most", F.col("_weight") * F.max("_level").over(everything)).alias("target"))


def copies_to_take(sized: DataFrame, targets: DataFrame, identity: str = "doc_id", source: str = "source",
                   seed: int = 0) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    The rank of a row in its source comes from counts of small blocks and its rank in its block, so
    a source with most of the rows is spread over many tasks.
    """
    block = ["_source", "_band", "_part"]
    placed = sized.withColumn("_source", F.struct(source)) \
        .withColumn("_band", F.floor(F.log2(F.col("size") + 1) * 8).cast("int")) \
        .withColumn("_part", F.pmod(F.xxhash64(identity), F.lit(_SPLITS)).cast("int"))
    before = Window.partitionBy("_source").orderBy("_band", "_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*block).agg(F.count("*").alias("_rows")).select(
        *block, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    rates = targets.select(F.struct(source).alias("_source"), "source_size", "target", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("_rate"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*block).orderBy("size", identity))
    offset = F.pmod(F.xxhash64(F.col("_source"), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    passed = lambda n: F.floor(n * F.col("_rate") + offset)
    return placed.join(blocks.join(rates, "_source"), block).withColumn("_rank", rank).withColumn(
        "copies", passed(F.col("_rank")) - passed(F.col("_rank") - 1)).select(
        *sized.columns, "source_size", "target", "copies")


def mix(docs: DataFrame, text: str = "text", identity: str = "doc_id", source: str = "source", seed: int = 0,
        **shares) -> DataFrame:
    """``docs`` in the mix: each row as many times as it is taken, with its own columns only.

    ``shares`` goes to ``source_targets``. A null text has no words; rows without words follow their
    source's rate. Sources may be null, which is a source too. The same rows give the same mix.
    """
    whole = docs.select(F.struct(*docs.columns).alias("_row"), word_count(text).alias("size"),
                        F.col(source).alias("source"), F.col(identity).alias("identity"))
    taken = copies_to_take(whole, source_targets(whole.select("source", "size"), **shares), "identity", "source", seed)
    return taken.filter("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
