"""Input spreading for tables stored in too few splits to keep every core busy, and joins on very busy keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTING = "tripgraph.input.partitions"


def spread(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash rows on ``keys`` over ``partitions`` partitions; without a number, leave them as they are.

    A table written as one large row group is read by one task, which then parses every row alone.
    Whoever knows that an input is like that can set ``tripgraph.input.partitions`` in the session;
    by default nothing is shuffled. A unique key spreads evenly, and unlike a round-robin
    repartition this needs no local sort to stay the same when a task is retried.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SETTING, "0"))
    return df.repartition(partitions, *keys) if partitions else df


def hashed(df: DataFrame, *keys: str) -> DataFrame:
    """Hash rows on ``keys`` over all shuffle partitions of the session, none of which Spark merges.

    Spark merges partitions by their compressed size. Rows full of IRIs shrink to a tenth or less, so a merged
    partition of 64 MB can take a GB of memory where its rows are sorted or freed of repeats.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_dealt(rows: DataFrame, known: DataFrame, keys: list[str], deal_by: str, parts: int = 64, share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``known``, which has one row per key, where a key may have a large share of ``rows``.

    Keys with more than one in ``share`` rows (so fewer than ``share`` keys, which are broadcast) are dealt
    over ``parts`` tasks by the hash of ``deal_by``. ``rows`` is read several times: pass a stored table.
    """
    busy = rows.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > max(1, rows.count() // share)).select(
        *keys, F.lit(parts).alias("_parts"))
    busy = F.broadcast(busy)
    n = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(busy, keys, "left").withColumn("_part", F.pmod(F.xxhash64(deal_by), n).cast("int")).drop("_parts")
    offered = known.join(busy, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1))).drop("_parts")
    return dealt.join(offered, [*keys, "_part"]).drop("_part")
