"""Dense positions in a total order, computed without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition.
Instead the rows are range-partitioned and sorted by Spark, each partition's row count
is taken from the sorted output, and a prefix sum over that tiny per-partition table
gives each partition its offset. The sorted output is checkpointed to the shared
checkpoint folder first, so the partition layout the offsets refer to cannot change if
an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the lower 33 bits


def dense_index(df: DataFrame, order: Sequence[str | Column], name: str, start: int = 1) -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (end it with a unique column) for a deterministic result.
    """
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the prefix sum runs over a table of partition count size.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    row_in_part = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + row_in_part + F.lit(start))
        .drop("_pid", "_mid", "_off")
    )


def successor(points: DataFrame, probes: DataFrame, key: str = "key", out: str = "succ") -> DataFrame:
    """For each probe row, the smallest point ``key`` at or above the probe's ``key`` (NULL if none).

    ``points`` has a long column ``key``; ``probes`` has ``key`` plus any other columns,
    which are kept. Points and probes are range-partitioned together by key (Spark's
    sampler balances the ranges, so no time span or key value lands whole in one task),
    a running minimum inside each range answers most probes, and a prefix minimum over the
    one-row-per-range summary answers those whose successor lies in a later range.
    """
    extra = [c for c in probes.columns if c != key]
    pts = points.select(F.col(key).alias("_k"), F.lit(0).alias("_probe"),
                        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in extra])
    prb = probes.select(F.col(key).alias("_k"), F.lit(1).alias("_probe"), *extra)
    # Descending keys, points before probes on ties: the points preceding a probe in this
    # order are exactly those at or above it.
    tagged = materialize(
        pts.unionByName(prb).orderBy(F.col("_k").desc(), F.col("_probe").asc())
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    running = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.min(F.when(F.col("_probe") == 0, F.col("_k"))).over(running))
    # One row per range: the smallest point in it; earlier ranges (larger keys) carry over.
    per_range = tagged.groupBy("_pid").agg(F.min(F.when(F.col("_probe") == 0, F.col("_k"))).alias("_pmin"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_pid", F.min("_pmin").over(earlier).alias("_carry"))
    return (
        local.filter(F.col("_probe") == 1)
        .join(F.broadcast(carry), "_pid")
        .select(F.col("_k").alias(key), *extra, F.coalesce("_local", "_carry").alias(out))
    )


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str,
                start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` inside each ``group`` in ``order``, like ``row_number()``.

    Rows are numbered once over the whole table in ``(group, order)`` (a balanced range
    sort), then each group's first number is subtracted. No group is ever gathered into a
    single task, so one group holding a large share of the rows costs no more than any other
    range of the sort. ``order`` should make the order total within a group.
    """
    numbered = dense_index(df, [*group, *order], "_g")
    firsts = numbered.groupBy(*group).agg(F.min("_g").alias("_g0"))
    return (numbered.join(firsts, list(group))
            .withColumn(name, F.col("_g") - F.col("_g0") + F.lit(start))
            .drop("_g", "_g0"))
