"""Anchored windows: the first event at least ``seconds`` after the current window opened
opens the next window. Boundaries depend on each other, so there is no fixed grid.

Computed in parallel by pointer doubling over the distinct event times:

1. ``next(t)`` is the first time at or after ``t + seconds``: a successor join
   (``operators.ordering.successor``) over range partitions balanced by Spark's sampler.
2. Jump tables ``J_k(t) = next^(2^k)(t)`` are built by self-joins, one level per
   doubling, each written out so lineage stays flat.
3. The windows' opening times are the orbit of the first time under ``next``. Level k
   knows the first ``2^k`` openers with their ids; applying ``J_k`` to them gives the next
   ``2^k``. Orbit and next jump table are written together, one job per level.
4. A window holds at most one opener per bucket, so every event finds its window by
   an equi-join with the openers of its own bucket and the one before.

Work is ``O(m log w)`` for ``m`` distinct times and ``w`` windows, spread over all
executors; no step groups the times by a time range, so a busy minute is split like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.operators.ordering import successor
from tripgraph.session import materialize


def _next_times(times: DataFrame, width: int) -> DataFrame:
    """``t, nxt``: for each distinct time, the first time at or after ``t + width`` (NULL at the end)."""
    probes = times.select((F.col("t") + F.lit(width)).alias("key"), "t")
    return successor(times.select(F.col("t").alias("key")), probes, "key", "nxt").select("t", "nxt")


def anchored_window_ids(ts_values: DataFrame, seconds: float) -> DataFrame:
    """``t, window_id`` for each distinct time ``t`` (epoch microseconds) of ``ts_values``."""
    spark = ts_values.sparkSession
    width = int(round(seconds * 1_000_000))
    if width <= 0:
        raise ValueError("seconds must be positive")
    times = materialize(ts_values.select("t").distinct())
    bounds = times.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "t long, window_id long")
    t0, t_hi = bounds["lo"], bounds["hi"]
    max_windows = (t_hi - t0) // width + 1
    levels = max(1, math.ceil(math.log2(max_windows))) if max_windows > 1 else 1

    # Level k holds the orbit's first 2**k openers (with their ids) and the jump table J_k.
    # The next level's orbit adds J_k of every opener so far (ids + 2**k), and
    # J_{k+1} = J_k o J_k; both are written in one job, tagged by kind.
    jump = materialize(_next_times(times, width), "jump")
    orbit = spark.createDataFrame([(t0, 0)], "t long, window_id long")
    for k in range(levels):
        moved = (jump.join(orbit, "t", "inner").filter(F.col("nxt").isNotNull())
                 .select(F.col("nxt").alias("t"), (F.col("window_id") + F.lit(1 << k)).alias("window_id")))
        grown = orbit.unionByName(moved)
        if k == levels - 1:
            orbit = materialize(grown, "orbit")
            break
        a = jump.select("t", F.col("nxt").alias("mid"))
        b = jump.select(F.col("t").alias("mid"), F.col("nxt").alias("nxt2"))
        doubled = a.join(b, "mid", "left").select("t", F.col("nxt2").alias("nxt"))
        stage = materialize(
            grown.select(F.lit("orbit").alias("kind"), "t", "window_id", F.lit(None).cast("long").alias("nxt"))
            .unionByName(doubled.select(F.lit("jump").alias("kind"), "t", F.lit(None).cast("long").alias("window_id"),
                                        "nxt")),
            "level", partition_by="kind")
        orbit = stage.filter(F.col("kind") == "orbit").select("t", "window_id")
        jump = stage.filter(F.col("kind") == "jump").select("t", "nxt")

    openers = orbit.select(
        F.floor((F.col("t") - F.lit(t0)) / F.lit(width)).cast("long").alias("b"),
        F.col("t").alias("open_t"), "window_id")
    here = openers.select("b", F.col("open_t").alias("open_here"), F.col("window_id").alias("id_here"))
    prev = openers.select((F.col("b") + 1).alias("b"), F.col("window_id").alias("id_prev"))
    return (
        times.withColumn("b", F.floor((F.col("t") - F.lit(t0)) / F.lit(width)).cast("long"))
        .join(here, "b", "left").join(prev, "b", "left")
        .select("t", F.when(F.col("open_here").isNotNull() & (F.col("t") >= F.col("open_here")), F.col("id_here"))
                .otherwise(F.col("id_prev")).alias("window_id"))
    )


def anchored_windows(events: DataFrame, seconds: float, ts_col: str = "ts") -> DataFrame:
    """Events with ``window_id`` of their anchored window (events without a time are dropped)."""
    timed = events.filter(F.col(ts_col).isNotNull()).withColumn("t", F.unix_micros(ts_col))
    ids = anchored_window_ids(timed.select("t"), seconds)
    return timed.join(ids, "t", "inner").drop("t")
