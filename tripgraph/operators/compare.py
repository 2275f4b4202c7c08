"""Comparing normalised results of different engines.

Multisets of solutions are compared by counting each ``terms`` array per engine and
summing the counts of each engine pair side by side: a grouped aggregation, not a full
outer join, so a solution repeated many times stays one row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def engine_pairs(answered: DataFrame) -> DataFrame:
    """``run, query, engine_a, engine_b`` for every two engines (in name order) that answered a run's query.

    Pairs are formed within one run and query, over the handful of engines compared.
    """
    a = answered.select("run", "query", F.col("engine").alias("engine_a"))
    b = answered.select(F.col("run").alias("run_b"), F.col("query").alias("query_b"), F.col("engine").alias("engine_b"))
    return a.join(b, (a.run == b.run_b) & (a.query == b.query_b) & (a.engine_a < b.engine_b), "inner").select(
        "run", "query", "engine_a", "engine_b")


def pair_counts(normalised: DataFrame, pairs: DataFrame) -> DataFrame:
    """``run, query, engine_a, engine_b, terms, n_a, n_b`` for every solution either engine of a pair gave."""
    counts = normalised.groupBy("run", "query", "engine", "terms").agg(F.count(F.lit(1)).alias("n"))
    side_a = counts.join(pairs.withColumnRenamed("engine_a", "engine"), ["run", "query", "engine"]).select(
        "run", "query", F.col("engine").alias("engine_a"), "engine_b", "terms",
        F.col("n").alias("n_a"), F.lit(0).cast("long").alias("n_b"))
    side_b = counts.join(pairs.withColumnRenamed("engine_b", "engine"), ["run", "query", "engine"]).select(
        "run", "query", "engine_a", F.col("engine").alias("engine_b"), "terms",
        F.lit(0).cast("long").alias("n_a"), F.col("n").alias("n_b"))
    return side_a.unionByName(side_b).groupBy("run", "query", "engine_a", "engine_b", "terms").agg(
        F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"))


def compare_results(normalised: DataFrame, answered: DataFrame) -> DataFrame:
    """Solutions whose counts differ between two engines of the same run and query (windows ignored)."""
    return pair_counts(normalised, engine_pairs(answered)).filter(F.col("n_a") != F.col("n_b")).select(
        "run", "query", "engine_a", "engine_b", "terms", "n_a", "n_b")


def agreement(normalised: DataFrame, answered: DataFrame) -> DataFrame:
    """Per query and engine pair: runs both answered, and solutions shared or held by one side only."""
    pairs = engine_pairs(answered)
    per_run = pair_counts(normalised, pairs).groupBy("run", "query", "engine_a", "engine_b").agg(
        F.sum(F.least("n_a", "n_b")).alias("same"),
        F.sum(F.col("n_a") - F.least("n_a", "n_b")).alias("only_a"),
        F.sum(F.col("n_b") - F.least("n_a", "n_b")).alias("only_b"),
    )
    return (
        pairs.join(per_run, ["run", "query", "engine_a", "engine_b"], "left")
        .groupBy("query", "engine_a", "engine_b")
        .agg(F.count(F.lit(1)).alias("n_runs"),
             F.coalesce(F.sum("same"), F.lit(0)).cast("long").alias("n_same"),
             F.coalesce(F.sum("only_a"), F.lit(0)).cast("long").alias("n_only_a"),
             F.coalesce(F.sum("only_b"), F.lit(0)).cast("long").alias("n_only_b"))
    )
