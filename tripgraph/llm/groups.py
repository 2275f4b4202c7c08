"""Totals of groups attached to their rows, where one group may hold a large share of them all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 256  # into which each group is dealt


def with_group_totals(rows: DataFrame, group: Column, deal_by: Column,
                      **totals: tuple[Column, Callable[[str], Column]]) -> DataFrame:
    """``rows`` with columns ``totals``: aggregates over all rows whose ``group`` is the same, null included.

    Each total comes with the aggregate that merges it, as ``(F.count("*"), F.sum)``. Rows are dealt by
    ``deal_by`` into parts of their group, so that no task holds a whole group: the parts' totals are
    merged and handed back to the parts.
    """
    dealt = rows.withColumn("_group", F.struct(group)).withColumn("_part", F.pmod(F.xxhash64(deal_by), F.lit(_PARTS)))
    parts = dealt.groupBy("_group", "_part").agg(*(first.alias(name) for name, (first, _) in totals.items()))
    whole = parts.groupBy("_group").agg(*(merge(name).alias(name) for name, (_, merge) in totals.items()))
    return dealt.join(parts.select("_group", "_part").join(whole, "_group"), ["_group", "_part"]).drop("_group", "_part")
