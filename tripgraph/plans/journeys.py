"""Earliest arrivals: how soon a rider who sets out at one stop can be at every other, by any number of vehicles.

Each round rides one vehicle further, from the stops that the last round reached or reached earlier than
was known. When a round improves nothing, all earliest times are known; so there are as many rounds as
the longest journey has vehicles, and one more.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.session import materialize


def earliest_arrivals(index: DataFrame, start: str, leaving: int) -> DataFrame:
    """``stop, earliest`` for every stop that can be reached from stop ``start``, left at ``leaving`` or later.

    ``index`` has one row per stop time (see ``operators.graph.stop_time_index``); times are seconds into one
    service day and may pass its end. Changing takes no time. Nobody boards where no departure is known or
    alights where no arrival is. The start itself is reached at ``leaving``.
    """
    spark = index.sparkSession
    # Partitioned and sorted by trip once: every round then reads the trips as they lie.
    calls = index.select("trip_id", "seq", "stop", "arrival_secs", "departure_secs").filter("stop is not null").repartition(
        "trip_id").sortWithinPartitions("trip_id", "seq").persist(StorageLevel.DISK_ONLY)
    before = Window.partitionBy("trip_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    known = better = materialize(spark.createDataFrame([(start, leaving)], "stop string, earliest bigint"), "reached")
    while not better.isEmpty():
        boarding = F.when(F.col("departure_secs") >= F.col("earliest"), F.col("departure_secs"))
        rides = calls.join(better, "stop", "left").withColumn("boarded", F.min(boarding).over(before))
        reached = rides.filter("arrival_secs >= boarded").groupBy("stop").agg(F.min("arrival_secs").alias("at"))
        better = materialize(reached.join(known, "stop", "left").filter("earliest is null or at < earliest").select(
            "stop", F.col("at").alias("earliest")), "reached")
        known = materialize(known.unionByName(better).groupBy("stop").agg(F.min("earliest").alias("earliest")), "known")
    calls.unpersist()
    return known
