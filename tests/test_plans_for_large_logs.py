"""Plans that keep memory, shuffles and repeated work small when logs and timetables are large."""

import re

from pyspark.sql import functions as F

from tripgraph.operators import events as ev
from tripgraph.operators.windows import window_triples
from tripgraph.plans import suite

NS = suite.NS
EVENT = "seq long, ts timestamp, s string, p string, o string, o_kind string, o_num long"


def made_up_events(spark):
    return spark.range(20).select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") % 3).alias("ts"), F.concat(F.lit("st"), F.col("id") % 4).alias("s"),
        F.lit(NS + "hasDelay").alias("p"), (F.col("id") % 2).cast("string").alias("o"), F.lit("integer").alias("o_kind"),
        (F.col("id") % 2).alias("o_num"))


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_in_windows_are_found_after_the_shuffle(spark):
    found = window_triples(made_up_events(spark), 1)
    assert "Aggregate" in physical(found) and "Aggregate" not in physical(found).split("Exchange")[-1]
    assert found.count() == 12


def test_repeated_events_are_found_after_the_shuffle(spark):
    found = ev.dedupe_events(made_up_events(spark))
    assert "Aggregate" in physical(found) and "Aggregate" not in physical(found).split("Exchange")[-1]
    assert sorted(r.seq for r in found.collect()) == [0, 3, 6, 9]


def test_set_union_is_shuffled_once_and_freed_of_repeats_after_that(spark):
    found = suite.delays_and_arrivals_distinct(window_triples(made_up_events(spark), 1))
    assert physical(found).count("Exchange") == 1 and "Aggregate" not in physical(found).split("Exchange")[-1]
    assert found.count() == 12


def test_partitions_full_of_iris_are_not_merged(spark):
    found = physical(window_triples(made_up_events(spark), 1))
    assert "REPARTITION_BY_NUM" in found and "REPARTITION_BY_COL" not in found


def test_reports_are_summed_up_before_they_meet_their_routes(spark):
    events = made_up_events(spark)
    routes = spark.createDataFrame([("st0", "r"), ("st1", "r"), ("st2", "q")], "stoptime string, route string")
    found = suite.route_summary(window_triples(events, 3600), routes)
    assert "Aggregate" in physical(found).split("Join")[-1].split("REPARTITION_BY_NUM")[1]
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("q", 1, 1, 0), ("r", 2, 2, 1)]
