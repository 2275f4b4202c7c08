"""Graph queries written as triple patterns give the suite's answers."""

import pytest
from pyspark.sql import functions as F

import oracle
from tripgraph.functions import terms
from tripgraph.operators import graph
from tripgraph.plans import jobs, patterns
from tripgraph.sources.timetable import Timetable

NS = "http://transit.example.org/kb/"


@pytest.fixture(scope="module")
def parts(spark):
    d = oracle.data_dir("sf0.001")
    from tripgraph.operators.windows import window_triples
    wt = window_triples(jobs.capture_events(spark, d), 1, [NS + "hasDelay", NS + "hasArrived"])
    return d, wt, jobs.timetable_graph_build(spark, d)


def test_delays_with_stop_as_patterns(spark, parts):
    d, wt, graph = parts
    q = patterns.match_all(patterns.match(wt, "?stoptime", NS + "hasDelay", "?delay"),
                           patterns.match(graph, "?stoptime", NS + "atStop", "?stop"))
    got = q.select("window_start", "stoptime", "stop", terms.object_number("delay").alias("delay"))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(jobs.delays_with_stop(spark, d))


def test_optional_exists_without(spark, parts):
    d, wt, _ = parts
    dl = patterns.match(wt, "?stoptime", NS + "hasDelay", "?delay")
    ar = patterns.match(wt, "?stoptime", NS + "hasArrived", None)
    having = patterns.exists(dl, ar).select("window_start", "stoptime", terms.object_number("delay").alias("delay"))
    missing = patterns.without(dl, ar).select("window_start", "stoptime", terms.object_number("delay").alias("delay"))
    assert oracle.rows_of_spark(having) == oracle.rows_of_spark(jobs.delays_having_arrival(spark, d))
    assert oracle.rows_of_spark(missing) == oracle.rows_of_spark(jobs.delays_without_arrival(spark, d))
    assert patterns.optional(dl, patterns.match(wt, "?stoptime", NS + "hasArrived", "?arrival")).count() == \
        jobs.delays_with_arrival(spark, d).count()


def test_unconnected_patterns_are_refused(spark, parts):
    _, wt, graph = parts
    with pytest.raises(ValueError):
        patterns.match_all(patterns.match(wt, "?a", NS + "hasDelay", "?d"),
                           patterns.match(graph, "?b", NS + "hasName", "?n"))


def test_bag_count_keeps_repeats(spark):
    d = oracle.data_dir("sf0.001")
    bag = {r.window_start: r.n for r in jobs.delay_report_count(spark, d, distinct=False).collect()}
    sets = {r.window_start: r.n for r in jobs.delay_report_count(spark, d).collect()}
    assert set(bag) == set(sets) and all(bag[w] >= sets[w] for w in sets) and bag != sets
    exact = jobs.delay_minutes(spark, d, integer=False).agg(F.sum("delay_min")).first()[0]
    assert isinstance(exact, float)


def test_patterns_match_one_of_two_stored_editions(spark, scratch):
    # Made-up stop times: row 2 replaces row 1's stop and times, row 3 repeats them written differently.
    rows = [("T", "1", "S1", "08:00:00", "08:00:30", 1), ("T", "1", "S2", None, "8:00:40", 2), ("T", " 1", "S2", "8:00:00", None, 3)]
    stop_times = spark.createDataFrame(rows, "trip_id string, stop_sequence string, stop_id string, arrival_time string, "
                                             "departure_time string, line_no long")
    stops = spark.createDataFrame([("S1", "One")], "stop_id string, stop_name string")
    routes = spark.createDataFrame([], "route_id string, route_short_name string, route_type string")
    trips = spark.createDataFrame([], "trip_id string, route_id string, direction_id string, wheelchair_accessible string")
    graph.named_graphs(Timetable(stops, routes, trips, stop_times), NS).write.partitionBy("graph").parquet(scratch + "/dataset")
    dataset = spark.read.parquet(scratch + "/dataset")
    at = {name: [r.stop for r in patterns.match(dataset, NS + "stoptime/T_1", NS + "atStop", "?stop", graph=name).collect()]
          for name in (NS, NS + "original", NS + "none")}
    assert at == {NS: [NS + "stop/S2"], NS + "original": [NS + "stop/S1"], NS + "none": []}
    only = sorted((r.graph, r.p, r.o) for r in patterns.graph_difference(dataset, NS, NS + "original").collect())
    assert only == [(NS, NS + "atStop", NS + "stop/S2"), (NS, NS + "hasDeptime", "28840"),
                    (NS + "original", NS + "atStop", NS + "stop/S1"), (NS + "original", NS + "hasDeptime", "28830")]
