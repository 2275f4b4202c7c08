"""Earliest arrivals, nearest stops and hot stop times against plain searches over small made-up tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

import oracle
from tripgraph.operators import graph
from tripgraph.operators.nearest import nearest_place
from tripgraph.operators.partitioning import join_dealt
from tripgraph.plans import jobs, journeys


def plain_search(calls, start, leaving):
    """Walk all trips again and again until nothing gets better. ``calls``: (trip, seq, stop, arrival, departure)."""
    trips = {}
    for trip, seq, stop, arrival, departure in sorted(calls, key=lambda c: c[:2]):
        trips.setdefault(trip, []).append((stop, arrival, departure))
    best, changed = {start: leaving}, True
    while changed:
        changed = False
        for trip in trips.values():
            for i, (stop, _, departure) in enumerate(trip):
                if departure is None or departure < best.get(stop, math.inf):
                    continue
                for other, arrival, _ in trip[i + 1:]:
                    if arrival is not None and departure <= arrival < best.get(other, math.inf):
                        best[other], changed = arrival, True
    return best


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_earliest_arrivals_equal_plain_search(spark, sf):
    d = oracle.data_dir(sf)
    index = graph.stop_time_index(jobs.load_timetable(spark, d).stop_times)
    calls = [tuple(r) for r in index.select("trip_id", "seq", "stop", "arrival_secs", "departure_secs").collect()]
    want = plain_search(calls, jobs.NS + "stop/1000", 28800)
    assert {r.stop: r.earliest for r in jobs.earliest_stop_arrivals(spark, d).collect()} == want and len(want) > 10


def test_many_changes_and_times_that_run_backwards(spark):
    # Made-up trips: a chain that needs a change at every stop, a trip whose clock runs backwards, missing times.
    calls = [(f"t{i}", n, f"s{i + n}", 100 * i + 50 * n, 100 * i + 50 * n) for i in range(8) for n in (0, 1)]
    calls += [("back", 0, "s0", 0, 900), ("back", 1, "x", 20, 30), ("back", 2, "y", 950, None), ("gap", 0, "y", 960, None),
              ("gap", 1, "z", 970, 970), ("gap", 2, "w", None, 980), ("w", 0, "w", 0, 5000), ("w", 1, "v", 5001, 5001)]
    index = spark.createDataFrame(calls, "trip_id string, seq long, stop string, arrival_secs long, departure_secs long")
    got = {r.stop: r.earliest for r in journeys.earliest_arrivals(index, "s0", 0).collect()}
    assert got == plain_search(calls, "s0", 0) and got["s8"] == 750 and not {"x", "z", "w", "v"} & set(got)
    assert [tuple(r) for r in journeys.earliest_arrivals(index, "nowhere", 5).collect()] == [("nowhere", 5)]


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h)))


def test_nearest_place_equals_comparison_with_all(spark):
    rng = random.Random(6)
    places = [(f"p{i:03d}", 41.8 + rng.gauss(0, .1), -87.6 + rng.gauss(0, .1)) for i in range(300)]
    places += [("north", 90.0, 12.0), ("fiji", -17.0, 179.99), ("samoa", -17.0, -179.9), ("b", 10.0, 10.0), ("a", 10.0, 10.0)]
    spots = [(41.8 + rng.gauss(0, .2), -87.6 + rng.gauss(0, .2)) for _ in range(300)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    spots += [(89.9, -170.0), (-90.0, 0.0), (-17.0, 180.0), (-17.0, -180.0), (10.0, 10.0), (0.0, 0.0), (-41.8, 92.4)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "id long, latitude double, longitude double")
    known = spark.createDataFrame(places, "name string, latitude double, longitude double")
    got = {r.id: (r.name, r.distance_m) for r in nearest_place(table, known, ["id"], "name").collect()}
    assert len(got) == len(spots)
    for i, spot in enumerate(spots):
        best = min(metres(spot, p[1:]) for p in places)
        assert got[i][1] == pytest.approx(best, abs=1e-3)
        assert metres(spot, next(p[1:] for p in places if p[0] == got[i][0])) == pytest.approx(best, abs=1e-3)
    assert got[504][0] == "a"
    assert nearest_place(table, known.limit(0), ["id"], "name").count() == 0


def test_positions_are_not_sorted_out_one_by_one(spark):
    rng = random.Random(7)
    places = [(f"p{i}", 41.8 + rng.gauss(0, .003), -87.6 + rng.gauss(0, .003)) for i in range(2000)]
    known = spark.createDataFrame(places, "name string, latitude double, longitude double")
    spots = [(i, 41.8 + rng.gauss(0, .004), -87.6 + rng.gauss(0, .004)) for i in range(100)]
    found = nearest_place(spark.createDataFrame(spots, "id long, latitude double, longitude double"), known, ["id"], "name")
    assert "hashpartitioning(id" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r.id: r.distance_m for r in found.collect()}
    assert got == pytest.approx({i: min(metres(p, q[1:]) for q in places) for i, *p in spots}, abs=1e-3)


def test_every_position_has_its_nearest_stop(spark):
    d = oracle.data_dir("sf0.01")
    rows = jobs.vehicle_nearest_stop(spark, d)
    assert rows.select("snapshot_id", "entity_no").distinct().count() == rows.count() > 0
    assert rows.filter("stop_id is null or distance_m < 0").count() == 0


def test_join_on_a_busy_key_loses_nothing(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    known = rows.select("k").distinct().withColumn("v", F.length("k"))
    got = join_dealt(rows, known, ["k"], "id")
    assert oracle.rows_of_spark(got.select("k", "id", "v")) == oracle.rows_of_spark(rows.join(known, "k").select("k", "id", "v"))
