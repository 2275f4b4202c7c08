"""Golden answers on a hand-made timetable and nine-event capture log.

The rows are made up for the test. T = 1704097500 is 2024-01-01 08:25:00 UTC. The log
covers a repeat, the threshold of 30, two delays for one stop time, string against
numeric order, a negative delay, an unknown stop time, an event on a window edge and an
empty window. Windows are 5 s wide here so that several events share one.
"""

import datetime as dt

import pytest

from tripgraph.plans import jobs

NS = "http://transit.example.org/kb/"
T = 1704097500


def st(key):
    return f"{NS}stoptime/{key}"


def at(offset):
    return dt.datetime.fromtimestamp(T + offset, dt.timezone.utc).replace(tzinfo=None)


LOG = [
    (T, "100_1", "hasDelay", "120"),
    (T, "100_2", "hasDelay", "30"),
    (T + 1, "100_2", "hasArrived", str(T + 1)),
    (T + 1, "100_1", "hasDelay", "120"),
    (T + 2, "100_1", "hasDelay", "9"),
    (T + 3, "200_1", "hasArrived", str(T + 3)),
    (T + 4, "999_1", "hasDelay", "-90"),
    (T + 5, "100_3", "hasDelay", "5"),
    (T + 15, "200_2", "hasDelay", "61"),
]


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("fixture"))
    lines = [(i + 1, "capture.log", f"{t} {st(k)} {NS}{p} {o}") for i, (t, k, p, o) in enumerate(LOG)]
    spark.createDataFrame(lines, "line_id long, capture_file string, line string").coalesce(1) \
        .write.parquet(f"{d}/capture_log.parquet")
    stops = [("10", "Alder"), ("20", "Birch"), ("30", "Cedar, North")]
    spark.createDataFrame([(s, None, n, None, None, None, None, None, None) for s, n in stops],
                          "stop_id string, stop_code string, stop_name string, stop_lat string, stop_lon string, "
                          "zone_id string, location_type string, parent_station string, wheelchair_boarding string") \
        .write.parquet(f"{d}/stops.parquet")
    spark.createDataFrame([("7", None, "Seven", None, "3", None)],
                          "route_id string, agency_id string, route_short_name string, route_long_name string, "
                          "route_type string, route_color string").write.parquet(f"{d}/routes.parquet")
    spark.createDataFrame([("100", "7", "s", None, "0", None, None, "1"), ("200", "7", "s", None, "1", None, None, None)],
                          "trip_id string, route_id string, service_id string, trip_headsign string, "
                          "direction_id string, block_id string, shape_id string, wheelchair_accessible string") \
        .write.parquet(f"{d}/trips.parquet")
    times = [("100", "08:00:00", "08:00:30", "10", "1"), ("100", "08:05:00", "08:05:30", "20", "2"),
             ("100", "08:10:00", "08:10:30", "30", "3"), ("200", "08:20:00", "08:20:30", "20", "1"),
             ("200", "25:10:00", "25:10:30", "10", "2")]
    spark.createDataFrame([(*r, None, None, None, None, i + 2) for i, r in enumerate(times)],
                          "trip_id string, arrival_time string, departure_time string, stop_id string, "
                          "stop_sequence string, pickup_type string, drop_off_type string, "
                          "shape_dist_traveled string, timepoint string, line_no long") \
        .write.parquet(f"{d}/stop_times.parquet")
    return d


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_graph_has_35_triples(spark, fixture_dir):
    # 3 stop names, 2 route triples, 5 trip triples (no accessibility for trip 200), 25 stop-time triples.
    assert jobs.timetable_graph_build(spark, fixture_dir).count() == 35
    assert jobs.timetable_trip_limit(spark, fixture_dir, n=1).count() == 23


def test_arrivals(spark, fixture_dir):
    assert rows(jobs.arrivals_in_window(spark, fixture_dir, seconds=5)) == [
        (at(0), st("100_2"), T + 1), (at(0), st("200_1"), T + 3)]


def test_large_delays(spark, fixture_dir):
    assert rows(jobs.large_delays(spark, fixture_dir, seconds=5)) == [(at(0), st("100_1"), 120), (at(15), st("200_2"), 61)]
    assert (at(0), st("100_2"), 30) in rows(jobs.large_delays(spark, fixture_dir, seconds=5, inclusive=True))


def test_counts_and_maximum(spark, fixture_dir):
    assert rows(jobs.delay_report_count(spark, fixture_dir, seconds=5)) == [(at(0), 4), (at(5), 1), (at(15), 1)]
    assert rows(jobs.delayed_stoptime_count(spark, fixture_dir, seconds=5)) == [(at(0), 3), (at(5), 1), (at(15), 1)]
    assert rows(jobs.max_delay(spark, fixture_dir, seconds=5)) == [(at(0), 120), (at(5), 5), (at(15), 61)]


def test_minutes_truncate_toward_zero(spark, fixture_dir):
    got = rows(jobs.delay_minutes(spark, fixture_dir, seconds=5))
    assert (at(0), st("999_1"), -1) in got and (at(0), st("100_1"), 2) in got and (at(0), st("100_1"), 0) in got


def test_order_and_slots(spark, fixture_dir):
    order = rows(jobs.delays_in_order(spark, fixture_dir, seconds=5))
    assert [r[1:] for r in order if r[0] == at(0)] == [
        (1, st("999_1"), -90), (2, st("100_1"), 9), (3, st("100_2"), 30), (4, st("100_1"), 120)]
    slots = rows(jobs.delay_rank_slots(spark, fixture_dir, seconds=5))
    assert [r[1:] for r in slots if r[0] == at(0)] == [
        (1, st("100_1"), 120), (2, st("100_2"), 30), (3, st("100_1"), 9), (4, st("999_1"), -90)]


def test_delays_with_and_without_stop(spark, fixture_dir):
    stop = f"{NS}stop/"
    with_stop = rows(jobs.delays_with_stop(spark, fixture_dir, seconds=5))
    assert with_stop == sorted([
        (at(0), st("100_1"), stop + "10", 120), (at(0), st("100_1"), stop + "10", 9),
        (at(0), st("100_2"), stop + "20", 30), (at(5), st("100_3"), stop + "30", 5),
        (at(15), st("200_2"), stop + "10", 61)])
    optional = rows(jobs.delays_with_optional_stop(spark, fixture_dir, seconds=5))
    assert sorted(optional) == sorted(with_stop + [(at(0), st("999_1"), None, -90)])


def test_delays_with_arrival(spark, fixture_dir):
    got = rows(jobs.delays_with_arrival(spark, fixture_dir, seconds=5))
    assert (at(0), st("100_2"), 30, T + 1) in got
    assert (at(0), st("100_1"), 120, None) in got and len(got) == 6


def test_making_up_time(spark, fixture_dir):
    assert rows(jobs.trips_making_up_time(spark, fixture_dir, seconds=5)) == [(at(0), "Alder", 120, "Birch", 30, 1, 2)]


def test_late_arrivals_both_clocks(spark, fixture_dir):
    assert rows(jobs.late_arrivals(spark, fixture_dir)) == [(at(0), "Birch", T + 1, 29100), (at(0), "Birch", T + 3, 30000)]
    assert rows(jobs.late_arrivals_service_day(spark, fixture_dir, zone="UTC")) == [(at(0), "Birch", 30301, 29100)]


def test_transfers(spark, fixture_dir):
    assert rows(jobs.transfer_opportunities(spark, fixture_dir)) == [(at(0), "Birch", T + 1, T + 3)]


def test_delayed_trips(spark, fixture_dir):
    got = rows(jobs.delayed_trips_at_stops(spark, fixture_dir, seconds=5))
    assert got == [(at(0), f"{NS}trip/100"), (at(5), f"{NS}trip/100"), (at(15), f"{NS}trip/200")]


def test_union_and_anti_semi_partition_the_delays(spark, fixture_dir):
    having = rows(jobs.delays_having_arrival(spark, fixture_dir, seconds=5))
    without = rows(jobs.delays_without_arrival(spark, fixture_dir, seconds=5))
    assert having == [(at(0), st("100_2"), 30)]
    assert len(without) == 5
    assert jobs.delays_and_arrivals(spark, fixture_dir, seconds=5).count() == 8


def test_dedup_keeps_first_report(spark, fixture_dir):
    got = {(r.s, r.o): r.seq for r in jobs.capture_dedup(spark, fixture_dir).collect()}
    assert got[(st("100_1"), "120")] == 1 and len(got) == 8


def test_window_kinds(spark, fixture_dir):
    assert [r.window_no for r in jobs.capture_window_split(spark, fixture_dir, size=4).orderBy("seq").collect()] == \
        [0, 0, 0, 0, 1, 1, 1, 1, 2]
    assert [r.window_id for r in jobs.anchored_window_ids(spark, fixture_dir, seconds=3).orderBy("seq").collect()] == \
        [0, 0, 0, 0, 0, 1, 1, 1, 2]
    assert [r.window_id for r in jobs.rate_window_ids(spark, fixture_dir, seconds=3, delay=1).orderBy("seq").collect()] == \
        [0, 0, 1, 1, 1, 2, 2, 2, 3]
