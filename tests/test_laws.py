"""Laws of the jobs whose output is not stated by SQL, plus checks on the physical plans."""

import os

from pyspark.sql import functions as F

import oracle
from tripgraph.plans import jobs
from tripgraph.sources import capture, snapshots, timetable
from tripgraph.streaming import jobs as stream_jobs


def test_approximate_distinct_within_ten_percent(spark):
    d = oracle.data_dir("sf0.01")
    approx = {r.window_start: r.n_approx for r in jobs.approx_delayed_stoptime_count(spark, d).collect()}
    exact = {r.window_start: r.n for r in jobs.delayed_stoptime_count(spark, d, seconds=3600).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[w] - exact[w]) <= 0.1 * exact[w] for w in exact)


def test_empty_windows_are_zero_and_the_rest_match_counts(spark):
    d = oracle.data_dir("sf0.001")
    grid = {r.window_start: r.n for r in jobs.window_counts_with_empty(spark, d).collect()}
    counts = {r.window_start: r.n for r in jobs.delay_report_count(spark, d, seconds=60).collect()}
    assert {w: n for w, n in grid.items() if n > 0} == counts
    starts = sorted(grid)
    assert all((b - a).total_seconds() == 60 for a, b in zip(starts, starts[1:]))


def test_sliding_max_covers_five_windows_per_delay(spark):
    d = oracle.data_dir("sf0.001")
    sliding = {r.window_start: r.max_delay for r in jobs.sliding_max_delay(spark, d).collect()}
    per_second = {r.window_start: r.max_delay for r in jobs.max_delay(spark, d, seconds=1).collect()}
    # A 5 s window starting at k holds seconds k .. k+4.
    import datetime as dt
    for start, value in list(sliding.items())[:500]:
        inside = [per_second.get(start + dt.timedelta(seconds=i)) for i in range(5)]
        assert value == max(v for v in inside if v is not None)


def test_delays_with_stop_are_the_known_part_of_optional(spark):
    d = oracle.data_dir("sf0.001")
    with_stop = oracle.rows_of_spark(jobs.delays_with_stop(spark, d))
    optional = jobs.delays_with_optional_stop(spark, d)
    assert oracle.rows_of_spark(optional.filter(F.col("stop").isNotNull())) == with_stop


def test_having_and_without_partition_the_delays(spark):
    d = oracle.data_dir("sf0.001")
    having = oracle.rows_of_spark(jobs.delays_having_arrival(spark, d))
    without = oracle.rows_of_spark(jobs.delays_without_arrival(spark, d))
    delays = oracle.rows_of_spark(jobs.large_delays(spark, d, threshold=-(10 ** 18)))
    assert having + without == delays


def test_service_day_rows_are_a_subset_of_raw_matches(spark):
    d = oracle.data_dir("sf0.001")
    raw = {(r.window_start, r.stop_name, r.planned) for r in jobs.late_arrivals(spark, d).collect()}
    svc = {(r.window_start, r.stop_name, r.planned) for r in jobs.late_arrivals_service_day(spark, d).collect()}
    assert svc <= raw


def test_trip_limit_with_negative_n_is_the_whole_graph(spark):
    d = oracle.data_dir("odd")
    assert oracle.rows_of_spark(jobs.timetable_trip_limit(spark, d, n=-1)) == \
        oracle.rows_of_spark(jobs.timetable_graph_build(spark, d))


def test_rejects_and_events_partition_the_lines(spark):
    d = oracle.data_dir("odd")
    events = {r.seq for r in jobs.capture_log_ingest(spark, d).select("seq").collect()}
    rejects = {r.line_id for r in jobs.capture_line_rejects(spark, d).select("line_id").collect()}
    lines = {r.line_id for r in jobs.capture_lines(spark, d).select("line_id").collect()}
    assert events | rejects == lines and not (events & rejects)


def test_snapshot_stream_is_the_union_of_both_extractions(spark):
    d = oracle.data_dir("sf0.001")
    got = oracle.rows_of_spark(stream_jobs.snapshot_capture_stream(spark, d))
    want = oracle.rows_of_spark(jobs.snapshot_delay_events(spark, d).unionByName(jobs.snapshot_arrival_events(spark, d)))
    assert got == want


def test_stream_dedup_keeps_one_row_per_triple(spark):
    d = oracle.data_dir("sf0.001")
    got = stream_jobs.stream_event_dedup(spark, d)
    assert got.select("s", "p", "o").distinct().count() == got.count()
    all_triples = stream_jobs._message_events_batch(spark, d).select("s", "p", "o").distinct().count()
    assert got.count() == all_triples


def test_windowed_fact_files_are_numbered_from_000(spark, scratch):
    d = oracle.data_dir("sf0.001")
    jobs.write_capture_window_split(spark, d, scratch, size=1000)
    folders = sorted(f for f in os.listdir(f"{scratch}/facts") if f.startswith("window="))
    assert folders[0] == "window=000" and len(folders) == -(-jobs.capture_window_split(spark, d).count() // 1000)
    malformed = spark.read.text(f"{scratch}/malformed").count()
    timed = jobs.capture_events(spark, d).filter(F.col("ts").isNotNull()).count()
    assert malformed + timed == jobs.capture_lines(spark, d).count()


def test_gtfs_text_files_read_by_column_name(spark, scratch):
    # Made-up GTFS files with columns in a different order and an optional column missing.
    os.makedirs(f"{scratch}/gtfs")
    with open(f"{scratch}/gtfs/stop_times.txt", "w") as f:
        f.write("stop_sequence,trip_id,stop_id,departure_time,arrival_time\n1,T1,S1,08:00:30,08:00:00\n"
                " 2 ,T1,S2,25:10:30, 25:10:00\nx,T1,S3,,\n")
    got = timetable.load_validate(timetable.read_table(spark, f"{scratch}/gtfs/stop_times.txt", "stop_times", "csv"))
    rows = sorted((r.trip_id, r.stop_id, r.stop_sequence, r.arrival_secs, r.departure_secs, r.line_no) for r in got.collect())
    assert rows == [("T1", "S1", 1, 28800, 28830, 2), ("T1", "S2", 2, 90600, 90630, 3)]


def test_capture_text_files_are_numbered_in_file_order(spark, scratch):
    # A made-up two-line capture file and one malformed line.
    with open(f"{scratch}/capture-1.log", "w") as f:
        f.write("1700000000 http://x/stoptime/1_1 http://x/hasDelay 5\nmatch error\n"
                "1700000001.5 http://x/stoptime/1_2 http://x/hasArrived 1700000001\n")
    lines = capture.read_capture_text(spark, f"{scratch}/capture-1.log")
    assert [r.line_id for r in lines.orderBy("line_id").collect()] == [1, 2, 3]
    events = capture.parse_capture(lines).orderBy("seq").collect()
    assert [e.seq for e in events] == [1, 3] and str(events[1].ts) == "2023-11-14 22:13:21.500000"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_products_or_python(spark):
    d = oracle.data_dir("sf0.001")
    for name in ["trips_making_up_time", "transfer_opportunities", "delays_with_arrival", "late_arrivals",
                 "delayed_trips_at_stops", "route_window_delay_summary", "delays_without_arrival"]:
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_capture_scan_prunes_columns_and_pushes_predicate_text(spark):
    plan = _plan(jobs.large_delays(spark, oracle.data_dir("sf0.001")))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan or "struct<line:string" in plan
    assert "StringContains(line, http://transit.example.org/kb/hasDelay )" in plan


def test_snapshot_scan_reads_only_needed_nested_fields(spark):
    plan = _plan(snapshots.delay_events(snapshots.read_snapshots(
        spark, os.path.join(oracle.data_dir("sf0.001"), "rt_snapshots.parquet"))))
    assert "position" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_timetable_rejects_are_the_unkeyable_rows(spark):
    d = oracle.data_dir("odd")
    rejects = jobs.timetable_rejects(spark, d)
    st = jobs.load_timetable(spark, d).stop_times
    valid = jobs.timetable_load_validate(spark, d).count()
    assert rejects.filter(F.col("table") == "stop_times").count() + valid == st.count()
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "missing_trip_id", "bad_stop_sequence", "missing_key"}


def test_replay_speed_scales_offsets_exactly(spark):
    import datetime as dt
    from decimal import Decimal
    d = oracle.data_dir("sf0.001")
    times = {r.seq: r.ts for r in jobs.capture_events(spark, d).filter(F.col("ts").isNotNull()).collect()}
    t0, start = min(times.values()), dt.datetime(2026, 2, 1)
    for speed in (3.0, 0.7):
        got = {r.seq: r.publish_at for r in jobs.log_replay_publish(spark, d, speed=speed).collect()}
        for seq, ts in times.items():
            offset = (ts - t0) // dt.timedelta(microseconds=1)
            assert got[seq] == start + dt.timedelta(microseconds=int(Decimal(offset) / Decimal(str(speed))))


def test_results_do_not_depend_on_the_session_time_zone(spark):
    d = oracle.data_dir("sf0.001")

    def as_micros(df):
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return oracle.rows_of_spark(df.select(*cols))

    names = ["late_arrivals_service_day", "retimed_events", "log_replay_publish", "delay_report_count"]
    before = {n: as_micros(getattr(jobs, n)(spark, d)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {n: as_micros(getattr(jobs, n)(spark, d)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
