"""Batch jobs over a data folder holding the transit tables as Parquet.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; the tables are ``<data_dir>/<name>.parquet``. Functions named ``write_*`` or
``run_*`` also store their outputs. Nothing here collects rows to the driver except
single scalars (a bound, a cut-off).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph import vocab
from tripgraph.functions import terms
from tripgraph.operators import events as ev
from tripgraph.operators import graph as gr
from tripgraph.operators import windows as win
from tripgraph.operators.compare import agreement, compare_results
from tripgraph.operators.nearest import nearest_place
from tripgraph.operators.ordering import dense_index
from tripgraph.operators.partitioning import spread
from tripgraph.plans import journeys, lateness, patterns, query_suite, suite, visits, workload
from tripgraph.session import materialize, scratch_path
from tripgraph.sinks import export
from tripgraph.sources import capture, results, snapshots, timetable

NS = vocab.DEFAULT_NS
DEFAULT_REPLAY_START = "2026-02-01 00:00:00"


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------- inputs

def capture_lines(spark: SparkSession, data_dir: str, predicates: list[str] | None = None) -> DataFrame:
    """Raw capture lines, spread over the cluster; with ``predicates``, only lines that may carry them."""
    lines = capture.read_capture_table(spark, _path(data_dir, "capture_log"))
    if predicates:
        lines = capture.keep_predicates(lines, predicates)
    return spread(lines, ["line_id"])


def capture_events(spark: SparkSession, data_dir: str, predicates: list[str] | None = None) -> DataFrame:
    """Typed events of the capture log (``seq, ts, s, p, o, o_kind, o_num``)."""
    return capture.parse_capture(capture_lines(spark, data_dir, predicates))


def load_timetable(spark: SparkSession, data_dir: str) -> timetable.Timetable:
    """The four GTFS tables of ``data_dir``; stop times spread over the cluster when under-split."""
    tt = timetable.read_timetable(spark, data_dir, "parquet")
    return timetable.Timetable(tt.stops, tt.routes, tt.trips, spread(tt.stop_times, ["line_no"]))


def _window_triples(spark, data_dir, seconds, predicates, ns=NS, distinct=True):
    iris = [ns + p for p in predicates]
    return win.window_triples(capture_events(spark, data_dir, iris), seconds, iris, distinct=distinct)


_DELAY = [vocab.HAS_DELAY]
_ARRIVAL = [vocab.HAS_ARRIVED]
_BOTH = [vocab.HAS_DELAY, vocab.HAS_ARRIVED]


# ---------------------------------------------------------------- capture log

def capture_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the capture log; malformed lines are left out (see capture_line_rejects)."""
    return capture_events(spark, data_dir)


def run_capture_log_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Store ``<out_dir>/events`` and ``<out_dir>/rejects``."""
    capture.ingest_capture(capture_lines(spark, data_dir), f"{out_dir}/events", f"{out_dir}/rejects")


def capture_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines that are not triples, with the reason: field_count, bad_time or empty_field."""
    return capture.capture_rejects(capture_lines(spark, data_dir))


def capture_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per (s, p, o): the earliest report (untimed last), ties to the first line."""
    return ev.dedupe_events(capture_events(spark, data_dir))


def capture_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position 1..N of each timed event in the sorted log (time, then s, p, o, then line)."""
    return ev.order_positions(capture_events(spark, data_dir), ["seq"]).select("position", "seq")


def capture_limit(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The log cut after its n-th arrival report in input order (no cut below n arrivals)."""
    cut = ev.limit_at_nth_arrival(capture_events(spark, data_dir), n)
    return cut.select("seq", "ts", "s", "p", "o")


def capture_log_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed events as clean four-field log lines with their position in time order."""
    ordered = ev.order_positions(capture_events(spark, data_dir), ["seq"])
    return ordered.select("position", ev.log_line().alias("line"))


def write_capture_log(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the clean, time-ordered capture log as text files (file order = position order)."""
    export.write_lines(capture_log_rewrite(spark, data_dir), out_path, order=["position"])


def capture_window_split(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Timed events in count windows of `size` in input order, each as a logic-program fact."""
    timed = capture_events(spark, data_dir).filter(F.col("ts").isNotNull())
    return win.count_windows(timed, size).select("seq", "window_no", export.event_fact().alias("fact"))


def write_capture_window_split(spark: SparkSession, data_dir: str, out_dir: str, size: int = 1000) -> None:
    """One fact folder per window (``window=000``, ...) plus ``malformed`` for every other line."""
    facts = capture_window_split(spark, data_dir, size).withColumn("window", F.format_string("%03d", "window_no"))
    export.write_partitioned_lines(facts, f"{out_dir}/facts", "window", "fact", ["seq"])
    lines = capture_lines(spark, data_dir)
    untimed = lines.filter(~F.col("line").rlike(capture.TIMED_LINE))
    untimed.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{out_dir}/malformed")


def time_window_fact_export(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Timed events as facts in tumbling windows of `seconds`, windows numbered from 0."""
    timed = win.add_window_start(capture_events(spark, data_dir).filter(F.col("ts").isNotNull()), seconds)
    # Number the non-empty windows: one row per window, then a dense index over that small table.
    starts = timed.select("window_start").distinct()
    numbered = dense_index(starts, ["window_start"], "window_no", start=0)
    return timed.join(numbered, "window_start").select(
        "seq", "window_start", "window_no", export.event_fact().alias("fact"))


def write_time_window_facts(spark: SparkSession, data_dir: str, out_dir: str, seconds: int = 60) -> None:
    """One fact folder per tumbling time window (``window=000``, ...), facts in input order."""
    facts = time_window_fact_export(spark, data_dir, seconds).withColumn(
        "window", F.format_string("%03d", "window_no"))
    export.write_partitioned_lines(facts, out_dir, "window", "fact", ["seq"])


def rate_window_ids(spark: SparkSession, data_dir: str, seconds: float = 3, delay: float = 1) -> DataFrame:
    """Window ids a replay at one event per `delay` seconds would fill for windows of `seconds`."""
    timed = capture_events(spark, data_dir).filter(F.col("ts").isNotNull())
    return win.rate_windows(timed.select("seq"), seconds, delay).select("seq", "window_id")


def anchored_window_ids(spark: SparkSession, data_dir: str, seconds: float = 60) -> DataFrame:
    """Window ids where the first event `seconds` after a window opened opens the next one."""
    from tripgraph.operators.anchored import anchored_windows
    timed = capture_events(spark, data_dir).filter(F.col("ts").isNotNull())
    return anchored_windows(timed, seconds).select("seq", "window_id")


def retimed_events(spark: SparkSession, data_dir: str, start: str = DEFAULT_REPLAY_START,
                   delay: float = 0.5) -> DataFrame:
    """Events given evenly spaced times `start + k * delay` in input order."""
    return win.retime(capture_events(spark, data_dir).select("seq"), start, delay).select("seq", "ts")


def log_replay_publish(spark: SparkSession, data_dir: str, start: str = DEFAULT_REPLAY_START,
                       speed: float = 1.0) -> DataFrame:
    """Timed events as JSON triple messages, with times shifted to `start` and scaled by `speed`."""
    timed = capture_events(spark, data_dir).filter(F.col("ts").isNotNull())
    shifted = win.shift_to(timed, start, speed)
    return shifted.select("seq", "publish_at", terms.encode_triple("s", "p", "o").alias("value"))


def write_replay_messages(spark: SparkSession, data_dir: str, out_path: str, start: str = DEFAULT_REPLAY_START,
                          speed: float = 1.0) -> None:
    """Messages as JSON lines (``publish_at``, ``value``) in publish order, ready for a broker or a file source."""
    msgs = log_replay_publish(spark, data_dir, start, speed)
    (msgs.orderBy("publish_at", "seq")
     .select(F.to_json(F.struct(F.col("publish_at"), F.col("value"))).alias("value"))
     .write.mode("overwrite").text(out_path))


# ---------------------------------------------------------------- windowed queries (capture log)

def arrivals_in_window(spark, data_dir, seconds: int = 1):
    """Arrival reports per window (distinct per window)."""
    return suite.arrivals_in_window(_window_triples(spark, data_dir, seconds, _ARRIVAL))


def large_delays(spark, data_dir, seconds: int = 1, threshold: int = 30, inclusive: bool = False):
    """Delay reports above `threshold` per window (`inclusive` for >=)."""
    return suite.large_delays(_window_triples(spark, data_dir, seconds, _DELAY), threshold=threshold,
                              inclusive=inclusive)


def delays_and_arrivals(spark, data_dir, seconds: int = 1):
    """Delays and arrivals of each window as one bag of (stop time, value)."""
    return suite.delays_and_arrivals(_window_triples(spark, data_dir, seconds, _BOTH))


def delays_and_arrivals_distinct(spark, data_dir, seconds: int = 1):
    """Delays and arrivals of each window as a set of (stop time, value)."""
    return suite.delays_and_arrivals_distinct(_window_triples(spark, data_dir, seconds, _BOTH))


def delays_with_arrival(spark, data_dir, seconds: int = 1):
    """Each delay with every arrival of its stop time in its window, or NULL."""
    return suite.delays_with_arrival(_window_triples(spark, data_dir, seconds, _BOTH))


def delay_minutes(spark, data_dir, seconds: int = 1, integer: bool = True):
    """Delays in minutes, truncated toward zero; ``integer=False`` gives the exact quotient."""
    return suite.delay_minutes(_window_triples(spark, data_dir, seconds, _DELAY), integer=integer)


def delay_report_bag_count(spark, data_dir, seconds: int = 1):
    """Delay reports per window counting repeats: a window as a bag of reports, not a set."""
    return delay_report_count(spark, data_dir, seconds, distinct=False)


def delay_report_count(spark, data_dir, seconds: int = 1, distinct: bool = True):
    """Delay reports per window; ``distinct=False`` counts repeated reports of one triple too."""
    return suite.delay_report_count(_window_triples(spark, data_dir, seconds, _DELAY, distinct=distinct))


def delayed_stoptime_count(spark, data_dir, seconds: int = 1):
    """Distinct delayed stop times per window."""
    return suite.delayed_stoptime_count(_window_triples(spark, data_dir, seconds, _DELAY))


def max_delay(spark, data_dir, seconds: int = 1):
    """Largest delay per window."""
    return suite.max_delay(_window_triples(spark, data_dir, seconds, _DELAY))


def delays_in_order(spark, data_dir, seconds: int = 1, descending: bool = False):
    """Delays of each window numbered by value (ascending unless `descending`)."""
    return suite.delays_in_order(_window_triples(spark, data_dir, seconds, _DELAY), descending=descending)


def delay_rank_slots(spark, data_dir, seconds: int = 1):
    """Slots 1..N per window, largest delay first."""
    return suite.delay_rank_slots(_window_triples(spark, data_dir, seconds, _DELAY))


def delays_without_arrival(spark, data_dir, seconds: int = 1):
    """Delays whose stop time has no arrival in the same window."""
    return suite.delays_without_arrival(_window_triples(spark, data_dir, seconds, _BOTH))


def delays_having_arrival(spark, data_dir, seconds: int = 1):
    """Delays whose stop time also has an arrival in the same window, each once."""
    return suite.delays_having_arrival(_window_triples(spark, data_dir, seconds, _BOTH))


def _lookup(spark, data_dir):
    return gr.stop_lookup(load_timetable(spark, data_dir).stop_times)


def _profile(spark, data_dir):
    tt = load_timetable(spark, data_dir)
    return suite.stop_time_profile(gr.stop_time_index(tt.stop_times), gr.named_stops(tt.stops))


def delays_with_stop(spark, data_dir, seconds: int = 1):
    """Delays with their planned stop; delays of unknown stop times are dropped."""
    return suite.delays_with_stop(_window_triples(spark, data_dir, seconds, _DELAY), _lookup(spark, data_dir))


def delays_with_optional_stop(spark, data_dir, seconds: int = 1):
    """Delays with their planned stop, or NULL when the stop time is unknown."""
    return suite.delays_with_optional_stop(_window_triples(spark, data_dir, seconds, _DELAY),
                                           _lookup(spark, data_dir))


def delayed_trips_at_stops(spark, data_dir, seconds: int = 1):
    """Trips with a delay report at a named stop, per window."""
    return suite.delayed_trips_at_stops(_window_triples(spark, data_dir, seconds, _DELAY),
                                        _profile(spark, data_dir))


def trips_making_up_time(spark, data_dir, seconds: int = 5):
    """Consecutive stops of one trip where the later reports a smaller delay, per window."""
    return suite.trips_making_up_time(_window_triples(spark, data_dir, seconds, _DELAY), _profile(spark, data_dir))


def late_arrivals(spark, data_dir, seconds: int = 5):
    """Arrivals later than planned + 1000, comparing the reported value as written."""
    return suite.late_arrivals(_window_triples(spark, data_dir, seconds, _ARRIVAL), _profile(spark, data_dir))


def late_arrivals_service_day(spark, data_dir, seconds: int = 5, zone: str = "America/Chicago"):
    """Arrivals more than 1000 s late, the arrival taken as seconds into its service day in `zone`."""
    return suite.late_arrivals_service_day(_window_triples(spark, data_dir, seconds, _ARRIVAL),
                                           _profile(spark, data_dir), zone=zone)


def transfer_opportunities(spark, data_dir, seconds: int = 5, max_gap: int = 500):
    """Pairs of arrivals at one named stop less than `max_gap` apart, per window."""
    return suite.transfer_opportunities(_window_triples(spark, data_dir, seconds, _ARRIVAL),
                                        _profile(spark, data_dir), max_gap=max_gap)


def route_window_delay_summary(spark, data_dir, seconds: int = 3600):
    """Per route and window: delay reports, distinct stop times, largest delay."""
    tt = load_timetable(spark, data_dir)
    return suite.route_window_delay_summary(_window_triples(spark, data_dir, seconds, _DELAY),
                                            gr.stop_time_index(tt.stop_times), tt.trips)


def stop_window_arrival_counts(spark, data_dir, seconds: int = 3600):
    """Per stop and window: arrival reports, with the stop's name."""
    tt = load_timetable(spark, data_dir)
    return suite.stop_window_arrival_counts(_window_triples(spark, data_dir, seconds, _ARRIVAL),
                                            gr.stop_lookup(tt.stop_times), gr.named_stops(tt.stops))


def approx_delayed_stoptime_count(spark, data_dir, seconds: int = 3600, rsd: float = 0.01):
    """Estimated distinct delayed stop times per window (HyperLogLog++, `rsd`)."""
    return suite.approx_delayed_stoptime_count(_window_triples(spark, data_dir, seconds, _DELAY), rsd=rsd)


def sliding_max_delay(spark, data_dir, range_seconds: int = 5, step_seconds: int = 1):
    """Largest delay in sliding windows of `range_seconds` advancing by `step_seconds`."""
    ds = capture_events(spark, data_dir, [NS + vocab.HAS_DELAY]).filter(
        F.col("ts").isNotNull() & (F.col("p") == NS + vocab.HAS_DELAY) & (F.col("o_kind") == "integer"))
    return (win.sliding_windows(ds.select("ts", "o_num"), range_seconds, step_seconds)
            .groupBy("window_start").agg(F.max("o_num").alias("max_delay")))


def window_counts_with_empty(spark, data_dir, seconds: int = 60):
    """Delay counts for every window between the first and last timed event, zero when empty.

    The span is two scalars; the window list is ``spark.range`` over it, so it is
    generated in parallel and joined to the sparse counts.
    """
    events = capture_events(spark, data_dir).filter(F.col("ts").isNotNull())
    width = seconds * 1_000_000
    bounds = events.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "window_start timestamp, n bigint")
    first = bounds["lo"] - bounds["lo"] % width
    last = bounds["hi"] - bounds["hi"] % width
    n_windows = (last - first) // width + 1
    grid = spark.range(0, n_windows).select(F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(width)).alias("window_start"))
    counts = suite.delay_report_count(win.window_triples(events, seconds, [NS + vocab.HAS_DELAY]))
    return grid.join(counts, "window_start", "left").select(
        "window_start", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


# ---------------------------------------------------------------- visits and journeys

def _planned_events(spark, data_dir, index=None):
    events = capture_events(spark, data_dir, [NS + p for p in _BOTH])
    return visits.planned_events(events, index or gr.stop_time_index(load_timetable(spark, data_dir).stop_times))


def route_punctuality(spark, data_dir, tolerance: int = 1000):
    """How punctual each route ran on each service day."""
    tt = load_timetable(spark, data_dir)
    routes = suite.stoptime_routes(gr.stop_time_index(tt.stop_times), tt.trips)
    return visits.route_punctuality(visits.visits(_planned_events(spark, data_dir)), routes, tolerance)


def delay_forecast_error(spark, data_dir):
    """Each actual arrival with the last delay reported before it."""
    planned = materialize(_planned_events(spark, data_dir), "planned-events")
    return visits.forecast_errors(materialize(visits.visits(planned), "visits"), planned)


def timetable_as_run(spark, data_dir):
    """The timetable as it was really driven: every stop time of each trip that ran, by service day."""
    index = gr.stop_time_index(load_timetable(spark, data_dir).stop_times)
    return visits.timetable_as_run(materialize(visits.visits(_planned_events(spark, data_dir)), "visits"), index)


def missed_connections(spark, data_dir, max_gap: int = 500):
    """Stops where riders miss planned changes of vehicle, as one trip ran late or another left early."""
    index = materialize(gr.stop_time_index(load_timetable(spark, data_dir).stop_times), "stop-times")
    driven = visits.runs(materialize(visits.visits(_planned_events(spark, data_dir, index)), "visits"), index)
    return visits.missed_connections(materialize(driven.select(
        "stop", "service_date", "trip_id", "arrival_secs", "departure_secs", "known", "first", "last"), "runs"), max_gap)


def lateness_prediction(spark, data_dir, test_date: str = "2026-01-18", out_dir: str | None = None):
    """How late each visit of `test_date` was, and how late the days before it led to expect.

    The learned model and its mean absolute error are stored in `out_dir`, by default with the intermediate tables.
    """
    out = out_dir or scratch_path(spark, "lateness")
    tt = load_timetable(spark, data_dir)
    seen = lateness.described(visits.visits(_planned_events(spark, data_dir)), gr.stop_time_index(tt.stop_times), tt.trips)
    lateness.write_predictions(materialize(seen, "visits"), test_date, out)
    return spark.read.parquet(f"{out}/predictions")


def delay_history(spark, data_dir):
    """From when to when each reported delay of a stop time was valid."""
    return visits.delay_history(capture_events(spark, data_dir, [NS + vocab.HAS_DELAY]))


def earliest_stop_arrivals(spark, data_dir, start: str = "1000", leaving: int = 28800):
    """How early a rider who leaves stop `start` at `leaving` seconds into the day can be at every other stop."""
    index = gr.stop_time_index(load_timetable(spark, data_dir).stop_times)
    return journeys.earliest_arrivals(index, f"{NS}{vocab.STOP}/{start}", leaving)


# ---------------------------------------------------------------- timetable graph

def timetable_load_validate(spark, data_dir):
    """Keyable stop times with sequence and clock times as integers."""
    return timetable.load_validate(load_timetable(spark, data_dir).stop_times)


def timetable_rejects(spark, data_dir):
    """Timetable rows that cannot be keyed, with table, line number and reason."""
    return timetable.timetable_rejects(load_timetable(spark, data_dir))


def timetable_graph_build(spark, data_dir):
    """The static graph of the timetable: one row per distinct triple."""
    return gr.graph_triples(load_timetable(spark, data_dir))


def write_timetable_graph(spark, data_dir, out_dir: str) -> None:
    """Store ``<out_dir>/triples`` partitioned by predicate and ``<out_dir>/rejects``."""
    tt = load_timetable(spark, data_dir)
    gr.write_graph_table(gr.graph_triples(tt), f"{out_dir}/triples")
    timetable.timetable_rejects(tt).write.mode("overwrite").parquet(f"{out_dir}/rejects")


def stop_lookup(spark, data_dir):
    """Stop-time IRI to stop IRI, the newest stop_times row winning."""
    return _lookup(spark, data_dir)


def property_resolution(spark, data_dir):
    """One stop_times row per trip and sequence, the newest row winning."""
    return gr.resolve_stop_times(load_timetable(spark, data_dir).stop_times)


def timetable_trip_limit(spark, data_dir, n: int = 100):
    """The graph of a timetable cut to its first `n` trips by id (all stops and routes)."""
    return gr.graph_triples(gr.limit_trips(load_timetable(spark, data_dir), n))


def timetable_edition_diff(spark, data_dir):
    """Triples that only one of the timetable's two editions holds, with the name of its graph."""
    dataset = materialize(gr.named_graphs(load_timetable(spark, data_dir)), "dataset", partition_by="graph")
    return patterns.graph_difference(dataset, NS, NS + vocab.ORIGINAL)


def timetable_fact_export(spark, data_dir):
    """The graph as logic-program facts."""
    return export.timetable_facts(timetable_graph_build(spark, data_dir))


def timetable_ntriples_export(spark, data_dir):
    """The graph as N-Triples lines."""
    return export.ntriples_lines(timetable_graph_build(spark, data_dir))


def timetable_turtle_export(spark, data_dir):
    """The graph as Turtle statements, one per subject."""
    return export.turtle_statements(timetable_graph_build(spark, data_dir))


def timetable_rdfxml_export(spark, data_dir, subjects_per_doc: int = 20000):
    """The graph as RDF/XML documents of bounded size."""
    return export.rdfxml_documents(timetable_graph_build(spark, data_dir), subjects_per_doc=subjects_per_doc)


def write_timetable_export(spark, data_dir, out_path: str, fmt: str = "turtle") -> None:
    """Write the graph as ``facts``, ``ntriples``, ``turtle`` or ``rdfxml`` text."""
    if fmt == "rdfxml":
        export.write_documents(timetable_rdfxml_export(spark, data_dir), out_path)
        return
    df = {"facts": timetable_fact_export, "ntriples": timetable_ntriples_export,
          "turtle": timetable_turtle_export}[fmt](spark, data_dir)
    col = "fact" if fmt == "facts" else "line"
    export.write_lines(df, out_path, column=col)


# ---------------------------------------------------------------- realtime snapshots

def _snapshots(spark, data_dir):
    return spread(snapshots.read_snapshots(spark, _path(data_dir, "rt_snapshots")), ["snapshot_id"])


def snapshot_delay_events(spark, data_dir):
    """One hasDelay event per stop-time update with a trip, sequence and arrival delay."""
    return snapshots.delay_events(_snapshots(spark, data_dir))


def snapshot_arrival_events(spark, data_dir):
    """One hasArrived event per vehicle stopped at a stop."""
    return snapshots.arrival_events(_snapshots(spark, data_dir))


def vehicle_nearest_stop(spark, data_dir):
    """The stop nearest to every reported vehicle position."""
    positions = snapshots.vehicle_positions(_snapshots(spark, data_dir))
    return nearest_place(positions, timetable.stop_positions(timetable.read_timetable(spark, data_dir).stops),
                         ["snapshot_id", "entity_no"], "stop_id").select("snapshot_id", "entity_no", "stop_id", "distance_m")


def feed_timetable_check(spark, data_dir):
    """Where archived realtime snapshots don't fit the timetable, with the reason."""
    return snapshots.misfits(snapshots.timetable_references(_snapshots(spark, data_dir)), property_resolution(spark, data_dir))


def snapshot_capture(spark, data_dir, kind: str = "both"):
    """Snapshots to the capture log: distinct triples at their first time, as ordered text lines."""
    evs = snapshots.snapshot_events(_snapshots(spark, data_dir), kind).withColumn("seq", F.col("snapshot_id"))
    first = ev.dedupe_events(evs, keep=["seq", "ts"])
    ordered = ev.order_positions(first)
    return ordered.select("position", ev.log_line().alias("line"))


def write_snapshot_capture(spark, data_dir, out_path: str, kind: str = "both") -> None:
    """Write the capture log made from snapshots as text files in time order."""
    export.write_lines(snapshot_capture(spark, data_dir, kind), out_path, order=["position"])


def snapshot_delays_with_stop(spark, data_dir, seconds: int = 1):
    """Snapshot delays with their planned stop, per window."""
    ds = snapshots.delay_events(_snapshots(spark, data_dir)).withColumn("o_kind", F.lit("integer"))
    wt = win.window_triples(ds, seconds)
    return suite.delays_with_stop(wt, _lookup(spark, data_dir))


# ---------------------------------------------------------------- engine results

def benchmark_scale_up(spark, data_dir, copies: int = 3, out_dir: str | None = None):
    """The capture's events in `copies` networks that share no ids, for a heavier comparison of engines.

    The enlarged timetable and capture log are stored in `out_dir`, by default with the intermediate tables.
    """
    events = capture_events(spark, data_dir)
    workload.write_workload(events, load_timetable(spark, data_dir), out_dir or scratch_path(spark, "workload"), copies)
    return workload.enlarged_events(events, copies)


def query_suite_run(spark, data_dir):
    """Answers of all sixteen windowed queries over the capture, each stored apart, in the common form."""
    out = scratch_path(spark, "query-suite")
    query_suite.run_query_suite(capture_events(spark, data_dir, [NS + p for p in _BOTH]), load_timetable(spark, data_dir), out)
    return spark.read.schema(query_suite.ANSWER_DDL).parquet(out).select("query", "window_start", "terms")


def _outputs(spark, data_dir):
    return results.read_engine_outputs(spark, _path(data_dir, "engine_outputs"))


def result_normalise(spark, data_dir):
    """Every engine's solutions as lists of short values."""
    return results.normalise(_outputs(spark, data_dir))


def write_result_normalise(spark, data_dir, out_path: str) -> None:
    """Store the normalised results table (Parquet, partitioned by engine)."""
    result_normalise(spark, data_dir).write.mode("overwrite").partitionBy("engine").parquet(out_path)


def result_compare(spark, data_dir):
    """Solutions whose counts differ between two engines of one run and query."""
    out = _outputs(spark, data_dir)
    return compare_results(results.normalise(out), results.answered(out))


def cross_engine_agreement(spark, data_dir):
    """Per query and engine pair: runs answered by both, shared and one-sided solutions."""
    out = _outputs(spark, data_dir)
    return agreement(results.normalise(out), results.answered(out))
