"""Streaming jobs run as bounded replays over a data folder, returning their final result.

Each function reads ``<data_dir>/<table>.parquet`` as a file stream, runs the streaming
query with ``availableNow`` into a fresh folder below the session's checkpoint root, and
returns the rows the query has appended (plus, for windowed queries, the windows still
open when the input ended). ``run_*`` variants in ``runner`` and ``ingest`` start the
same queries continuously with caller-chosen folders and triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgraph.operators import graph
from tripgraph.operators.partitioning import spread
from tripgraph.session import scratch_path
from tripgraph.sources import messages, snapshots, timetable
from tripgraph.streaming import current, ingest, runner

MESSAGE_FILE = "triple_messages.parquet"
SNAPSHOT_FILE = "rt_snapshots.parquet"
EVENT_DDL = "partition int, offset bigint, ts timestamp, s string, p string, o string, o_kind string, o_num bigint"
SNAPSHOT_EVENT_DDL = "snapshot_id bigint, ts timestamp, s string, p string, o string, o_num bigint"


def _message_events_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    raw = messages.read_message_stream(spark, data_dir, MESSAGE_FILE, max_files_per_trigger)
    return messages.decode_messages(raw)


def _message_events_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(spread(messages.read_messages(spark, data_dir, MESSAGE_FILE), ["partition", "offset"]))


def message_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the topic's valid messages; rejects go to a table beside them."""
    out = scratch_path(spark, "message-ingest")
    q = ingest.run_message_ingest(messages.read_message_stream(spark, data_dir, MESSAGE_FILE), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return ingest.read_appended(spark, f"{out}/events", EVENT_DDL)


def snapshot_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and arrival events of every snapshot, appended as snapshots arrive."""
    out = scratch_path(spark, "snapshot-ingest")
    stream = messages.read_files(spark, spark.readStream.schema(snapshots.SNAPSHOT_SCHEMA), data_dir, SNAPSHOT_FILE)
    q = ingest.run_snapshot_ingest(stream, out, f"{out}/_checkpoint")
    q.awaitTermination()
    return ingest.read_appended(spark, f"{out}/events", SNAPSHOT_EVENT_DDL)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First report of each triple on the live stream, however late it is read."""
    out = scratch_path(spark, "event-dedup")
    ingest.run_event_dedup(_message_events_stream(spark, data_dir), out, f"{out}/_checkpoint").awaitTermination()
    return ingest.first_reports(spark, out)


def stream_current_delays(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every stop time's current delay, from the newest report on the live stream."""
    out = scratch_path(spark, "current-delays")
    lookup = graph.stop_lookup(timetable.read_timetable(spark, data_dir).stop_times)
    stream = _message_events_stream(spark, data_dir, max_files_per_trigger)
    current.run_current_delays(stream, lookup, out, f"{out}/_checkpoint").awaitTermination()
    return current.current_delays(spark, out)


def run_bounded(spark: SparkSession, data_dir: str, name: str | runner.WindowedQuery, watermark: str = "10 minutes",
                max_files_per_trigger: int | None = None, echo: int = 0) -> DataFrame:
    """Run a windowed query, built-in or the user's own, over the topic until the input is drained; return all its rows."""
    q = runner.get_query(name)
    tt = timetable.read_timetable(spark, data_dir) if q.static else None
    out = scratch_path(spark, f"stream-{name if isinstance(name, str) else q.fn.__name__}")
    partitions = 1  # without a limit all files are read in one micro-batch, in which nothing is late
    if max_files_per_trigger:
        found = q.relevant(_message_events_batch(spark, data_dir)).select("partition").distinct()
        partitions = sorted(row[0] for row in found.collect()) or 1
    sq = runner.run_windowed(spark, name, _message_events_stream(spark, data_dir, max_files_per_trigger),
                             out, f"{out}/_checkpoint", tt, watermark, partitions=partitions, echo=echo)
    sq.awaitTermination()
    return runner.finish_bounded(spark, name, _message_events_batch(spark, data_dir), out, tt)


def stream_delays_with_stop(spark, data_dir):
    """Streamed delays with their planned stop, per one-second window of arrival time."""
    return run_bounded(spark, data_dir, "delays_with_stop")


def stream_delays_with_arrival(spark, data_dir):
    """Each streamed delay with any arrival of its stop time in its one-second window."""
    return run_bounded(spark, data_dir, "delays_with_arrival")


def stream_delay_report_count(spark, data_dir):
    """Distinct streamed delay reports per one-second window."""
    return run_bounded(spark, data_dir, "delay_report_count")


def stream_delayed_stoptime_count(spark, data_dir):
    """Distinct streamed delayed stop times per one-second window."""
    return run_bounded(spark, data_dir, "delayed_stoptime_count")


def stream_delays_in_order(spark, data_dir):
    """Streamed delays of each one-second window in numeric order."""
    return run_bounded(spark, data_dir, "delays_in_order")


def stream_trips_making_up_time(spark, data_dir):
    """Consecutive streamed stops of a trip where the later delay is smaller, per 5 s window."""
    return run_bounded(spark, data_dir, "trips_making_up_time")


def stream_late_arrivals(spark, data_dir):
    """Streamed arrivals later than planned + 1000, per 5 s window."""
    return run_bounded(spark, data_dir, "late_arrivals")


def stream_transfer_opportunities(spark, data_dir):
    """Pairs of streamed arrivals at one named stop < 500 apart, per 5 s window."""
    return run_bounded(spark, data_dir, "transfer_opportunities")


def stream_delay_rank_slots(spark, data_dir):
    """Largest-first slots of streamed delays per one-second window."""
    return run_bounded(spark, data_dir, "delay_rank_slots")


def stream_delays_without_arrival(spark, data_dir):
    """Streamed delays with no arrival of their stop time in the window."""
    return run_bounded(spark, data_dir, "delays_without_arrival")


def stream_max_delay(spark, data_dir):
    """Largest streamed delay per one-second window."""
    return run_bounded(spark, data_dir, "max_delay")


def stream_route_delay_summary(spark, data_dir):
    """Per route and hour of arrival time: streamed delay reports, distinct stop times, largest delay."""
    return run_bounded(spark, data_dir, "route_window_delay_summary")


def continuous_query_runner(spark: SparkSession, data_dir: str, query: str = "delays_with_stop",
                            watermark: str = "10 minutes") -> DataFrame:
    """Run the query chosen by name over the triple stream (with the stop lookup when it needs one)."""
    return run_bounded(spark, data_dir, query, watermark)


def user_stream_query(spark: SparkSession, data_dir: str, query: str | runner.WindowedQuery = "occupancy_at_stops",
                      echo: int = 20) -> DataFrame:
    """Run the caller's own query over the triple stream and the static graph; print some answers of each batch.

    ``query`` is a ``runner.WindowedQuery`` or the name of a known one; by default, how full vehicles are at which stops.
    """
    return run_bounded(spark, data_dir, query, echo=echo)


def batch_equivalent(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The same query over the topic read in batch: what a drained stream must give."""
    q = runner.get_query(name)
    tt = timetable.read_timetable(spark, data_dir) if q.static else None
    return q.apply(q.window_triples(_message_events_batch(spark, data_dir)), runner.static_table(q.static, tt))
