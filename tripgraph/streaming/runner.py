"""Continuous queries over the triple stream with Structured Streaming.

Design:

* Messages are decoded into events with the batch code (``sources.messages``).
* A windowed query keeps one piece of state: the distinct ``(window, s, p, o)`` of the
  predicates it reads, grouped under an event-time watermark. In append mode a window's
  groups are emitted once, all in the same micro-batch, when the watermark passes the
  window's end. So every micro-batch handed to ``foreachBatch`` holds *whole closed
  windows*, and the query itself is the batch suite function applied to them; ranking,
  anti-joins and distinct counts need no streaming special case.
* ``foreachBatch`` writes each micro-batch to ``.../batch_id=<n>`` with overwrite, so a
  batch replayed after a failure replaces its own output: exactly-once results with
  at-least-once execution. Progress (the last closed window) is stored the same way.
* Static tables (stop lookup, stop profile) are materialised once per run as Parquet and
  read by every micro-batch, so a lost executor re-reads them instead of recomputing.
* A bounded replay (``availableNow``) ends with windows the watermark has not closed;
  ``finish_bounded`` computes exactly those (start after the last closed window) from the
  source in batch with the same functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgraph import vocab
from tripgraph.operators import graph as gr
from tripgraph.operators.windows import window_triples
from tripgraph.plans import suite
from tripgraph.session import scratch, scratch_path
from tripgraph.sources import timetable

NS = vocab.DEFAULT_NS


@dataclass(frozen=True)
class WindowedQuery:
    """A query as the stream runs it: window width, events read, static input.

    ``fn`` takes the window triples and, if ``static`` names one, the static input. With ``predicates``
    None and ``integers`` false it sees every triple of a window, whatever its object.
    """
    seconds: int
    predicates: tuple[str, ...] | None
    static: str | None  # None, "lookup", "profile", "routes" or "graph", the triples of the whole timetable
    fn: Callable[..., DataFrame]
    params: dict = field(default_factory=dict)
    integers: bool = True  # only triples with an integer object

    def relevant(self, events: DataFrame, ns: str = NS) -> DataFrame:
        """The events that the query reads."""
        if self.predicates is not None:
            events = events.filter(F.col("p").isin([ns + p for p in self.predicates]))
        return events.filter(F.col("o_kind") == "integer") if self.integers else events

    def window_triples(self, events: DataFrame, ns: str = NS) -> DataFrame:
        """Window triples of events read in batch."""
        return window_triples(self.relevant(events, ns), self.seconds, integer_only=False)

    def apply(self, wt: DataFrame, static: DataFrame | None) -> DataFrame:
        if self.static is None:
            return self.fn(wt, **self.params)
        return self.fn(wt, static, **self.params)


_D = (vocab.HAS_DELAY,)
_A = (vocab.HAS_ARRIVED,)
_DA = (vocab.HAS_DELAY, vocab.HAS_ARRIVED)

# Queries the runner can run by name.
WINDOWED_QUERIES: dict[str, WindowedQuery] = {
    "arrivals_in_window": WindowedQuery(1, _A, None, suite.arrivals_in_window),
    "large_delays": WindowedQuery(1, _D, None, suite.large_delays),
    "delays_and_arrivals": WindowedQuery(1, _DA, None, suite.delays_and_arrivals),
    "delays_and_arrivals_distinct": WindowedQuery(1, _DA, None, suite.delays_and_arrivals_distinct),
    "delays_with_arrival": WindowedQuery(1, _DA, None, suite.delays_with_arrival),
    "delay_minutes": WindowedQuery(1, _D, None, suite.delay_minutes),
    "delay_report_count": WindowedQuery(1, _D, None, suite.delay_report_count),
    "delayed_stoptime_count": WindowedQuery(1, _D, None, suite.delayed_stoptime_count),
    "max_delay": WindowedQuery(1, _D, None, suite.max_delay),
    "delays_in_order": WindowedQuery(1, _D, None, suite.delays_in_order),
    "delay_rank_slots": WindowedQuery(1, _D, None, suite.delay_rank_slots),
    "delays_without_arrival": WindowedQuery(1, _DA, None, suite.delays_without_arrival),
    "delays_having_arrival": WindowedQuery(1, _DA, None, suite.delays_having_arrival),
    "delays_with_stop": WindowedQuery(1, _D, "lookup", suite.delays_with_stop),
    "delays_with_optional_stop": WindowedQuery(1, _D, "lookup", suite.delays_with_optional_stop),
    "delayed_trips_at_stops": WindowedQuery(1, _D, "profile", suite.delayed_trips_at_stops),
    "trips_making_up_time": WindowedQuery(5, _D, "profile", suite.trips_making_up_time),
    "late_arrivals": WindowedQuery(5, _A, "profile", suite.late_arrivals),
    "transfer_opportunities": WindowedQuery(5, _A, "profile", suite.transfer_opportunities),
    "route_window_delay_summary": WindowedQuery(3600, _D, "routes", suite.route_summary),
    "occupancy_at_stops": WindowedQuery(1, (vocab.HAS_OCCUPANCY,), "graph", suite.occupancy_at_stops, integers=False),
}


def get_query(name: str | WindowedQuery) -> WindowedQuery:
    """A built-in query by its name; a query of the user's own is returned as it is."""
    if isinstance(name, WindowedQuery):
        return name
    try:
        return WINDOWED_QUERIES[name]
    except KeyError:
        raise ValueError(f"unknown query {name!r}; known: {sorted(WINDOWED_QUERIES)}") from None


def static_table(kind: str | None, tt: timetable.Timetable | None, ns: str = NS) -> DataFrame | None:
    """The static side a query joins: the stop lookup, the named-stop profile, stop-time routes or the whole graph."""
    if kind is None:
        return None
    if tt is None:
        raise ValueError("this query needs the timetable")
    if kind == "graph":
        return gr.graph_triples(tt, ns)
    if kind == "lookup":
        return gr.stop_lookup(tt.stop_times, ns)
    if kind == "routes":
        return suite.stoptime_routes(gr.stop_time_index(tt.stop_times, ns), tt.trips, ns)
    return suite.stop_time_profile(gr.stop_time_index(tt.stop_times, ns), gr.named_stops(tt.stops, ns))


def topic_partitions(events: DataFrame, out_dir: str) -> list[int]:
    """Partitions of a stream of events, found by one pass over what the topic holds now.

    They are kept in ``<out_dir>/partitions``, as a restart has to go on with the same ones.
    """
    spark, path = events.sparkSession, f"{out_dir}/partitions"
    known = _read_or_none(spark, path)
    if known is not None:
        return sorted(row[0] for row in known.collect())
    found: set[int] = set()
    (events.select("partition").writeStream.trigger(availableNow=True)
     .option("checkpointLocation", scratch_path(spark, "topic-partitions"))
     .foreachBatch(lambda batch, _: found.update(row[0] for row in batch.distinct().collect())).start().awaitTermination())
    if not found:
        raise ValueError("the topic holds no messages for this query yet; say how many partitions it has")
    spark.createDataFrame([(n,) for n in sorted(found)], "partition int").write.parquet(path)
    return sorted(found)


def with_watermarks(events: DataFrame, watermark: str, partitions: int | list[int]) -> DataFrame:
    """A stream of events in which each of the topic's ``partitions`` (their number, or a list) has its own watermark.

    Spark goes by the slowest. Times never decrease in a partition, so none of its messages is late
    then, however far it lags behind. Each partition is read on its own; the first one's reader also
    takes those that aren't named, so 1 stands for a single watermark.
    """
    _, *others = range(partitions) if isinstance(partitions, int) else partitions
    rest = events.filter(F.col("partition").isNull() | ~F.col("partition").isin(others)) if others else events
    return reduce(DataFrame.unionByName, [part.withWatermark("ts", watermark) for part in (
        rest, *(events.filter(F.col("partition") == n) for n in others))])


def closed_window_triples(events: DataFrame, seconds: int, watermark: str, partitions: int | list[int] = 1) -> DataFrame:
    """Distinct ``(window_start, s, p, o)`` per closed window of a stream of events.

    A window closes when the slowest of the topic's ``partitions`` has passed it (see ``with_watermarks``).
    """
    return (
        with_watermarks(events, watermark, partitions)
        # o_kind and o_num follow from o; keeping them as keys leaves only a count in state.
        .groupBy(F.window("ts", f"{seconds} seconds").alias("window"), "s", "p", "o", "o_kind", "o_num")
        .agg(F.count(F.lit(1)).alias("_reports"))
        .select(F.col("window.start").alias("window_start"), "s", "p", "o", "o_kind", "o_num")
    )


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_windowed(spark: SparkSession, name: str | WindowedQuery, events: DataFrame, out_dir: str, checkpoint: str,
                 tt: timetable.Timetable | None = None, watermark: str = "10 minutes",
                 trigger: dict | None = None, ns: str = NS, partition_results: bool = True,
                 partitions: int | list[int] | None = None, echo: int = 0) -> StreamingQuery:
    """Start a query, built-in by ``name`` or the user's own, over a stream of events; results land in ``<out_dir>/results``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: ``availableNow``).
    Results are partitioned by the day of their window start within each batch folder. The first ``echo``
    answers of each batch are also printed to the console.
    No message is lost because its partition lags behind the others. ``partitions`` says how many the
    topic has; without it, they are looked up first (see ``topic_partitions``), which takes a pass over
    the topic and misses those that hold nothing for this query yet.
    """
    q = get_query(name)
    events = q.relevant(events, ns)
    partitions = partitions or topic_partitions(events, out_dir)
    static_path = f"{out_dir}/static"
    static_df = static_table(q.static, tt, ns)
    if static_df is not None:
        static_df.write.mode("overwrite").parquet(static_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        closed = batch.agg(F.max("window_start")).first()[0]
        if closed is not None:
            static = spark.read.parquet(static_path) if q.static else None
            with scratch():  # intermediate tables of a micro-batch go with it
                result = q.apply(batch, static)
                writer = result.withColumn("window_day", F.to_date("window_start")).write.mode("overwrite")
                if partition_results:
                    writer = writer.partitionBy("window_day")
                writer.parquet(_batch_path(f"{out_dir}/results", batch_id))
            if echo:
                spark.read.schema(result.schema).parquet(_batch_path(f"{out_dir}/results", batch_id)).drop("window_day").show(
                    echo, truncate=False)
            spark.createDataFrame([(closed,)], "closed_through timestamp").write.mode("overwrite").parquet(
                _batch_path(f"{out_dir}/progress", batch_id))
        batch.unpersist()

    stream = closed_window_triples(events, q.seconds, watermark, partitions)
    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch).queryName(f"{name if isinstance(name, str) else q.fn.__name__}-{abs(hash(out_dir)) % 10**8}"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return spark.read.parquet(path)


def closed_through(spark: SparkSession, out_dir: str):
    """Start of the last window the stream has closed, or None."""
    progress = _read_or_none(spark, f"{out_dir}/progress")
    if progress is None:
        return None
    return progress.agg(F.max("closed_through")).first()[0]


def stream_results(spark: SparkSession, out_dir: str) -> DataFrame | None:
    res = _read_or_none(spark, f"{out_dir}/results")
    if res is None:
        return None
    return res.drop("batch_id", "window_day")


def finish_bounded(spark: SparkSession, name: str | WindowedQuery, batch_events: DataFrame, out_dir: str,
                   tt: timetable.Timetable | None = None, ns: str = NS) -> DataFrame:
    """Final result of a bounded replay: closed windows from the stream, open ones computed in batch."""
    q = get_query(name)
    last = closed_through(spark, out_dir)
    if last is not None:
        # Windows after the last closed one start later than it, so their events do too;
        # the time filter reaches the scan and skips the closed part of the input.
        batch_events = batch_events.filter(F.col("ts") > F.lit(last))
    wt = q.window_triples(batch_events, ns)
    if last is not None:
        wt = wt.filter(F.col("window_start") > F.lit(last))
    static = spark.read.parquet(f"{out_dir}/static") if q.static else None
    tail = q.apply(wt, static)
    done = stream_results(spark, out_dir)
    return tail if done is None else done.select(*tail.columns).unionByName(tail)
