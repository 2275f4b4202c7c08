"""Long strings, large numbers, many windows, lagging partitions and intermediate tables."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import oracle
from tripgraph.functions import terms
from tripgraph.operators import graph
from tripgraph.operators.windows import window_triples
from tripgraph.plans import jobs, patterns, suite
from tripgraph.session import checkpoint_root, materialize, scratch as scratch_tables
from tripgraph.sources import capture, messages
from tripgraph.streaming import ingest, jobs as stream_jobs, runner

NS = runner.NS


def test_times_up_to_the_last_that_fits(spark):
    times = ["1768200000000", "0001768200000000", "9223372036853.9", "9223372036855", "99999999999999", "12.", "0", ""]
    lines = spark.createDataFrame([(i, f"{t} s p 7") for i, t in enumerate(times)] + [(90, "5 s p 45\r")],
                                  "line_id long, line string")
    seconds = {r.seq: r.t for r in capture.parse_capture(lines).select(
        "seq", F.expr("unix_micros(ts) div 1000000").alias("t")).collect()}
    assert seconds == {0: 1768200000000, 1: 1768200000000, 2: 9223372036853, 6: 0, 90: 5}
    assert {r.line_id: r.reason for r in capture.capture_rejects(lines).collect()} == {
        3: "bad_time", 4: "bad_time", 5: "bad_time", 7: "bad_time"}
    assert capture.parse_capture(lines).filter("seq = 90").first().o_kind == "string"
    assert spark.range(1).select(terms.epoch_seconds(F.lit(10 ** 17)).alias("t")).first().t is None


def test_every_window_has_its_own_folder(spark, scratch):
    source = oracle.data_dir("sf0.001")
    facts = jobs.time_window_fact_export(spark, source)
    jobs.write_time_window_facts(spark, source, scratch + "/facts")
    folders = [f for f in os.listdir(scratch + "/facts") if f.startswith("window=")]
    assert len(folders) == facts.select("window_no").distinct().count() > 1000


def test_large_predicate_is_written_by_several_tasks(spark, scratch):
    triples = spark.range(60_000).select(F.concat(F.lit(NS + "s"), "id").alias("s"), F.lit(NS + "hasStt").alias("p"),
                                         F.sha2(F.col("id").cast("string"), 256).alias("o"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        graph.write_graph_table(triples, scratch + "/graph")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(scratch + "/graph/predicate=hasStt") if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(scratch + "/graph").count() == 60_000


def test_transfers_at_a_busy_stop(spark):
    arrivals = [(datetime(2026, 1, 12), f"{NS}t{i}", f"{NS}hasArrived", str(1000 + i % 7), "integer", 1000 + i % 7)
                for i in range(600)]
    triples = spark.createDataFrame(arrivals, "window_start timestamp, s string, p string, o string, o_kind string, o_num long")
    profile = triples.select(F.col("s").alias("stoptime"), F.lit("hub").alias("stop"), F.lit("Hub").alias("stop_name"))
    times = [a[5] for a in arrivals]
    assert suite.transfer_opportunities(triples, profile).count() == sum(0 < b - a < 500 for a in times for b in times)


def test_graph_scope_needs_a_graph_column(spark):
    with pytest.raises(ValueError):
        patterns.match(spark.createDataFrame([("a", "b", "c")], "s string, p string, o string"), "?s", None, None, graph="g")


def test_intermediate_tables_go_with_their_job(spark):
    with scratch_tables():
        path = materialize(spark.range(3), "gone").inputFiles()[0]
        assert path.removeprefix("file://").startswith(checkpoint_root(spark)) and os.path.exists(path.removeprefix("file://"))
    assert not os.path.exists(os.path.dirname(path.removeprefix("file://")))


def test_own_query_over_a_lagging_partition(spark, scratch):
    """Partition 1 is two hours behind; a query of the user's own counts its messages too."""
    start, topic = datetime(2026, 1, 12, 6), scratch + "/topic"
    for step in range(4):
        rows = [("t", p, step * 10 + i, start + timedelta(hours=step - 2 * p, minutes=i), None,
                 f'["{NS}stoptime/{p}_{i}","{NS}hasDelay","{step}"]') for p in (0, 1) for i in range(10)]
        spark.createDataFrame(rows, messages.MESSAGE_DDL).coalesce(1).write.mode("append").parquet(topic)
    count = runner.WindowedQuery(60, ("hasDelay",), None, lambda wt: wt.groupBy("window_start").count())
    stream = messages.decode_messages(messages.read_message_stream(spark, topic, max_files_per_trigger=1))
    runner.run_windowed(spark, count, stream, scratch + "/out", scratch + "/ckpt", partitions=2).awaitTermination()
    events = messages.decode_messages(messages.read_messages(spark, topic))
    got = oracle.rows_of_spark(runner.finish_bounded(spark, count, events, scratch + "/out"))
    assert got == oracle.rows_of_spark(count.apply(window_triples(events, 60, [NS + "hasDelay"]), None))
    assert runner.closed_through(spark, scratch + "/out") is not None


def test_lagging_partitions_are_found(spark, scratch):
    """Partition 5 is two hours behind; by default none of its made-up messages is lost."""
    start, topic = datetime(2026, 1, 12, 6), scratch + "/data/triple_messages.parquet"
    for step in range(4):
        rows = [("t", p, step * 10 + i, start + timedelta(hours=step - 2 * (p == 5), minutes=i), None,
                 f'["{NS}stoptime/{p}_{i}","{NS}hasDelay","{step}"]') for p in (2, 5) for i in range(10)]
        spark.createDataFrame(rows, messages.MESSAGE_DDL).coalesce(1).write.mode("append").parquet(topic)
    name = "delay_report_count"
    got = stream_jobs.run_bounded(spark, scratch + "/data", name, max_files_per_trigger=1)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(stream_jobs.batch_equivalent(spark, scratch + "/data", name))
    stream = messages.decode_messages(messages.read_message_stream(spark, topic, max_files_per_trigger=1))
    ingest.run_event_dedup(stream, scratch + "/first", scratch + "/ckpt").awaitTermination()
    assert ingest.first_reports(spark, scratch + "/first").count() == 80


def test_crowds_at_a_stop_are_dealt_without_losing_pairs(spark):
    calls = [(f"st{n % 7}", 100 + n * 37 % 90) for n in range(40)] + [("alone", 120)]  # made-up arrivals of one window
    triples = spark.createDataFrame([(0, s, suite.NS + "hasArrived", str(a), "integer", a) for s, a in sorted(set(calls))],
                                    "window_start long, s string, p string, o string, o_kind string, o_num long")
    profile = spark.createDataFrame([(s, "B" if s == "alone" else "A", "Alder") for s in sorted({s for s, _ in calls})],
                                    "stoptime string, stop string, stop_name string")
    want = sorted((a, b) for s, a in set(calls) for t, b in set(calls) if s != t and "alone" not in (s, t) and 0 < b - a < 20)
    for share in (3, 1000):
        found = suite.transfer_opportunities(triples, profile, max_gap=20, share=share)
        assert sorted((r.arrival1, r.arrival2) for r in found.collect()) == want
