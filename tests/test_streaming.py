"""Streams equal batch: several micro-batches, a stop and a restart from the checkpoint."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from tripgraph.operators import graph
from tripgraph.operators.windows import window_triples
from tripgraph.sources import messages, timetable
from tripgraph.streaming import current, ingest, jobs, runner


def _split_topic(spark, src_dir, out_dir, parts=4):
    """Write the topic as `parts` files in receive-time order, as a broker would deliver it."""
    msgs = messages.read_messages(spark, src_dir, "triple_messages.parquet")
    # A small test table: one ordered window is fine here.
    ranked = msgs.withColumn("_q", F.ntile(parts).over(Window.orderBy("received_at", "partition", "offset")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out_dir, f"part{i:02d}")
        ranked.filter(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, upto, topic_dir):
    """Expose the first `upto` files in the folder the stream watches."""
    os.makedirs(topic_dir, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(topic_dir, os.path.basename(p) + "-" + f)
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


@pytest.mark.parametrize("name", ["delays_with_stop", "delays_in_order", "delayed_stoptime_count",
                                  "delays_with_arrival", "transfer_opportunities"])
def test_windowed_stream_equals_batch_across_restart(spark, scratch, name):
    src = oracle.data_dir("sf0.001")
    paths = _split_topic(spark, src, os.path.join(scratch, "parts"))
    topic = os.path.join(scratch, "topic")
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    tt = timetable.read_timetable(spark, src)
    q = runner.get_query(name)

    _stage(paths, 2, topic)
    first = runner.run_windowed(spark, name, messages.decode_messages(
        messages.read_message_stream(spark, topic, max_files_per_trigger=1)), out, ckpt, tt if q.static else None)
    first.awaitTermination()
    _stage(paths, 4, topic)
    second = runner.run_windowed(spark, name, messages.decode_messages(
        messages.read_message_stream(spark, topic, max_files_per_trigger=1)), out, ckpt, tt if q.static else None)
    second.awaitTermination()

    all_events = messages.decode_messages(messages.read_messages(spark, topic))
    got = oracle.rows_of_spark(runner.finish_bounded(spark, name, all_events, out, tt if q.static else None))
    wt = window_triples(all_events, q.seconds, [runner.NS + p for p in q.predicates])
    want = oracle.rows_of_spark(q.apply(wt, runner.static_table(q.static, tt)))
    assert got == want, oracle.diff(got, want)
    assert runner.closed_through(spark, out) is not None


def test_message_ingest_exactly_once_across_restart(spark, scratch):
    src = oracle.data_dir("sf0.001")
    paths = _split_topic(spark, src, os.path.join(scratch, "parts"), parts=3)
    topic, out, ckpt = (os.path.join(scratch, x) for x in ("topic", "out", "ckpt"))
    _stage(paths, 1, topic)
    ingest.run_message_ingest(messages.read_message_stream(spark, topic, max_files_per_trigger=1), out, ckpt) \
        .awaitTermination()
    _stage(paths, 3, topic)
    ingest.run_message_ingest(messages.read_message_stream(spark, topic, max_files_per_trigger=1), out, ckpt) \
        .awaitTermination()
    events = spark.read.parquet(f"{out}/events")
    rejects = spark.read.parquet(f"{out}/rejects")
    total = messages.read_messages(spark, src, "triple_messages.parquet").count()
    assert events.count() + rejects.count() == total
    assert events.select("partition", "offset").distinct().count() == events.count()
    want = oracle.rows_of_spark(messages.decode_messages(messages.read_messages(spark, src, "triple_messages.parquet")))
    got = oracle.rows_of_spark(events.drop("batch_id"))
    assert got == want


def _keyed(spark, events, newest):
    """The newest hasDelay report of each stop time, or the first report of each triple, in plain Python."""
    best = {}
    for r in events.collect():
        if newest and not (r.p.endswith("hasDelay") and r.o_kind == "integer"):
            continue
        key, at = (r.s if newest else (r.s, r.p, r.o)), (r.ts, r.partition, r.offset)
        if key not in best or (at > best[key][0]) == newest:
            best[key] = (at, r.o_num)
    return best


@pytest.mark.parametrize("files_per_trigger, backwards", [(1, False), (1, True), (3, True)])
def test_keyed_tables_do_not_depend_on_triggers_order_or_restarts(spark, scratch, files_per_trigger, backwards):
    """Files that arrive newest first bring older reports late; they must not replace newer ones."""
    paths = _split_topic(spark, oracle.data_dir("sf0.001"), os.path.join(scratch, "parts"))
    topic = os.path.join(scratch, "topic")
    lookup = graph.stop_lookup(timetable.read_timetable(spark, oracle.data_dir("sf0.001")).stop_times)
    for upto in (2, 4):
        _stage(paths[::-1] if backwards else paths, upto, topic)
        stream = messages.decode_messages(messages.read_message_stream(spark, topic, max_files_per_trigger=files_per_trigger))
        current.run_current_delays(stream, lookup, f"{scratch}/now", f"{scratch}/now-ckpt").awaitTermination()
        ingest.run_event_dedup(stream, f"{scratch}/first", f"{scratch}/first-ckpt").awaitTermination()
        events = messages.decode_messages(messages.read_messages(spark, topic))
        now = {r.stoptime: (r.updated_at, r.delay) for r in current.current_delays(spark, f"{scratch}/now").collect()}
        assert now == {s: (at[0], value) for s, (at, value) in _keyed(spark, events, True).items()}
        first = {(r.s, r.p, r.o): ((r.ts, r.partition, r.offset), r.o_num) for r in ingest.first_reports(spark, f"{scratch}/first").collect()}
        assert first == _keyed(spark, events, False)


def test_replayed_batch_and_empty_topic(spark, scratch):
    """A batch that ran before a failure but was not recorded runs again: the table stays the same."""
    src = oracle.data_dir("sf0.001")
    stream = lambda: messages.decode_messages(messages.read_message_stream(spark, src, "triple_messages.parquet"))
    lookup = spark.createDataFrame([], "stoptime string, stop string")
    assert current.current_delays(spark, scratch).count() == 0
    current.run_current_delays(stream(), lookup, scratch, f"{scratch}/one").awaitTermination()
    before = oracle.rows_of_spark(current.current_delays(spark, scratch))
    current.run_current_delays(stream(), lookup, scratch, f"{scratch}/two").awaitTermination()
    assert oracle.rows_of_spark(current.current_delays(spark, scratch)) == before and before


def test_own_query_sees_every_triple_and_the_whole_graph(spark, capsys):
    """Made up for the test: predicates by kind of object, with the number of routes in the timetable."""
    def kinds(wt, graph):
        return wt.groupBy("window_start", "o_kind").count().join(graph.filter(F.col("p").endswith("hasType")).agg(
            F.count("*").alias("routes")).withColumn("o_kind", F.lit("string")), "o_kind", "left")

    src = oracle.data_dir("sf0.001")
    query = runner.WindowedQuery(3600, None, "graph", kinds, integers=False)
    got = jobs.user_stream_query(spark, src, query, echo=3)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(jobs.batch_equivalent(spark, src, query))
    assert {r.o_kind for r in got.collect()} == {"integer", "string"}
    with pytest.raises(ValueError, match="no_such_query"):
        jobs.user_stream_query(spark, src, "no_such_query")


def test_message_validation_rejects_non_triples(spark):
    # Made-up message values covering each rejection reason.
    rows = [(0, 1, '["a","b","c"]'), (0, 2, ' [ "a" , "b\\n" , "c" ] '), (0, 3, '["a"]'), (0, 4, 'match error'),
            (0, 5, '{"s":"a"}'), (0, 6, '["a","b",3]'), (0, 7, '["a","b","c","d"]'), (0, 8, '["a","b","c"')]
    df = spark.createDataFrame(rows, "partition int, offset long, value string").withColumn(
        "received_at", F.current_timestamp())
    ok = {r.offset: (r.s, r.p, r.o) for r in messages.decode_messages(df).collect()}
    assert ok == {1: ("a", "b", "c"), 2: ("a", "b\n", "c")}
    bad = {r.offset: r.reason for r in messages.message_rejects(df).collect()}
    assert set(bad) == {3, 4, 5, 6, 7, 8}
    assert bad[3] == "wrong_length" and bad[4] == "not_json_array" and bad[6] == "not_three_strings"


def test_continuous_trigger_emits_closed_windows_once(spark, scratch):
    """A processing-time trigger keeps the query running; closed windows appear exactly once."""
    src = oracle.data_dir("sf0.001")
    paths = _split_topic(spark, src, os.path.join(scratch, "parts"), parts=2)
    topic, out, ckpt = (os.path.join(scratch, x) for x in ("topic", "out", "ckpt"))
    _stage(paths, 2, topic)
    q = runner.run_windowed(spark, "delay_report_count", messages.decode_messages(
        messages.read_message_stream(spark, topic, max_files_per_trigger=1)), out, ckpt,
        trigger={"processingTime": "1 second"})
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    done = runner.stream_results(spark, out)
    assert done is not None and done.count() > 0
    assert done.select("window_start").distinct().count() == done.count()
    last = runner.closed_through(spark, out)
    all_events = messages.decode_messages(messages.read_messages(spark, topic))
    want = runner.get_query("delay_report_count").apply(
        window_triples(all_events, 1, [runner.NS + "hasDelay"]), None).filter(F.col("window_start") <= F.lit(last))
    assert oracle.rows_of_spark(done) == oracle.rows_of_spark(want)


def test_unknown_query_name_is_an_error():
    with pytest.raises(ValueError):
        runner.get_query("no_such_query")


def test_tables_of_several_part_files(spark, scratch):
    src = oracle.data_dir("sf0.001")
    for table in ("triple_messages", "rt_snapshots"):
        spark.read.parquet(f"{src}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (jobs.message_stream_ingest, jobs.snapshot_capture_stream, jobs.stream_delay_report_count):
        got, want = (oracle.rows_of_spark(job(spark, folder)) for folder in (scratch, src))
        assert got and got == want
