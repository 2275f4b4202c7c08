"""Exports read back to what they came from; laws of the log operators."""

import json
import xml.etree.ElementTree as ET

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import oracle
from tripgraph.functions import terms
from tripgraph.operators import events as ev
from tripgraph.operators.ordering import dense_index
from tripgraph.plans import jobs
from tripgraph.sources import capture


def test_rewritten_log_ingests_to_same_events(spark):
    d = oracle.data_dir("sf0.001")
    lines = jobs.capture_log_rewrite(spark, d).select(F.col("position").alias("line_id"),
                                                      F.lit("x").alias("capture_file"), "line")
    back = capture.parse_capture(lines).select("ts", "s", "p", "o")
    orig = jobs.capture_events(spark, d).filter(F.col("ts").isNotNull()).select("ts", "s", "p", "o")
    assert oracle.rows_of_spark(back) == oracle.rows_of_spark(orig)
    positions = [r.position for r in jobs.capture_log_rewrite(spark, d).select("position").collect()]
    assert sorted(positions) == list(range(1, len(positions) + 1))


def test_replay_messages_decode_exactly(spark):
    d = oracle.data_dir("odd")
    msgs = jobs.log_replay_publish(spark, d)
    decoded = msgs.select("seq", terms.decode_triple("value").alias("t")).select(
        "seq", F.get("t", 0).alias("s"), F.get("t", 1).alias("p"), F.get("t", 2).alias("o"))
    orig = jobs.capture_events(spark, d).filter(F.col("ts").isNotNull()).select("seq", "s", "p", "o")
    assert oracle.rows_of_spark(decoded) == oracle.rows_of_spark(orig)
    assert msgs.filter(~terms.is_triple_message("value")).count() == 0
    first = msgs.orderBy("publish_at").first()
    assert str(first.publish_at) == "2026-02-01 00:00:00"
    assert json.loads(first.value)


def test_turtle_and_rdfxml_cover_every_triple(spark):
    d = oracle.data_dir("sf0.001")
    graph = jobs.timetable_graph_build(spark, d)
    n = graph.count()
    turtle = jobs.timetable_turtle_export(spark, d).collect()
    assert sum(r.line.count(" ; ") + 1 for r in turtle) == n
    assert len(turtle) == graph.select("s").distinct().count()
    docs = jobs.timetable_rdfxml_export(spark, d, subjects_per_doc=300).collect()
    assert len(docs) > 1
    props = 0
    for doc in docs:
        root = ET.fromstring(doc.document.encode("utf-8"))
        for desc in root:
            props += len(list(desc))
    assert props == n


def test_dedup_is_idempotent_and_never_grows(spark):
    d = oracle.data_dir("odd")
    events = jobs.capture_events(spark, d)
    once = ev.dedupe_events(events)
    twice = ev.dedupe_events(once.withColumn("o_kind", F.lit(None)))
    assert oracle.rows_of_spark(once) == oracle.rows_of_spark(twice.select(*once.columns))
    assert once.count() <= events.count()


def test_property_resolution_is_idempotent(spark):
    d = oracle.data_dir("odd")
    once = jobs.property_resolution(spark, d)
    again = jobs.gr.resolve_stop_times(once.withColumn("stop_sequence", F.col("stop_sequence").cast("string")))
    assert oracle.rows_of_spark(once) == oracle.rows_of_spark(again)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=40), st.integers(1, 9))
def test_dense_index_is_a_permutation_in_order(spark, values, parts):
    rows = [(v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "v long, id long").repartition(parts)
    got = [(r.v, r.id, r.pos) for r in dense_index(df, ["v", "id"], "pos").collect()]
    assert sorted(p for _, _, p in got) == list(range(1, len(values) + 1))
    assert [p for _, _, p in sorted(got)] == list(range(1, len(values) + 1))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=60), min_size=0, max_size=30),
       st.lists(st.integers(min_value=-5, max_value=70), min_size=1, max_size=30), st.integers(1, 6))
def test_successor_matches_brute_force(spark, points, probes, parts):
    from tripgraph.operators.ordering import successor
    pts = spark.createDataFrame([(p,) for p in points], "key long").repartition(parts)
    prb = spark.createDataFrame([(q, i) for i, q in enumerate(probes)], "key long, id long").repartition(parts)
    got = {r.id: r.succ for r in successor(pts, prb).collect()}
    want = {i: min((p for p in points if p >= q), default=None) for i, q in enumerate(probes)}
    assert got == want
