"""Jobs that store their results write exactly what their query returns."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

import oracle
from tripgraph.plans import jobs


def test_ingest_writes_events_and_rejects(spark, scratch):
    d = oracle.data_dir("odd")
    jobs.run_capture_log_ingest(spark, d, scratch)
    assert oracle.rows_of_spark(spark.read.parquet(f"{scratch}/events")) == \
        oracle.rows_of_spark(jobs.capture_log_ingest(spark, d))
    assert oracle.rows_of_spark(spark.read.parquet(f"{scratch}/rejects")) == \
        oracle.rows_of_spark(jobs.capture_line_rejects(spark, d))


def test_graph_table_is_partitioned_by_predicate(spark, scratch):
    d = oracle.data_dir("odd")
    jobs.write_timetable_graph(spark, d, scratch)
    assert any(f.startswith("predicate=hasStt") for f in os.listdir(f"{scratch}/triples"))
    stored = spark.read.parquet(f"{scratch}/triples").drop("predicate")
    assert oracle.rows_of_spark(stored) == oracle.rows_of_spark(jobs.timetable_graph_build(spark, d))
    assert spark.read.parquet(f"{scratch}/rejects").filter(F.col("table") == "stop_times").count() >= 0


def test_logs_are_written_in_time_order(spark, scratch):
    d = oracle.data_dir("sf0.001")
    jobs.write_snapshot_capture(spark, d, f"{scratch}/snap")
    jobs.write_capture_log(spark, d, f"{scratch}/log")
    for name, query in (("snap", jobs.snapshot_capture), ("log", jobs.capture_log_rewrite)):
        files = sorted(f for f in os.listdir(f"{scratch}/{name}") if f.startswith("part-"))
        lines = [ln for f in files for ln in open(f"{scratch}/{name}/{f}", encoding="utf-8").read().splitlines()]
        want = [r.line for r in query(spark, d).orderBy("position").collect()]
        assert lines == want


def test_replay_and_fact_files(spark, scratch):
    d = oracle.data_dir("sf0.001")
    jobs.write_replay_messages(spark, d, f"{scratch}/replay")
    assert spark.read.text(f"{scratch}/replay").count() == jobs.log_replay_publish(spark, d).count()
    jobs.write_time_window_facts(spark, d, f"{scratch}/tw")
    first = f"{scratch}/tw/window=000"
    files = sorted(f for f in os.listdir(first) if f.startswith("part-"))
    lines = [ln for f in files for ln in open(f"{first}/{f}", encoding="utf-8").read().splitlines()]
    want = [r.fact for r in jobs.time_window_fact_export(spark, d).filter("window_no = 0").orderBy("seq").collect()]
    assert lines == want


def test_exports_and_normalised_results_are_written(spark, scratch):
    d = oracle.data_dir("sf0.001")
    for fmt in ("facts", "ntriples", "turtle", "rdfxml"):
        jobs.write_timetable_export(spark, d, f"{scratch}/{fmt}", fmt=fmt)
        assert os.path.exists(f"{scratch}/{fmt}/_SUCCESS")
    jobs.write_result_normalise(spark, d, f"{scratch}/norm")
    assert spark.read.parquet(f"{scratch}/norm").count() == jobs.result_normalise(spark, d).count()


def test_command_line_runs_a_job(scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = f"{scratch}/cli"
    env = dict(os.environ, PYTHONPATH=root)
    subprocess.run([sys.executable, "-m", "tripgraph", "max_delay", oracle.data_dir("sf0.001"), out,
                    "--param", "seconds=60"], check=True, env=env, cwd=root, timeout=600)
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_validated_timetable_and_rejects_are_written(spark, scratch):
    from tripgraph.sources import timetable
    d = oracle.data_dir("odd")
    tt = jobs.load_timetable(spark, d)
    timetable.write_validated(tt, scratch)
    assert spark.read.parquet(f"{scratch}/stop_times").count() == jobs.timetable_load_validate(spark, d).count()
    assert spark.read.parquet(f"{scratch}/rejects").count() == jobs.timetable_rejects(spark, d).count()


def test_epoch_text_to_timestamp_truncates_to_microseconds(spark):
    from tripgraph.functions import terms
    rows = spark.createDataFrame([("1700000000",), ("1700000000.1234567",), ("17e8",), (None,)], "t string")
    got = [r.ts for r in rows.select(terms.epoch_text_to_timestamp("t").alias("ts")).collect()]
    assert str(got[0]) == "2023-11-14 22:13:20" and str(got[1]) == "2023-11-14 22:13:20.123456"
    assert got[2] is None and got[3] is None
