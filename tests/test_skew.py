"""Hot keys: one stop time and one second each hold a third of all lines; results stay exact.

The capture log here is made up for the test (generated lines over the sf0.001 timetable).
"""

import os
import random
import shutil

import pytest

import oracle
from tripgraph.plans import jobs, reference_sql

NS = "http://transit.example.org/kb/"
QUERIES = ["large_delays", "delays_with_arrival", "delays_in_order", "delay_rank_slots", "delays_with_stop",
           "trips_making_up_time", "transfer_opportunities", "capture_dedup", "capture_order",
           "route_window_delay_summary", "delayed_stoptime_count"]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    src = oracle.data_dir("sf0.001")
    d = str(tmp_path_factory.mktemp("skewed"))
    for t in ("stops", "routes", "trips", "stop_times"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(d, f"{t}.parquet"))
    keys = [r.stoptime for r in jobs.stop_lookup(spark, src).limit(200).collect()]
    hot_key, hot_second = keys[0], 1768200000
    rng = random.Random(7)
    lines = []
    for i in range(6000):
        s = hot_key if i % 3 == 0 else rng.choice(keys)
        t = hot_second if i % 3 == 1 else 1768200000 + rng.randint(0, 600)
        if rng.random() < 0.5:
            line = f"{t} {s} {NS}hasDelay {rng.randint(-300, 300)}"
        else:
            line = f"{t} {s} {NS}hasArrived {t + rng.randint(0, 3)}"
        lines.append((i + 1, "generated.log", line))
    spark.createDataFrame(lines, "line_id long, capture_file string, line string").coalesce(1) \
        .write.parquet(os.path.join(d, "capture_log.parquet"))
    return d


@pytest.mark.parametrize("name", QUERIES)
def test_hot_keys_give_exact_results(spark, skewed_dir, name):
    got = oracle.rows_of_spark(getattr(jobs, name)(spark, skewed_dir))
    want = oracle.rows_of_duck(oracle.duck(skewed_dir), reference_sql.BY_QUERY[name])
    assert got == want, oracle.diff(got, want)


def test_only_the_partition_offset_table_is_gathered(spark, skewed_dir):
    """The one single-partition step is the prefix sum over one row per sorted partition."""
    for name in ("delays_in_order", "delay_rank_slots", "capture_order", "trips_making_up_time"):
        lines = getattr(jobs, name)(spark, skewed_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "hashpartitioning(_pid" in lines[i + 1] or "keys=[_pid" in lines[i + 1], (name, line)
