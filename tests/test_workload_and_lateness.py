"""Enlarged workloads keep the laws of their queries; the lateness model learns what can be learned."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

import oracle
from tripgraph.plans import jobs, lateness


@pytest.fixture(scope="module")
def enlarged(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("workload") / "three")
    jobs.benchmark_scale_up(spark, oracle.data_dir("sf0.001"), copies=3, out_dir=out)
    return out


@pytest.mark.parametrize("name", ["delays_with_stop", "late_arrivals", "transfer_opportunities"])
def test_joins_over_a_workload_give_three_times_the_rows(spark, enlarged, name):
    job = getattr(jobs, name)
    assert job(spark, enlarged).count() == 3 * job(spark, oracle.data_dir("sf0.001")).count() > 0


def test_counts_grow_and_maxima_stay(spark, enlarged):
    d = oracle.data_dir("sf0.001")
    tripled = jobs.delay_report_count(spark, d).withColumn("n", F.col("n") * 3)
    assert oracle.rows_of_spark(jobs.delay_report_count(spark, enlarged)) == oracle.rows_of_spark(tripled)
    assert oracle.rows_of_spark(jobs.max_delay(spark, enlarged)) == oracle.rows_of_spark(jobs.max_delay(spark, d))


def test_written_log_holds_all_events(spark, enlarged):
    written = jobs.capture_log_ingest(spark, enlarged)
    want = jobs.capture_log_ingest(spark, oracle.data_dir("sf0.001"))
    assert written.count() == 3 * want.count() and written.select("seq").distinct().count() == written.count()
    assert oracle.rows_of_spark(written.select("ts", "p", "o").distinct()) == oracle.rows_of_spark(want.select("ts", "p", "o").distinct())
    with pytest.raises(ValueError):
        jobs.benchmark_scale_up(spark, oracle.data_dir("sf0.001"), copies=0)


DESCRIBED = "stoptime string, service_date date, lateness long, trip_id string, stop string, route_id string, hour long"


def made_up_visits(spark, days=6):
    """Made-up visits: two routes differ by 300 s, one trip is another 600 s late, and some vehicles are hours off."""
    rng = random.Random(4)
    rows = []
    for day in range(1, days + 1):
        for trip in range(100):
            for stop in range(5):
                late = 300 * (trip % 2) + 600 * (trip == 7) + rng.randint(-40, 40) + (36000 if rng.random() < .02 else 0)
                rows.append((f"{trip}_{stop}", day, late, str(trip), f"s{stop}", None if trip % 2 else "r", 8))
    names = DESCRIBED.replace("service_date date", "day int")
    return spark.createDataFrame(rows, names).withColumn("service_date", F.make_date(F.lit(2026), F.lit(1), "day")).drop("day")


def test_model_learns_routes_and_trips(spark, scratch):
    seen = made_up_visits(spark)
    lateness.write_predictions(seen, "2026-01-06", f"{scratch}/out")
    rows = spark.read.parquet(f"{scratch}/out/predictions").collect()
    assert len(rows) == 500
    off = {trip: statistics.median(abs(r.predicted - want) for r in rows if r.stoptime.startswith(f"{trip}_"))
           for trip, want in (("2", 0), ("3", 300), ("7", 900))}
    assert off["2"] < 40 and off["3"] < 40 and off["7"] < 150
    error = spark.read.parquet(f"{scratch}/out/error").first()
    assert error.n_visits == 500 and error.mean_abs_error == pytest.approx(statistics.mean(abs(r.predicted - r.lateness) for r in rows))


def test_unknown_visits_have_an_estimate_and_an_empty_past_none(spark, scratch):
    seen = made_up_visits(spark, 2)
    model = lateness.learn(seen)
    new = spark.createDataFrame([("x_1", None, 5, "x", None, "new", None)], DESCRIBED)
    assert lateness.predict(new, model).first().predicted is not None
    lateness.write_predictions(seen, "2026-01-01", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/predictions").count() == 0


def test_estimates_come_close_to_the_usual_lateness_or_closer(spark):
    d = oracle.data_dir("sf0.01")
    rows = jobs.lateness_prediction(spark, d).collect()
    past = jobs.delay_forecast_error(spark, d).filter("service_date < '2026-01-18'").select("lateness").collect()
    usual = statistics.median(r.lateness for r in past)
    assert len(rows) > 1000
    assert statistics.mean(abs(r.predicted - r.lateness) for r in rows) <= 1.05 * statistics.mean(abs(usual - r.lateness) for r in rows)
