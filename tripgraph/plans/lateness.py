"""How late vehicles will reach their stops, learned from the visits of past service days.

The estimate is the usual lateness of all visits, corrected step by step for the route and hour, the stop, the trip
and the stop time. Each correction is the median of what the steps before it left over, so visits that are many
hours off don't pull it away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.session import materialize

# What a visit is known by, from coarse to fine.
LEVELS = {"route and hour": ["route_id", "hour"], "stop": ["stop"], "trip": ["trip_id"], "stop time": ["stoptime"]}
ALL = "all"
# A correction learned from n visits counts n / (n + w); the w that serves unseen visits best is taken.
WEIGHTS = [3, 30, 300]
MODEL_DDL = "level string, key string, correction double"


def _key(level: str):
    return F.to_json(F.array(*(F.col(c).cast("string") for c in LEVELS[level])))


def described(seen: DataFrame, index: DataFrame, trips: DataFrame) -> DataFrame:
    """Visits with what the timetable says of them; the route is NULL where the trip has none."""
    planned = index.join(trips.select("trip_id", "route_id"), "trip_id", "left").select(
        "stoptime", "trip_id", "stop", "route_id", F.floor(F.col("arrival_secs") / 3600).alias("hour"))
    return seen.select("stoptime", "service_date", "lateness").join(planned, "stoptime")


def learn(past: DataFrame, held_out: int = 5) -> DataFrame:
    """The model as a table: ``level, key, correction``, empty if there are no visits.

    One visit in ``held_out`` takes no part in the corrections but decides how far each level can be trusted. A level
    that doesn't bring the estimates for these visits closer is left out.
    """
    usual = materialize(past.agg(F.percentile_approx("lateness", 0.5).cast("double").alias("correction")).dropna().select(
        F.lit(ALL).alias("level"), F.lit(ALL).alias("key"), "correction"), "model")
    model = [usual]
    rest = materialize(past.join(usual.select("correction")).select(
        "*", (F.col("lateness") - F.col("correction")).alias("left_over"),
        (F.pmod(F.xxhash64("stoptime", "service_date"), F.lit(held_out)) == 0).alias("unseen")).drop("correction"), "visits")
    for level in LEVELS:
        found = rest.filter("not unseen").groupBy(_key(level).alias("key")).agg(
            F.percentile_approx("left_over", 0.5).alias("median"), F.count("*").alias("n"))
        joined = materialize(rest.withColumn("key", _key(level)).join(found, "key", "left"), "visits")
        corrections = {w: F.coalesce(F.col("median") * F.col("n") / (F.col("n") + w), F.lit(0.0)) for w in WEIGHTS}
        errors = joined.filter("unseen").agg(F.avg(F.abs("left_over")).alias("without"), *(
            F.avg(F.abs(F.col("left_over") - c)).alias(str(w)) for w, c in corrections.items())).first()
        best = min(WEIGHTS, key=lambda w: errors[str(w)] or 0.0)
        if errors["without"] is None or errors[str(best)] >= errors["without"]:
            continue
        model.append(joined.filter("n is not null").groupBy(F.lit(level).alias("level"), "key").agg(
            F.first(corrections[best]).alias("correction")))
        rest = joined.withColumn("left_over", F.col("left_over") - corrections[best]).drop("key", "median", "n")
    return reduce(DataFrame.unionByName, model)


def predict(visits: DataFrame, model: DataFrame) -> DataFrame:
    """``stoptime, lateness, predicted`` of each visit; no rows if the model is empty.

    A key that the model doesn't know gets no correction, so stop times, trips and routes never seen before
    still have an estimate.
    """
    usual = model.filter(F.col("level") == ALL).select(F.col("correction").alias("predicted"))
    out = visits.join(usual)  # one row
    for level in LEVELS:
        known = model.filter(F.col("level") == level).select("key", "correction")
        out = out.withColumn("key", _key(level)).join(known, "key", "left").withColumn(
            "predicted", F.col("predicted") + F.coalesce("correction", F.lit(0.0))).drop("key", "correction")
    return out.select("stoptime", "lateness", "predicted")


def write_predictions(visits: DataFrame, test_date: str, out_dir: str) -> None:
    """Learn from the ``visits`` before ``test_date`` and predict those of that day.

    Stores ``<out_dir>/model``, ``<out_dir>/predictions`` and ``<out_dir>/error``: the number of visits and the mean
    absolute error in seconds.
    """
    spark = visits.sparkSession
    day = F.lit(test_date).cast("date")
    learn(visits.filter(F.col("service_date") < day)).write.mode("errorifexists").parquet(f"{out_dir}/model")
    model = spark.read.schema(MODEL_DDL).parquet(f"{out_dir}/model")
    predict(visits.filter(F.col("service_date") == day), model).write.mode("errorifexists").parquet(f"{out_dir}/predictions")
    spark.read.schema("stoptime string, lateness bigint, predicted double").parquet(f"{out_dir}/predictions").agg(
        F.count("*").alias("n_visits"), F.avg(F.abs(F.col("predicted") - F.col("lateness"))).alias("mean_abs_error")).write.mode(
        "errorifexists").parquet(f"{out_dir}/error")
