"""GTFS timetable input: the four tables the graph uses, read by column name as text.

Tables can come from GTFS ``.txt`` files (CSV with a header) or from Parquet copies of
them. Every column is read as text with an explicit schema, so no inference pass
runs; columns a feed omits come back as NULL. Values are typed afterwards, where used,
and rows that cannot be keyed go to a rejects table with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.functions import terms


def _text_schema(*names: str, line_no: bool = False) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in names]
    if line_no:
        fields.append(T.StructField("line_no", T.LongType()))
    return T.StructType(fields)


STOPS_SCHEMA = _text_schema("stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon", "zone_id",
                            "location_type", "parent_station", "wheelchair_boarding")
ROUTES_SCHEMA = _text_schema("route_id", "agency_id", "route_short_name", "route_long_name", "route_type",
                             "route_color")
TRIPS_SCHEMA = _text_schema("trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "block_id",
                            "shape_id", "wheelchair_accessible")
STOP_TIMES_SCHEMA = _text_schema("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
                                 "pickup_type", "drop_off_type", "shape_dist_traveled", "timepoint", line_no=True)

SCHEMAS = {"stops": STOPS_SCHEMA, "routes": ROUTES_SCHEMA, "trips": TRIPS_SCHEMA, "stop_times": STOP_TIMES_SCHEMA}

# Integer text as GTFS writes sequences: optional minus and ASCII digits (range checked by try_cast).
SEQUENCE_PATTERN = r"^-?[0-9]+\z"


@dataclass(frozen=True)
class Timetable:
    stops: DataFrame
    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One GTFS table by name with its explicit text schema; ``fmt`` is ``parquet`` or ``csv``."""
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        # Read by header name: the text schema lists every column we use, and a
        # feed's column order is not fixed, so read all as text and pick by name.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        cols = []
        for f in schema.fields:
            if f.name == "line_no":
                continue
            cols.append(F.col(f"`{f.name}`").cast("string").alias(f.name) if f.name in raw.columns
                        else F.lit(None).cast("string").alias(f.name))
        out = raw.select(*cols)
        if name == "stop_times":
            from tripgraph.operators.ordering import dense_index
            out = dense_index(
                out.withColumn("_file", F.col("_metadata.file_path"))
                   .withColumn("_blk", F.col("_metadata.file_block_start"))
                   .withColumn("_o", F.monotonically_increasing_id()),
                ["_file", "_blk", "_o"], "line_no", start=2,
            ).drop("_file", "_blk", "_o")
        return out
    raise ValueError(f"unknown format {fmt!r}")


def read_timetable(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Timetable:
    """The four tables from ``data_dir``: ``<name>.parquet`` files, or ``<name>.txt`` GTFS files."""
    ext = "parquet" if fmt == "parquet" else "txt"
    return Timetable(*(read_table(spark, f"{data_dir}/{n}.{ext}", n, fmt)
                       for n in ("stops", "routes", "trips", "stop_times")))


def sequence_value(c) -> "F.Column":
    """Trimmed stop_sequence as a long, NULL when it is not an integer fitting 64 bits."""
    t = terms.trim_ws(c)
    return F.when(t.rlike(SEQUENCE_PATTERN), t.try_cast("long"))


def typed_stop_times(stop_times: DataFrame) -> DataFrame:
    """Stop times with ``seq``, ``arrival_secs``, ``departure_secs`` typed; ``seq`` NULL marks a reject."""
    return (
        stop_times
        .withColumn("seq", sequence_value("stop_sequence"))
        .withColumn("arrival_secs", terms.service_seconds("arrival_time"))
        .withColumn("departure_secs", terms.service_seconds("departure_time"))
    )


def valid_stop_times(stop_times: DataFrame) -> DataFrame:
    """Stop-time rows that can be keyed by ``(trip_id, seq)``, repeats kept."""
    return typed_stop_times(stop_times).filter(F.col("seq").isNotNull() & F.col("trip_id").isNotNull())


def load_validate(stop_times: DataFrame) -> DataFrame:
    """``line_no, trip_id, stop_id, stop_sequence, arrival_secs, departure_secs`` of keyable rows."""
    return valid_stop_times(stop_times).select(
        "line_no", "trip_id", "stop_id", F.col("seq").alias("stop_sequence"), "arrival_secs", "departure_secs"
    )


def stop_positions(stops: DataFrame) -> DataFrame:
    """``stop_id, latitude, longitude`` of stops whose coordinates are plain decimal numbers on the globe."""
    def degrees(c: str, most: int) -> Column:
        text = terms.trim_ws(c)
        number = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.cast("double"))
        return F.when(F.abs(number) <= most, number)

    return stops.select("stop_id", degrees("stop_lat", 90).alias("latitude"), degrees("stop_lon", 180).alias("longitude")).dropna()


def timetable_rejects(tt: Timetable) -> DataFrame:
    """Rows of any table that cannot be keyed: ``table, line_no, reason, row`` (row as JSON)."""
    st = typed_stop_times(tt.stop_times)
    st_rej = st.filter(F.col("trip_id").isNull() | F.col("seq").isNull()).select(
        F.lit("stop_times").alias("table"), "line_no",
        F.when(F.col("trip_id").isNull(), F.lit("missing_trip_id")).otherwise(F.lit("bad_stop_sequence")).alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in tt.stop_times.columns])).alias("row"),
    )

    def missing(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        cond = None
        for k in keys:
            cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
        return df.filter(cond).select(
            F.lit(table).alias("table"), F.lit(None).cast("long").alias("line_no"),
            F.lit("missing_key").alias("reason"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
        )

    return (st_rej.unionByName(missing(tt.stops, "stops", ["stop_id"]))
            .unionByName(missing(tt.routes, "routes", ["route_id"]))
            .unionByName(missing(tt.trips, "trips", ["trip_id", "route_id"])))


def write_validated(tt: Timetable, out_dir: str, mode: str = "overwrite") -> None:
    """Store typed stop times and the rejects of all four tables."""
    load_validate(tt.stop_times).write.mode(mode).parquet(f"{out_dir}/stop_times")
    timetable_rejects(tt).write.mode(mode).parquet(f"{out_dir}/rejects")
