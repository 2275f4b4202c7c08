"""Archived GTFS-realtime snapshots to delay and arrival events.

A snapshot row holds one FeedMessage: a header and repeated entities. Only the fields
read here are in the schema, so Parquet prunes every other nested column at the scan.
An absent protobuf field is NULL, never its default value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph import vocab
from tripgraph.functions import terms

SNAPSHOT_DDL = """
snapshot_id bigint,
feed string,
fetched_at timestamp,
header struct<gtfs_realtime_version: string, incrementality: int, timestamp: bigint>,
entity array<struct<
  id: string,
  is_deleted: boolean,
  trip_update: struct<
    trip: struct<trip_id: string, route_id: string, start_date: string, schedule_relationship: int>,
    vehicle: struct<id: string, label: string>,
    timestamp: bigint,
    delay: int,
    stop_time_update: array<struct<
      stop_sequence: bigint, stop_id: string,
      arrival: struct<delay: int, time: bigint, uncertainty: int>,
      departure: struct<delay: int, time: bigint>,
      schedule_relationship: int>>>,
  vehicle: struct<
    trip: struct<trip_id: string, route_id: string>,
    vehicle: struct<id: string, label: string>,
    position: struct<latitude: float, longitude: float, bearing: float>,
    current_status: int,
    current_stop_sequence: bigint,
    stop_id: string,
    timestamp: bigint>>>
"""

SNAPSHOT_SCHEMA = " ".join(SNAPSHOT_DDL.split())

STOPPED_AT = 1  # VehicleStopStatus.STOPPED_AT

EVENT_COLUMNS = ["snapshot_id", "ts", "s", "p", "o", "o_num"]


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots stored as Parquet, read with the explicit nested schema."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def delay_events(snapshots: DataFrame, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """One ``hasDelay`` per stop-time update with a trip id, a stop sequence and an arrival delay.

    Time is the header's timestamp, else the fetch time. Zero and negative delays count.
    """
    entities = snapshots.select(
        "snapshot_id", "fetched_at", F.col("header.timestamp").alias("header_ts"),
        F.explode("entity").alias("e"),
    ).select(
        "snapshot_id", "fetched_at", "header_ts",
        F.col("e.trip_update.trip.trip_id").alias("trip_id"),
        F.col("e.trip_update.stop_time_update").alias("updates"),
    ).filter(F.col("trip_id").isNotNull() & F.col("updates").isNotNull())
    updates = entities.select(
        "snapshot_id", "fetched_at", "header_ts", "trip_id", F.explode("updates").alias("u")
    ).filter(F.col("u.stop_sequence").isNotNull() & F.col("u.arrival.delay").isNotNull())
    delay = F.col("u.arrival.delay").cast("long")
    return updates.select(
        "snapshot_id",
        F.coalesce(terms.epoch_seconds("header_ts"), F.col("fetched_at")).alias("ts"),
        terms.stoptime_iri(ns, "trip_id", F.col("u.stop_sequence")).alias("s"),
        F.lit(ns + vocab.HAS_DELAY).alias("p"),
        delay.cast("string").alias("o"),
        delay.alias("o_num"),
    )


def arrival_events(snapshots: DataFrame, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """One ``hasArrived`` per vehicle stopped at a stop, timed by the vehicle's own timestamp."""
    v = snapshots.select("snapshot_id", F.explode("entity.vehicle").alias("v")).filter(
        (F.col("v.current_status") == STOPPED_AT)
        & F.col("v.trip.trip_id").isNotNull()
        & F.col("v.current_stop_sequence").isNotNull()
        & F.col("v.timestamp").isNotNull()
    )
    return v.select(
        "snapshot_id",
        terms.epoch_seconds("v.timestamp").alias("ts"),
        terms.stoptime_iri(ns, F.col("v.trip.trip_id"), F.col("v.current_stop_sequence")).alias("s"),
        F.lit(ns + vocab.HAS_ARRIVED).alias("p"),
        F.col("v.timestamp").cast("string").alias("o"),
        F.col("v.timestamp").alias("o_num"),
    )


def snapshot_events(snapshots: DataFrame, kind: str = "both", ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """Delays, arrivals or both (``kind``), as ``snapshot_id, ts, s, p, o, o_num``."""
    if kind == "delays":
        return delay_events(snapshots, ns)
    if kind == "arrivals":
        return arrival_events(snapshots, ns)
    if kind == "both":
        return delay_events(snapshots, ns).unionByName(arrival_events(snapshots, ns))
    raise ValueError(f"kind must be delays, arrivals or both, not {kind!r}")


def vehicle_positions(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, entity_no, latitude, longitude`` of every reported position on the globe.

    ``entity_no`` is the entity's place in its snapshot, from 0. Positions out of range or NaN are left out.
    """
    position = F.col("entity.vehicle.position")
    return snapshots.select("snapshot_id", F.posexplode("entity").alias("entity_no", "entity")).select(
        "snapshot_id", F.col("entity_no").cast("long").alias("entity_no"),
        position["latitude"].cast("double").alias("latitude"), position["longitude"].cast("double").alias("longitude"),
    ).filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def timetable_references(snapshots: DataFrame) -> DataFrame:
    """Every stop time that a snapshot refers to, by update or vehicle: ``snapshot_id, entity_no, update_no`` (NULL for
    vehicles), and ``trip_id, stop_sequence, stop_id`` as reported."""
    entities = snapshots.select("snapshot_id", F.posexplode("entity").alias("entity_no", "e"))
    updates = entities.select("snapshot_id", "entity_no", F.col("e.trip_update.trip.trip_id").alias("trip_id"),
                              F.posexplode("e.trip_update.stop_time_update").alias("update_no", "u")).select(
        "snapshot_id", "entity_no", "update_no", "trip_id", "u.stop_sequence", "u.stop_id")
    vehicles = entities.filter("e.vehicle is not null").select(
        "snapshot_id", "entity_no", F.lit(None).cast("int").alias("update_no"), "e.vehicle.trip.trip_id",
        F.col("e.vehicle.current_stop_sequence").alias("stop_sequence"), "e.vehicle.stop_id")
    return updates.unionByName(vehicles).withColumn("entity_no", F.col("entity_no").cast("long")).withColumn(
        "update_no", F.col("update_no").cast("long"))


def misfits(references: DataFrame, resolved: DataFrame) -> DataFrame:
    """References that don't fit the timetable, with the first ``problem`` that applies.

    ``resolved`` has one row per trip and stop sequence (see ``operators.graph.resolve_stop_times``).
    """
    trips = resolved.select("trip_id").distinct().withColumn("_known", F.lit(True))
    planned = resolved.select("trip_id", "stop_sequence", F.col("stop_id").alias("_stop"), F.lit(True).alias("_planned"))
    problem = (F.when(F.col("trip_id").isNull(), "no_trip").when(F.col("_known").isNull(), "unknown_trip")
               .when(F.col("stop_sequence").isNull(), "no_sequence").when(F.col("_planned").isNull(), "unknown_stop_time")
               .when(F.col("stop_id").isNotNull() & ~F.col("stop_id").eqNullSafe(F.col("_stop")), "wrong_stop"))
    return references.join(trips, "trip_id", "left").join(planned, ["trip_id", "stop_sequence"], "left").withColumn(
        "problem", problem).filter("problem is not null").select(*references.columns, "problem")
