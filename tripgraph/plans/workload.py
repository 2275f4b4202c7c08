"""Heavier workloads for comparing engines: one recorded capture and timetable, enlarged to several networks.

The networks run at the same times but share no ids, so every windowed answer grows in a known way: joins and
counts give as many times the rows or numbers as there are copies, and a maximum stays what it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph import vocab
from tripgraph.operators.events import log_line
from tripgraph.sources.timetable import Timetable

# Columns that hold ids of the network, by table.
IDS = {"stops": ["stop_id", "parent_station"], "routes": ["route_id"], "trips": ["trip_id", "route_id"], "stop_times": ["trip_id", "stop_id"]}


def _copied(rows: DataFrame, copies: int) -> DataFrame:
    if copies < 1:
        raise ValueError(f"copies must be at least 1, not {copies}")
    return rows.select(F.explode(F.array(*(F.lit(c).cast("long") for c in range(copies)))).alias("copy"), "*")


def _mark() -> Column:
    return F.concat(F.col("copy").cast("string"), F.lit("-"))


def enlarged_events(events: DataFrame, copies: int, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """``copy, seq, ts, s, p, o``: each event once per network, its stop time named after the network's own trip."""
    head = f"{ns}{vocab.STOPTIME}/"
    own = F.when(F.col("s").startswith(head), F.concat(F.lit(head), _mark(), F.substring("s", len(head) + 1, 1 << 30))).otherwise(
        F.concat(_mark(), F.col("s")))
    return _copied(events, copies).select("copy", "seq", "ts", own.alias("s"), "p", "o")


def enlarged_timetable(tt: Timetable, copies: int) -> Timetable:
    """The four tables once per network, with the network's number in front of every id; missing ids stay missing."""
    def enlarge(name: str) -> DataFrame:
        rows = getattr(tt, name)
        return _copied(rows, copies).withColumns({c: F.concat(_mark(), F.col(c)) for c in IDS[name]}).select(*rows.columns)

    return Timetable(*(enlarge(name) for name in IDS))


def write_workload(events: DataFrame, tt: Timetable, out_dir: str, copies: int) -> None:
    """Store the enlarged timetable and capture log as ``<out_dir>/<table>.parquet``, ready for every job of the library.

    The log holds the networks' lines side by side: those of one recorded line follow each other.
    """
    larger = enlarged_timetable(tt, copies)
    for name in IDS:
        getattr(larger, name).write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
    enlarged_events(events, copies).select(
        (F.col("seq") * copies + F.col("copy")).alias("line_id"), F.lit("workload").alias("capture_file"),
        log_line().alias("line")).write.mode("errorifexists").parquet(f"{out_dir}/capture_log.parquet")
