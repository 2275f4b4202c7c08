"""The sixteen windowed queries over one capture, answered in the common form in which engines are compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph import vocab
from tripgraph.functions import terms
from tripgraph.operators.windows import add_window_start, window_triples
from tripgraph.session import materialize
from tripgraph.sources.timetable import Timetable
from tripgraph.streaming.runner import get_query, static_table

NS = vocab.DEFAULT_NS

# Queries 01 to 16, in this order.
NUMBERED = ["arrivals_in_window", "large_delays", "delays_and_arrivals", "delays_with_arrival", "delay_minutes",
            "delay_minutes", "delay_report_count", "delayed_stoptime_count", "max_delay", "delays_in_order",
            "delays_with_stop", "delays_with_optional_stop", "trips_making_up_time", "late_arrivals",
            "transfer_opportunities", "delayed_trips_at_stops"]

ANSWER_DDL = "query string, window_start timestamp, terms array<string>"
_IRIS = {"stoptime", "stop", "trip"}


def common_form(answers: DataFrame) -> DataFrame:
    """``window_start`` and ``terms``: the other columns as text, IRIs shortened, without the position in a window."""
    def term(name: str) -> Column:
        return terms.short_term(name) if name in _IRIS else F.col(name).cast("string")

    return answers.select("window_start", F.array(*(term(c) for c in answers.columns if c not in ("window_start", "position"))).alias("terms"))


def run_query_suite(events: DataFrame, tt: Timetable, out_dir: str, ns: str = NS) -> None:
    """Store the answers of each query in ``<out_dir>/query=<number>``.

    The events are parsed and freed of repeats once for all queries. Longer windows are made from the
    triples of one-second windows, and what queries need of the timetable is worked out once too.
    """
    second = materialize(window_triples(events, 1, [ns + vocab.HAS_DELAY, ns + vocab.HAS_ARRIVED]), "window-triples")
    windows = {1: second}
    static: dict[str | None, DataFrame | None] = {None: None}
    for number, name in enumerate(NUMBERED, start=1):
        q = get_query(name)
        if q.seconds not in windows:
            windows[q.seconds] = materialize(add_window_start(second, q.seconds, "window_start").distinct(), "window-triples")
        if q.static not in static:
            static[q.static] = materialize(static_table(q.static, tt, ns), q.static)
        common_form(q.apply(windows[q.seconds], static[q.static])).write.mode("overwrite").parquet(f"{out_dir}/query={number:02d}")
