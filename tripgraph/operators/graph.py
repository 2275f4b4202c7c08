"""Timetable to graph: one row per stop time, the stop lookup, and the static triples.

Stop-time properties are resolved in a single aggregation over ``(trip_id, seq)``:
one shuffle of the stop-time rows, with the newest value (largest ``line_no``) per
property taken by ``max_by``. The graph's five stop-time triples are then generated from
that one row per stop time with ``inline``, so the triples are never shuffled again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph import vocab
from tripgraph.functions import terms
from tripgraph.session import materialize
from tripgraph.sources.timetable import Timetable, valid_stop_times

TRIPLE_DDL = "s string, p string, o string, o_kind string, o_num bigint"


def _newest(value: str) -> Column:
    """The value from the newest row (largest ``line_no``) among rows where it is not NULL."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("line_no")))


def _oldest(value: str) -> Column:
    """The value from the first row (smallest ``line_no``) among rows where it is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("line_no")))


_PROPERTIES = ["stop_id", "arrival_secs", "departure_secs"]


def stop_time_index(stop_times: DataFrame, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """One row per stop time: ``stoptime, trip_id, trip, seq, stop_id, stop, arrival_secs, departure_secs``.

    Rows whose ``stop_sequence`` is not an integer are left out; for each property the
    newest row that gives a value wins.
    """
    return _with_iris(valid_stop_times(stop_times).groupBy("trip_id", "seq").agg(
        *(_newest(c).alias(c) for c in _PROPERTIES)), ns)


def _with_iris(resolved: DataFrame, ns: str, *extra: str) -> DataFrame:
    return resolved.select(
        *extra,
        terms.stoptime_iri(ns, "trip_id", "seq").alias("stoptime"),
        "trip_id",
        terms.entity_iri(ns, vocab.TRIP, "trip_id").alias("trip"),
        "seq",
        "stop_id",
        terms.entity_iri(ns, vocab.STOP, "stop_id").alias("stop"),
        "arrival_secs",
        "departure_secs",
    )


def stop_lookup(stop_times: DataFrame, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """Stop-time IRI to stop IRI, straight from stop_times (newest row wins)."""
    return stop_time_index(stop_times, ns).select("stoptime", "stop").filter(F.col("stop").isNotNull())


def named_stops(stops: DataFrame, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """Stops that have a name: ``stop`` IRI and ``stop_name`` verbatim."""
    return stops.filter(F.col("stop_name").isNotNull() & F.col("stop_id").isNotNull()).select(
        terms.entity_iri(ns, vocab.STOP, "stop_id").alias("stop"), "stop_name"
    )


def _triple(p: str, o: Column, kind: str, ns: str) -> Column:
    """Struct ``(p, o, o_kind, o_num)`` for ``inline``; ``o`` NULL means no triple."""
    o = o.cast("string")
    num = o.try_cast("long") if kind == "integer" else F.lit(None).cast("long")
    return F.struct(F.lit(ns + p).alias("p"), o.alias("o"), F.lit(kind).alias("o_kind"), num.alias("o_num"))


def _int_code(c: str) -> Column:
    t = terms.trim_ws(c)
    return F.when(t.rlike(terms.INTEGER_PATTERN), t.try_cast("long"))


def _explode(df: DataFrame, subject: Column, triples: list[Column]) -> DataFrame:
    return (
        df.select(subject.alias("s"), F.inline(F.array(*triples)))
        .filter(F.col("s").isNotNull() & F.col("o").isNotNull())
        .select("s", "p", "o", "o_kind", "o_num")
    )


def stop_triples(stops: DataFrame, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """``hasName`` per stop."""
    return _explode(stops, terms.entity_iri(ns, vocab.STOP, "stop_id"),
                    [_triple(vocab.HAS_NAME, F.col("stop_name"), "string", ns)])


def route_triples(routes: DataFrame, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """``hasName`` (short name) and ``hasType`` (route type code) per route."""
    return _explode(routes, terms.entity_iri(ns, vocab.ROUTE, "route_id"), [
        _triple(vocab.HAS_NAME, F.col("route_short_name"), "string", ns),
        _triple(vocab.HAS_TYPE, _int_code("route_type"), "integer", ns),
    ])


def trip_triples(trips: DataFrame, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """``isonRoute``, ``hasDirection`` and ``isAccessible`` per trip; a NULL value gives no triple."""
    return _explode(trips, terms.entity_iri(ns, vocab.TRIP, "trip_id"), [
        _triple(vocab.IS_ON_ROUTE, terms.entity_iri(ns, vocab.ROUTE, "route_id"), "iri", ns),
        _triple(vocab.HAS_DIRECTION, F.col("direction_id"), "string", ns),
        _triple(vocab.IS_ACCESSIBLE, _int_code("wheelchair_accessible"), "integer", ns),
    ])


def stop_time_triples(index: DataFrame, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """``hasStt`` (trip to stop time) and ``atStop``, ``hasArrtime``, ``hasDeptime``, ``isSeq`` per stop time."""
    stt = index.select(
        F.col("trip").alias("s"), F.lit(ns + vocab.HAS_STT).alias("p"), F.col("stoptime").alias("o"),
        F.lit("iri").alias("o_kind"), F.lit(None).cast("long").alias("o_num"),
    )
    props = _explode(index, F.col("stoptime"), [
        _triple(vocab.AT_STOP, F.col("stop"), "iri", ns),
        _triple(vocab.HAS_ARRTIME, F.col("arrival_secs"), "integer", ns),
        _triple(vocab.HAS_DEPTIME, F.col("departure_secs"), "integer", ns),
        _triple(vocab.IS_SEQ, F.col("seq"), "integer", ns),
    ])
    return stt.unionByName(props)


def graph_triples(tt: Timetable, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """The static graph ``s, p, o, o_kind, o_num``: one row per distinct triple.

    Ids are unique in stops, routes and trips and stop times are resolved to one row
    per key, so the union is already distinct and needs no further shuffle.
    """
    return (
        stop_triples(tt.stops, ns)
        .unionByName(route_triples(tt.routes, ns))
        .unionByName(trip_triples(tt.trips, ns))
        .unionByName(stop_time_triples(stop_time_index(tt.stop_times, ns), ns))
    )


def named_graphs(tt: Timetable, ns: str = vocab.DEFAULT_NS) -> DataFrame:
    """Two editions of the timetable in one dataset: ``graph, s, p, o, o_kind, o_num``.

    Graph ``<ns>`` is the current edition, in which the newest row of a repeated stop time wins; in graph
    ``<ns>original`` the first one does. Both are resolved in one pass over the stop times.
    """
    both = valid_stop_times(tt.stop_times).groupBy("trip_id", "seq").agg(
        *(_newest(c).alias(c) for c in _PROPERTIES), *(_oldest(c).alias(f"first_{c}") for c in _PROPERTIES))
    editions = both.select("trip_id", "seq", F.inline(F.array(
        F.struct(F.lit(ns).alias("graph"), *_PROPERTIES),
        F.struct(F.lit(ns + vocab.ORIGINAL).alias("graph"), *(F.col(f"first_{c}").alias(c) for c in _PROPERTIES)))))
    editions = materialize(_with_iris(editions, ns, "graph"), "editions")
    unchanged = stop_triples(tt.stops, ns).unionByName(route_triples(tt.routes, ns)).unionByName(trip_triples(tt.trips, ns))
    return reduce(DataFrame.unionByName, [
        unchanged.unionByName(stop_time_triples(editions.filter(F.col("graph") == name), ns)).select(F.lit(name).alias("graph"), "*")
        for name in (ns, ns + vocab.ORIGINAL)])


def write_graph_table(triples: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store triples as Parquet partitioned by predicate local name (``predicate`` column)."""
    (triples.withColumn("predicate", terms.local_name("p"))
     .hint("rebalance", "predicate")  # a predicate with many triples is written by many tasks
     .write.mode(mode).partitionBy("predicate").parquet(path))


def resolve_stop_times(stop_times: DataFrame) -> DataFrame:
    """One row per ``(trip_id, integer stop_sequence)``: every column from the row with the largest ``line_no``."""
    newest = F.max_by(
        F.struct("stop_id", "arrival_time", "departure_time", "line_no"), F.col("line_no")
    )
    return (
        valid_stop_times(stop_times)
        .groupBy("trip_id", "seq")
        .agg(newest.alias("r"))
        .select("trip_id", F.col("seq").alias("stop_sequence"), "r.stop_id", "r.arrival_time",
                "r.departure_time", "r.line_no")
    )


def limit_trips(tt: Timetable, n: int) -> Timetable:
    """Keep the ``n`` trips with the smallest ``trip_id`` and their stop times; all stops and routes stay.

    ``n < 0`` keeps everything. Stop times of trips missing from ``trips`` are dropped.
    """
    if n < 0:
        return tt
    kept = tt.trips.filter(F.col("trip_id").isNotNull()).orderBy("trip_id").limit(n)
    keys = kept.select("trip_id")
    return Timetable(tt.stops, tt.routes, kept, tt.stop_times.join(keys, "trip_id", "left_semi"))
