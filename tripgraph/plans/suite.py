"""The windowed graph-pattern queries, as DataFrame transforms.

Every function takes *window triples* — distinct ``(window_start, s, p, o)`` rows with
``o_kind`` and ``o_num``, as ``operators.windows.window_triples`` builds them — plus the
static tables it needs, and returns one DataFrame. The same functions serve batch jobs
and the streaming runner, which hands them whole closed windows.

Joins always pair rows on a real key (stop time, trip or stop) together with the
window, never on the window alone, so no query degenerates into all pairs of a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph import vocab
from tripgraph.functions import terms
from tripgraph.operators.ordering import rank_within
from tripgraph.operators.partitioning import hashed
from tripgraph.plans.patterns import match, match_all, optional

NS = vocab.DEFAULT_NS


# ---------------------------------------------------------------- pattern matches

def delays(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Window delays: ``hasDelay`` triples with an integer object."""
    return wt.filter((F.col("p") == ns + vocab.HAS_DELAY) & (F.col("o_kind") == "integer"))


def arrivals(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Window arrivals: ``hasArrived`` triples with an integer object."""
    return wt.filter((F.col("p") == ns + vocab.HAS_ARRIVED) & (F.col("o_kind") == "integer"))


# ---------------------------------------------------------------- projections and filters

def arrivals_in_window(wt: DataFrame, ns: str = NS) -> DataFrame:
    return arrivals(wt, ns).select("window_start", F.col("s").alias("stoptime"), F.col("o_num").alias("arrival"))


def large_delays(wt: DataFrame, ns: str = NS, threshold: int = 30, inclusive: bool = False) -> DataFrame:
    keep = F.col("o_num") >= threshold if inclusive else F.col("o_num") > threshold
    return delays(wt, ns).filter(keep).select(
        "window_start", F.col("s").alias("stoptime"), F.col("o_num").alias("delay"))


def delays_and_arrivals(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Bag union of delays and arrivals as ``(stoptime, value)``.

    A window triple is either a delay or an arrival, so the union is one filter over the
    window triples: one pass, no second branch over the same input.
    """
    both = wt.filter(F.col("p").isin(ns + vocab.HAS_DELAY, ns + vocab.HAS_ARRIVED) & (F.col("o_kind") == "integer"))
    return both.select("window_start", F.col("s").alias("stoptime"), F.col("o_num").alias("value"))


def delays_and_arrivals_distinct(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Set union of delays and arrivals as ``(stoptime, value)``."""
    return delays_and_arrivals(wt, ns).dropDuplicates(["window_start", "stoptime", "value"])


def delay_minutes(wt: DataFrame, ns: str = NS, integer: bool = True) -> DataFrame:
    """Delay in minutes, truncated toward zero (``integer=False`` gives the exact quotient)."""
    mins = F.expr("o_num div 60") if integer else F.col("o_num") / F.lit(60.0)
    return delays(wt, ns).select("window_start", F.col("s").alias("stoptime"), mins.alias("delay_min"))


# ---------------------------------------------------------------- joins inside a window

def _window_delays(wt: DataFrame, ns: str) -> DataFrame:
    return delays(wt, ns).select("window_start", "s", F.col("o_num").alias("delay"))


def _window_arrivals(wt: DataFrame, ns: str) -> DataFrame:
    return arrivals(wt, ns).select("window_start", "s", F.col("o_num").alias("arrival"))


def delays_with_arrival(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Each delay with every arrival of its stop time in its window; NULL when there is none."""
    return (
        _window_delays(wt, ns)
        .join(_window_arrivals(wt, ns), ["window_start", "s"], "left")
        .select("window_start", F.col("s").alias("stoptime"), "delay", "arrival")
    )


def delays_having_arrival(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Delays whose stop time also has an arrival in the window, each once (semi-join)."""
    return (
        _window_delays(wt, ns)
        .join(_window_arrivals(wt, ns).select("window_start", "s"), ["window_start", "s"], "left_semi")
        .select("window_start", F.col("s").alias("stoptime"), "delay")
    )


def delays_without_arrival(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Delays whose stop time has no arrival in the window (anti-join: negation as failure)."""
    return (
        _window_delays(wt, ns)
        .join(_window_arrivals(wt, ns).select("window_start", "s"), ["window_start", "s"], "left_anti")
        .select("window_start", F.col("s").alias("stoptime"), "delay")
    )


def delays_with_stop(wt: DataFrame, lookup: DataFrame, ns: str = NS) -> DataFrame:
    """Delays with their planned stop; delays of unknown stop times are dropped."""
    return (
        _window_delays(wt, ns)
        .join(lookup.select(F.col("stoptime").alias("s"), "stop"), "s", "inner")
        .select("window_start", F.col("s").alias("stoptime"), "stop", "delay")
    )


def delays_with_optional_stop(wt: DataFrame, lookup: DataFrame, ns: str = NS) -> DataFrame:
    """Delays with their planned stop, or NULL when the stop time is unknown."""
    return (
        _window_delays(wt, ns)
        .join(lookup.select(F.col("stoptime").alias("s"), "stop"), "s", "left")
        .select("window_start", F.col("s").alias("stoptime"), "stop", "delay")
    )


# ---------------------------------------------------------------- aggregates per window

def delay_report_count(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Distinct delay triples per window; windows without delays give no row."""
    return delays(wt, ns).groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))


def delayed_stoptime_count(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Distinct delayed stop times per window, as a two-level count (valid on streams too)."""
    return (
        delays(wt, ns).groupBy("window_start", "s").agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))
    )


def max_delay(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Largest delay per window, compared as numbers."""
    return delays(wt, ns).groupBy("window_start").agg(F.max("o_num").alias("max_delay"))


def delays_in_order(wt: DataFrame, ns: str = NS, descending: bool = False) -> DataFrame:
    """Delays of each window numbered by value (ascending by default), ties by stop time.

    Positions come from one balanced sort over all windows (``rank_within``), so a window
    holding a large share of the reports is not ranked by a single task.
    """
    value = F.col("o_num").desc() if descending else F.col("o_num").asc()
    ranked = rank_within(delays(wt, ns).select("window_start", "s", "o", "o_num"), ["window_start"],
                         [value, F.col("s").asc(), F.col("o").asc()], "position")
    return ranked.select("window_start", "position", F.col("s").alias("stoptime"), F.col("o_num").alias("delay"))


def delay_rank_slots(wt: DataFrame, ns: str = NS) -> DataFrame:
    """Slots 1..N per window, largest delay first, ties by stop time."""
    ranked = rank_within(delays(wt, ns).select("window_start", "s", "o", "o_num"), ["window_start"],
                         [F.col("o_num").desc(), F.col("s").asc(), F.col("o").asc()], "slot")
    return ranked.select("window_start", "slot", F.col("s").alias("stoptime"), F.col("o_num").alias("delay"))


# ---------------------------------------------------------------- graph patterns with the timetable

def stop_time_profile(index: DataFrame, named: DataFrame) -> DataFrame:
    """Stop times at named stops: ``stoptime, trip, seq, stop, stop_name, arrival_secs``.

    This is the static side shared by the multi-pattern queries, joined once.
    """
    return index.join(named, "stop", "inner").select(
        "stoptime", "trip", "seq", "stop", "stop_name", "arrival_secs")


def delayed_trips_at_stops(wt: DataFrame, profile: DataFrame, ns: str = NS) -> DataFrame:
    """Distinct ``(window, trip)`` with a delay report at a named stop."""
    return (
        _window_delays(wt, ns)
        .join(profile.select(F.col("stoptime").alias("s"), "trip"), "s", "inner")
        .select("window_start", "trip").dropDuplicates(["window_start", "trip"])
    )


def trips_making_up_time(wt: DataFrame, profile: DataFrame, ns: str = NS) -> DataFrame:
    """Consecutive stops of one trip where the later stop reports a smaller delay.

    Each delay is first tied to its trip and sequence, then the self-join is an equi-join
    on ``(window, trip, seq + 1)`` with the delay comparison as a residual filter.
    """
    d = _window_delays(wt, ns).join(
        profile.select(F.col("stoptime").alias("s"), "trip", "seq", "stop_name"), "s", "inner")
    a = d.select("window_start", "trip", "seq", "stop_name", "delay")
    b = d.select(F.col("window_start").alias("b_w"), F.col("trip").alias("b_trip"),
                 F.col("seq").alias("next_seq"), F.col("stop_name").alias("next_stop_name"),
                 F.col("delay").alias("next_delay"))
    cond = ((a.window_start == b.b_w) & (a.trip == b.b_trip) & (b.next_seq == a.seq + 1)
            & (b.next_delay < a.delay))
    return a.join(b, cond, "inner").select(
        "window_start", "stop_name", "delay", "next_stop_name", "next_delay", "seq", "next_seq")


def late_arrivals(wt: DataFrame, profile: DataFrame, ns: str = NS, slack: int = 1000) -> DataFrame:
    """Arrivals with ``arrival > planned + slack``, comparing the reported value as written."""
    return (
        _window_arrivals(wt, ns)
        .join(profile.filter(F.col("arrival_secs").isNotNull())
              .select(F.col("stoptime").alias("s"), "stop_name", F.col("arrival_secs").alias("planned")), "s")
        .filter(F.col("arrival") > F.col("planned") + slack)
        .select("window_start", "stop_name", "arrival", "planned")
    )


_DAY_MICROS = 86_400 * 1_000_000


def _local_midnight(day: Column, zone: str) -> Column:
    """Epoch seconds of local midnight of ``day`` in ``zone`` (the day as raw wall-clock micros)."""
    wall = F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_DAY_MICROS))
    return F.unix_seconds(F.to_utc_timestamp(wall, zone))


def service_day_seconds(arrival: Column, planned: Column, zone: str) -> Column:
    """Arrival epoch seconds to seconds into the service day nearest its planned time.

    Candidates are the arrival's local date in ``zone`` and the days either side; the
    one whose midnight puts the arrival closest to ``planned`` wins, ties to the earlier.
    Dates are taken from raw microseconds, so the session's time zone plays no part.
    """
    local_wall = F.from_utc_timestamp(terms.epoch_seconds(arrival), zone)
    local_day = F.date_from_unix_date(F.floor(F.unix_micros(local_wall) / F.lit(_DAY_MICROS)).cast("int"))
    mids = [_local_midnight(F.date_add(local_day, k), zone) for k in (-1, 0, 1)]
    errs = [F.abs(arrival - m - planned) for m in mids]
    best = (F.when((errs[0] <= errs[1]) & (errs[0] <= errs[2]), mids[0])
            .when(errs[1] <= errs[2], mids[1]).otherwise(mids[2]))
    return arrival - best


def late_arrivals_service_day(wt: DataFrame, profile: DataFrame, ns: str = NS, zone: str = "America/Chicago",
                              slack: int = 1000) -> DataFrame:
    """Arrivals more than ``slack`` seconds after plan, the arrival taken as seconds into its service day."""
    return (
        _window_arrivals(wt, ns)
        .join(profile.filter(F.col("arrival_secs").isNotNull())
              .select(F.col("stoptime").alias("s"), "stop_name", F.col("arrival_secs").alias("planned")), "s")
        .withColumn("arrival_secs", service_day_seconds(F.col("arrival"), F.col("planned"), zone))
        .filter(F.col("arrival_secs") > F.col("planned") + slack)
        .select("window_start", "stop_name", "arrival_secs", "planned")
    )


def transfer_opportunities(wt: DataFrame, profile: DataFrame, ns: str = NS, max_gap: int = 500,
                           share: int = 1000) -> DataFrame:
    """Ordered pairs of arrivals of different stop times at one named stop with ``0 < a2 - a1 < max_gap``.

    A band join: each arrival falls in bucket ``value div max_gap``; the earlier side is
    offered to its own and the next bucket, so each qualifying pair meets exactly once.
    Most arrivals are alone at their stop in a window and are left out first. Where a stop has more than
    ``share`` in a window, they are dealt over parts: each earlier side is in one, each later side is offered to all.
    """
    x = _window_arrivals(wt, ns).join(
        profile.select(F.col("stoptime").alias("s"), "stop", "stop_name"), "s", "inner")
    crowds = x.groupBy("window_start", "stop").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(
        "window_start", "stop", F.ceil(F.col("_n") / share).alias("parts"))
    x = x.join(crowds, ["window_start", "stop"])
    bucket = F.floor(F.col("arrival") / F.lit(max_gap)).cast("long")
    left = x.select("window_start", "stop", "stop_name", F.col("s").alias("s1"), F.col("arrival").alias("arrival1"),
                    F.pmod(F.xxhash64("s", "arrival"), F.col("parts")).alias("part"),
                    F.explode(F.array(bucket, bucket + 1)).alias("b"))
    right = x.select(F.col("window_start").alias("w2"), F.col("stop").alias("stop2"), F.col("s").alias("s2"),
                     F.col("arrival").alias("arrival2"), bucket.alias("b2"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part2"))
    cond = ((left.window_start == right.w2) & (left.stop == right.stop2) & (left.b == right.b2) & (left.part == right.part2)
            & (left.s1 != right.s2) & (right.arrival2 - left.arrival1 > 0)
            & (right.arrival2 - left.arrival1 < max_gap))
    return left.join(right, cond, "inner").select("window_start", "stop_name", "arrival1", "arrival2")


def occupancy_at_stops(wt: DataFrame, graph: DataFrame, ns: str = NS) -> DataFrame:
    """How full vehicles are, with the name of the stop they are reported at (NULL if unknown or unnamed).

    ``wt`` needs triples with objects of any kind, and ``graph`` the triples of the timetable.
    """
    names = match_all(match(graph, "?stoptime", ns + vocab.AT_STOP, "?stop"), match(graph, "?stop", ns + vocab.HAS_NAME, "?stop_name"))
    reports = match(wt, "?stoptime", ns + vocab.HAS_OCCUPANCY, "?occupancy")
    return optional(reports, names).select("window_start", "stoptime", "stop_name", "occupancy")


def stoptime_routes(index: DataFrame, trips: DataFrame, ns: str = NS) -> DataFrame:
    """Stop-time IRI to the route IRI of its trip (``hasStt`` then ``isonRoute``)."""
    routes = trips.filter(F.col("trip_id").isNotNull() & F.col("route_id").isNotNull()).select(
        "trip_id", F.concat(F.lit(ns + vocab.ROUTE + "/"), F.col("route_id")).alias("route"))
    return index.select("stoptime", "trip_id").join(routes, "trip_id", "inner").select("stoptime", "route")


def route_summary(wt: DataFrame, routes_by_stoptime: DataFrame, ns: str = NS) -> DataFrame:
    """Per window and route: distinct delay reports, distinct stop times and the largest delay.

    Reports are summed up by stop time first, so one with very many reports joins its route as one row a window.
    """
    reports = _window_delays(wt, ns).groupBy("window_start", "s").agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("delay"))
    return (
        hashed(reports, "s")
        .join(hashed(routes_by_stoptime.select(F.col("stoptime").alias("s"), "route"), "s"), "s", "inner")
        .groupBy("window_start", "route")
        .agg(F.sum("n").alias("n_reports"), F.count_distinct("s").alias("n_stoptimes"), F.max("delay").alias("max_delay"))
    )


def route_window_delay_summary(wt: DataFrame, index: DataFrame, trips: DataFrame, ns: str = NS) -> DataFrame:
    """Per window and route: distinct delay reports, distinct stop times and the largest delay."""
    return route_summary(wt, stoptime_routes(index, trips, ns), ns)


def stop_window_arrival_counts(wt: DataFrame, lookup: DataFrame, named: DataFrame, ns: str = NS) -> DataFrame:
    """Per window and stop: distinct arrival reports, with the stop's name when it has one.

    Counts are aggregated before the name is attached, so the name join sees one row per
    ``(window, stop)`` rather than one per arrival.
    """
    counts = (
        _window_arrivals(wt, ns)
        .join(lookup.select(F.col("stoptime").alias("s"), "stop"), "s", "inner")
        .groupBy("window_start", "stop").agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.join(named, "stop", "left").select("window_start", "stop", "stop_name", "n")


def approx_delayed_stoptime_count(wt: DataFrame, ns: str = NS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct delayed stop times per window (mergeable partial sketches)."""
    return delays(wt, ns).groupBy("window_start").agg(
        F.approx_count_distinct("s", rsd).cast("double").alias("n_approx"))
