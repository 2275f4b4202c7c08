"""Window assignment: tumbling and sliding time windows, count windows, rate windows,
anchored windows and retiming of events.

Time windows are epoch-aligned and half-open. Within one window a repeated
``(s, p, o)`` counts once (a window is a set of triples), which is what
``window_triples`` produces for the query suite.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt
from decimal import Decimal
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions import terms
from tripgraph.operators.ordering import dense_index
from tripgraph.operators.partitioning import hashed


def add_window_start(events: DataFrame, seconds: int, ts_col: str = "ts") -> DataFrame:
    """Add ``window_start``: the epoch-aligned tumbling window of ``seconds`` holding the event."""
    return events.withColumn("window_start", terms.window_floor(ts_col, seconds))


def window_triples(events: DataFrame, seconds: int, predicates: Sequence[str] | None = None,
                   integer_only: bool = True, distinct: bool = True) -> DataFrame:
    """Distinct ``(window_start, s, p, o)`` of timed events, with ``o_kind`` and ``o_num``.

    ``predicates`` (full IRIs) and ``integer_only`` filter before the de-duplication
    shuffle, so only the rows a query needs are exchanged. Repeats are few, so they are removed
    after it: a task that reads a large file would keep nearly all its rows in memory to find them.
    ``distinct=False`` keeps repeated reports (a window as a bag).
    """
    df = events.filter(F.col("ts").isNotNull())
    if predicates is not None:
        df = df.filter(F.col("p").isin(list(predicates)))
    if integer_only:
        df = df.filter(F.col("o_kind") == "integer")
    df = add_window_start(df, seconds)
    out = df.select("window_start", "s", "p", "o", "o_kind", "o_num")
    # o_kind and o_num are functions of o, so a distinct over all six columns keeps one row
    # per (window, s, p, o) while the aggregate stays a hash aggregate with no buffers.
    return hashed(out, "window_start", "s", "o_num").distinct() if distinct else out


def utc_micros(text: str) -> int:
    """Epoch microseconds of a time written ``YYYY-MM-DD HH:MM:SS[.ffffff]``, read as UTC
    (whatever the session's time zone)."""
    stamp = dt.datetime.fromisoformat(text)
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    delta = stamp - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def sliding_windows(events: DataFrame, range_seconds: int, step_seconds: int) -> DataFrame:
    """Each event once per sliding window ``[k*step, k*step + range)`` that holds it (``window_start``)."""
    w = F.window("ts", f"{range_seconds} seconds", f"{step_seconds} seconds")
    return events.filter(F.col("ts").isNotNull()).withColumn("window_start", w.start)


def count_windows(events: DataFrame, size: int, order_col: str = "seq") -> DataFrame:
    """Tumbling windows of ``size`` events in ``order_col`` order: ``window_no = k div size``."""
    if size < 1:
        raise ValueError("size must be at least 1")
    numbered = dense_index(events, [order_col], "_k", start=0)
    return numbered.withColumn("window_no", F.floor(F.col("_k") / F.lit(size)).cast("long")).drop("_k")


def rate_windows(events: DataFrame, seconds: float, delay: float, order_col: str = "seq") -> DataFrame:
    """Windows a replay at one event per ``delay`` seconds would fill: ``(k + 1) div ceil(seconds / delay)``.

    The first window is one event short, because a fixed-rate replay waits before each event.
    """
    if delay <= 0:
        raise ValueError("delay must be positive")
    per_window = math.ceil(Decimal(str(seconds)) / Decimal(str(delay)))
    numbered = dense_index(events, [order_col], "_k", start=0)
    return numbered.withColumn(
        "window_id", F.floor((F.col("_k") + 1) / F.lit(per_window)).cast("long")
    ).drop("_k")


def retime(events: DataFrame, start: str, delay: float, order_col: str = "seq") -> DataFrame:
    """Evenly spaced event times: the k-th event (from 1) in ``order_col`` order gets ``start + k * delay``."""
    if delay <= 0:
        raise ValueError("delay must be positive")
    step = int((Decimal(str(delay)) * 1_000_000).to_integral_value())
    numbered = dense_index(events, [order_col], "_k", start=1)
    start_micros = F.lit(utc_micros(start))
    return numbered.withColumn("ts", F.timestamp_micros(start_micros + F.col("_k") * F.lit(step))).drop("_k")


def shift_to(events: DataFrame, start: str, speed: float = 1.0, ts_col: str = "ts") -> DataFrame:
    """Replay times: ``start + (ts - t0) / speed`` with ``t0`` the earliest ``ts``, truncated to microseconds."""
    if speed <= 0:
        raise ValueError("speed must be positive")
    # t0 is one scalar: a distributed min, then a literal in the projection.
    t0 = events.agg(F.min(F.unix_micros(ts_col))).first()[0]
    if t0 is None:
        return events.withColumn("publish_at", F.lit(None).cast("timestamp"))
    start_micros = F.lit(utc_micros(start))
    offset = F.unix_micros(ts_col) - F.lit(t0)
    if speed == 1:
        scaled = offset
    else:
        scaled = F.floor(offset.cast("decimal(38,6)") / F.lit(Decimal(str(speed)))).cast("long")
    return events.withColumn("publish_at", F.timestamp_micros(start_micros + scaled))
