"""Operations on whole event logs: de-duplication, time order, input caps and log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph import vocab
from tripgraph.functions import terms
from tripgraph.operators.ordering import dense_index


def dedupe_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One event per ``(s, p, o)``: the earliest (NULL time last), ties to the smallest ``seq``.

    Events are shuffled before the aggregation, as repeats are few: a task that reads a large file
    would sort all its rows to find them. The key includes the object, so a stop time reported often
    spreads over many keys.
    """
    keep = keep or ["seq", "ts"]
    first = F.min(F.struct(F.col("ts").isNull().alias("_late"), F.col("ts"), F.col("seq"),
                           *[F.col(c) for c in keep if c not in ("ts", "seq")]))
    out = events.repartition("s", "p", "o").groupBy("s", "p", "o").agg(first.alias("_m"))
    return out.select(*[F.col(f"_m.{c}").alias(c) for c in keep], "s", "p", "o")


def order_positions(events: DataFrame, extra_order: list[str] | None = None) -> DataFrame:
    """Timed events numbered 1..N by time (numerically), then ``s, p, o`` in binary order, then ``extra_order``."""
    timed = events.filter(F.col("ts").isNotNull())
    return dense_index(timed, ["ts", "s", "p", "o", *(extra_order or [])], "position", start=1)


def log_line(ts: str = "ts", s: str = "s", p: str = "p", o: str = "o"):
    """Capture-log line ``<epoch seconds> <s> <p> <o>``."""
    return F.concat_ws(" ", terms.timestamp_to_epoch_text(ts), F.col(s), F.col(p), F.col(o))


def limit_at_nth_arrival(events: DataFrame, n: int, ns: str = vocab.DEFAULT_NS, order_col: str = "seq") -> DataFrame:
    """Cut the log after its n-th arrival report in input order; no cut when ``n < 1`` or too few arrivals.

    The n-th arrival is found with a top-n (``limit`` is the feature here); only its
    ``seq`` travels to the driver, as a literal for the filter.
    """
    if n < 1:
        return events
    arrivals = events.filter(F.col("p") == ns + vocab.HAS_ARRIVED).select(order_col)
    cut = arrivals.orderBy(order_col).limit(n).agg(F.count(F.lit(1)).alias("k"), F.max(order_col).alias("last")).first()
    if cut is None or cut["k"] < n:
        return events
    return events.filter(F.col(order_col) <= F.lit(cut["last"]))
