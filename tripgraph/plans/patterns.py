"""Triple patterns over DataFrames, for writing new graph queries.

A pattern is ``(s, p, o)`` where each term is a constant (an IRI or a literal's lexical
form) or a variable written ``?name``. ``match`` turns one pattern into a DataFrame with
one column per variable (plus ``window_start`` when the input is windowed); ``match_all``
joins patterns on the variables they share, always taking next a pattern that shares a
variable with those already joined, so no step is a Cartesian product.

Example — delays with their stop, as a graph pattern::

    delays = match(window_triples, "?st", NS + "hasDelay", "?delay")
    stops = match(graph, "?st", NS + "atStop", "?stop")
    match_all(delays, stops)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = "window_start"


def _is_var(term: str | None) -> bool:
    return term is not None and term.startswith("?")


def match(triples: DataFrame, s: str | None, p: str | None, o: str | None, graph: str | None = None) -> DataFrame:
    """Rows of ``triples`` matching the pattern; variables become columns named without ``?``.

    ``None`` is an anonymous variable. Variables bind lexical forms; compare integers with
    ``functions.terms.object_number(col)``. ``graph`` keeps only rows of that named graph, by
    way of the input's ``graph`` column; without such a column it is an error.
    """
    df = triples
    if graph is not None:
        if "graph" not in df.columns:
            raise ValueError(f"the triples have no column that names their graph, so {graph!r} can't be told apart")
        df = df.filter(F.col("graph") == graph)
    cols = [F.col(WINDOW)] if WINDOW in df.columns else []
    seen: dict[str, str] = {}
    for term, col in ((s, "s"), (p, "p"), (o, "o")):
        if term is None:
            continue
        if not _is_var(term):
            df = df.filter(F.col(col) == term)
            continue
        name = term[1:]
        if name in seen:
            df = df.filter(F.col(col) == F.col(seen[name]))
            continue
        seen[name] = col
        cols.append(F.col(col).alias(name))
    return df.select(*cols)


def _shared(a: DataFrame, b: DataFrame) -> list[str]:
    return [c for c in a.columns if c in b.columns]


def match_all(*patterns: DataFrame) -> DataFrame:
    """Natural join of patterns on shared variables (and the window, when both have one).

    Patterns are taken in order, except that a pattern sharing no variable with the joined
    ones is deferred until one does; if none ever does, that is an error rather than a
    silent Cartesian product.
    """
    if not patterns:
        raise ValueError("match_all needs at least one pattern")
    joined, rest = patterns[0], list(patterns[1:])
    while rest:
        pick = next((i for i, p in enumerate(rest) if [c for c in _shared(joined, p) if c != WINDOW]), None)
        if pick is None:
            raise ValueError("patterns share no variable; refusing a Cartesian product")
        nxt = rest.pop(pick)
        joined = joined.join(nxt, _shared(joined, nxt), "inner")
    return joined


def optional(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left outer join on shared variables: unmatched rows keep NULL bindings."""
    return left.join(right, _shared(left, right), "left")


def exists(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right`` (semi-join), each once."""
    return left.join(right.select(*_shared(left, right)), _shared(left, right), "left_semi")


def without(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (anti-join: negation as failure)."""
    return left.join(right.select(*_shared(left, right)), _shared(left, right), "left_anti")


def union(left: DataFrame, right: DataFrame, distinct: bool = False) -> DataFrame:
    """Bag union of two patterns (missing variables NULL); ``distinct`` makes it a set."""
    out = left.unionByName(right, allowMissingColumns=True)
    return out.distinct() if distinct else out


def graph_difference(dataset: DataFrame, one: str, other: str) -> DataFrame:
    """``graph, s, p, o`` of the triples that only one of two named graphs holds."""
    both = union(*(match(dataset, "?s", "?p", "?o", graph=name).withColumn("graph", F.lit(name)) for name in (one, other)))
    return both.groupBy("s", "p", "o").agg(F.min("graph").alias("graph"), F.count_distinct("graph").alias("_n")).filter(
        F.col("_n") == 1).select("graph", "s", "p", "o")
