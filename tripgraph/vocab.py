"""Vocabulary of the transit graph: namespace, predicate names and column layouts.

The namespace is a parameter everywhere; ``DEFAULT_NS`` is only the default.
"""

from __future__ import annotations

DEFAULT_NS = "http://transit.example.org/kb/"

# Predicate local names of the timetable graph (static side).
HAS_NAME = "hasName"
HAS_TYPE = "hasType"
IS_ON_ROUTE = "isonRoute"
HAS_DIRECTION = "hasDirection"
IS_ACCESSIBLE = "isAccessible"
HAS_STT = "hasStt"
AT_STOP = "atStop"
HAS_ARRTIME = "hasArrtime"
HAS_DEPTIME = "hasDeptime"
IS_SEQ = "isSeq"

# Predicate local names of the realtime stream.
HAS_DELAY = "hasDelay"
HAS_ARRIVED = "hasArrived"
HAS_OCCUPANCY = "hasOccupancy"

# Named graph of the timetable's first edition: <ns><ORIGINAL>; the current one is <ns>.
ORIGINAL = "original"

# Entity kinds used in IRIs: <ns><kind>/<id>.
STOP = "stop"
ROUTE = "route"
TRIP = "trip"
STOPTIME = "stoptime"

XSD_INTEGER = "http://www.w3.org/2001/XMLSchema#integer"

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "o_num"]
EVENT_COLUMNS = ["seq", "ts", "s", "p", "o", "o_kind", "o_num"]


def iri(ns: str, name: str) -> str:
    """Full IRI of a predicate or entity kind prefix."""
    return ns + name
