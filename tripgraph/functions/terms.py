"""Column expressions for terms, literals and clock values.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it stays
inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgraph import vocab

ColumnOrName = Column | str

# An integer object: optional minus sign and 1 to 18 ASCII digits (always fits a long).
INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"
# Epoch seconds as written in capture logs: digits, optionally '.' and more digits.
EPOCH_TEXT_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# Seconds up to this many fit a timestamp, which counts microseconds in a long.
LAST_SECOND = 9_223_372_036_853
# GTFS clock value H:MM:SS (hours may pass 24).
CLOCK_PATTERN = r"^([0-9]+):([0-9]{2}):([0-9]{2})\z"
# One JSON string token (RFC 8259): no raw control characters, only valid escapes. Runs of plain
# characters are taken whole and nothing is taken back, so a long string needs no deep stack.
_JSON_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1F]*+)*+"'
_JSON_WS = r"[ \t\n\r]*"
# A JSON array of exactly three strings, white space allowed between tokens.
TRIPLE_MESSAGE_PATTERN = (
    "^" + _JSON_WS + r"\[" + _JSON_WS + _JSON_STRING + _JSON_WS + "," + _JSON_WS + _JSON_STRING
    + _JSON_WS + "," + _JSON_WS + _JSON_STRING + _JSON_WS + r"\]" + _JSON_WS + r"\z"
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: ColumnOrName) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def entity_iri(ns: str, kind: str, *keys: ColumnOrName, separator: str = "_") -> Column:
    """IRI of an entity: ``<ns><kind>/<key1><sep><key2>...``; NULL if any key is NULL."""
    parts = [_col(k).cast("string") for k in keys]
    if len(parts) == 1:
        key = parts[0]
    else:
        key = F.when(
            F.greatest(*[p.isNull().cast("int") for p in parts]) == 0,
            F.concat_ws(separator, *parts),
        )
    return F.concat(F.lit(ns + kind + "/"), key)


def stoptime_iri(ns: str, trip_id: ColumnOrName, sequence: ColumnOrName, separator: str = "_") -> Column:
    """Stop-time IRI, the only key shared by the stream and the timetable graph."""
    return entity_iri(ns, vocab.STOPTIME, trip_id, sequence, separator=separator)


def object_kind(o: ColumnOrName) -> Column:
    """``iri``, ``integer`` or ``string`` for the lexical form of an object."""
    o = _col(o)
    return (
        F.when(o.startswith("http://") | o.startswith("https://"), F.lit("iri"))
        .when(o.rlike(INTEGER_PATTERN), F.lit("integer"))
        .otherwise(F.lit("string"))
    )


def object_number(o: ColumnOrName) -> Column:
    """Integer value of an object whose lexical form is an integer, else NULL."""
    o = _col(o)
    return F.when(o.rlike(INTEGER_PATTERN), o.try_cast("long"))


def short_term(c: ColumnOrName) -> Column:
    """Last two '/'-separated parts joined: ``.../stoptime/12_3`` -> ``stoptime12_3``; ``45`` stays."""
    return F.replace(F.substring_index(_col(c), "/", -2), F.lit("/"), F.lit(""))


def local_name(c: ColumnOrName) -> Column:
    """Predicate local name: what follows the last '/', then the last ':'."""
    return F.substring_index(F.substring_index(_col(c), "/", -1), ":", -1)


def typed_literal_value(c: ColumnOrName) -> Column:
    """Lexical value of ``"x"^^<XMLSchema IRI>`` (angle brackets optional), else NULL."""
    return F.regexp_extract(_col(c), r'^"(.*)"\^\^<?http://www\.w3\.org/2001/XMLSchema#[A-Za-z]+>?$', 1)


def is_typed_literal(c: ColumnOrName) -> Column:
    return _col(c).rlike(r'^".*"\^\^<?http://www\.w3\.org/2001/XMLSchema#[A-Za-z]+>?$')


def shorten_piece(c: ColumnOrName) -> Column:
    """Result-file piece to its short form: typed literal to its value, else ``short_term``."""
    c = _col(c)
    return F.when(is_typed_literal(c), typed_literal_value(c)).otherwise(short_term(c))


def service_seconds(c: ColumnOrName) -> Column:
    """Trimmed ``H:MM:SS`` to seconds into the service day (may pass 86,400); NULL otherwise."""
    t = trim_ws(c)
    ok = t.rlike(CLOCK_PATTERN)
    h = F.regexp_extract(t, CLOCK_PATTERN, 1).try_cast("long")
    m = F.regexp_extract(t, CLOCK_PATTERN, 2).try_cast("long")
    s = F.regexp_extract(t, CLOCK_PATTERN, 3).try_cast("long")
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), m * 60), s)
    return F.when(ok, total)


def epoch_seconds(c: ColumnOrName) -> Column:
    """Epoch seconds to a timestamp; NULL for a number beyond what a timestamp holds."""
    c = _col(c)
    return F.when(c.between(-LAST_SECOND, LAST_SECOND), F.timestamp_seconds(c))


def up_to(bound: int) -> str:
    """Pattern of the numbers from 0 to ``bound``, with any leading zeros."""
    digits = str(bound)
    lower = [f"{digits[:i]}[0-{int(d) - 1}][0-9]{{{len(digits) - i - 1}}}" for i, d in enumerate(digits) if d > "0"]
    return f"0*+(?:[0-9]{{0,{len(digits) - 1}}}(?![0-9])|{'|'.join([*lower, digits])})"


def epoch_text_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch seconds text (``123`` or ``123.4567891``) to a UTC timestamp, truncated to the microsecond.

    Returns NULL for text that is not digits with an optional fraction, or that overflows.
    """
    t = _col(c)
    whole = F.regexp_extract(t, EPOCH_TEXT_PATTERN, 0)
    int_part = F.substring_index(whole, ".", 1).try_cast("long")
    frac = F.when(F.instr(whole, ".") > 0, F.substring_index(whole, ".", -1)).otherwise(F.lit(""))
    frac_micros = F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long")
    micros = F.try_add(F.try_multiply(int_part, F.lit(1_000_000)), frac_micros)
    return F.when(t.rlike(EPOCH_TEXT_PATTERN), F.timestamp_micros(micros))


def timestamp_to_epoch_text(c: ColumnOrName) -> Column:
    """Timestamp to epoch seconds text: plain digits on whole seconds, else six fraction digits."""
    micros = F.unix_micros(_col(c))
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    frac = F.pmod(micros, F.lit(1_000_000))
    return F.when(frac == 0, secs.cast("string")).otherwise(
        F.concat(secs.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    )


def encode_triple(s: ColumnOrName, p: ColumnOrName, o: ColumnOrName) -> Column:
    """Compact JSON array ``["s","p","o"]``; quotes, backslashes and control characters escaped."""
    return F.to_json(F.array(_col(s), _col(p), _col(o)))


def is_triple_message(value: ColumnOrName) -> Column:
    """True when the text is a JSON array of exactly three JSON strings."""
    return _col(value).rlike(TRIPLE_MESSAGE_PATTERN)


def decode_triple(value: ColumnOrName) -> Column:
    """``array<string>`` of a JSON triple message; callers check ``is_triple_message`` first."""
    return F.from_json(_col(value), "array<string>")


def window_floor(ts: ColumnOrName, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts`` (half-open)."""
    width = int(seconds * 1_000_000)
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
