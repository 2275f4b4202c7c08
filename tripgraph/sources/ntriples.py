"""N-Triples text back into the triples table.

Lines are matched with one regular expression; the escaped literal is decoded by the
JSON reader, whose string escapes are a superset of the N-Triples ones, so decoding
stays a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph import vocab

# <subject> <predicate> object .   where object is <iri>, "literal", "literal"^^<type> or "literal"@lang
NT_LINE = r'^\s*<([^>]*)>\s+<([^>]*)>\s+(<[^>]*>|"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)\s*\.\s*$'
_LITERAL = r'^"([^"\\]*+(?:\\.[^"\\]*+)*+)"(?:\^\^<([^>]*)>|@[A-Za-z0-9-]+)?$'


def parse_ntriples(lines: DataFrame, column: str = "value") -> DataFrame:
    """Distinct triples ``s, p, o, o_kind, o_num`` of N-Triples lines; other lines are skipped."""
    line = F.col(column)
    ok = lines.filter(line.rlike(NT_LINE)).select(
        F.regexp_extract(line, NT_LINE, 1).alias("s"),
        F.regexp_extract(line, NT_LINE, 2).alias("p"),
        F.regexp_extract(line, NT_LINE, 3).alias("obj"),
    )
    is_iri = F.col("obj").startswith("<")
    body = F.regexp_extract("obj", _LITERAL, 1)
    datatype = F.regexp_extract("obj", _LITERAL, 2)
    decoded = F.get(F.from_json(F.concat(F.lit('["'), body, F.lit('"]')), "array<string>",
                                {"allowUnquotedControlChars": "true"}), 0)
    o = F.when(is_iri, F.expr("substring(obj, 2, length(obj) - 2)")).otherwise(decoded)
    kind = (F.when(is_iri, F.lit("iri"))
            .when(datatype == vocab.XSD_INTEGER, F.lit("integer"))
            .otherwise(F.lit("string")))
    return (
        ok.select("s", "p", o.alias("o"), kind.alias("o_kind"))
        .filter(F.col("o").isNotNull())
        .withColumn("o_num", F.when(F.col("o_kind") == "integer", F.col("o").try_cast("long")))
        .distinct()
    )


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """Load a static graph from N-Triples text files."""
    return parse_ntriples(spark.read.text(path))


# ---------------------------------------------------------------- Turtle and RDF/XML as written by sinks.export

_OBJECT = r'(?:<[^>]*>|"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)'
_PAIR = r"<[^>]*> " + _OBJECT


def parse_turtle_statements(lines: DataFrame, column: str = "value") -> DataFrame:
    """Triples of Turtle statements ``<S> <P1> O1 ; <P2> O2 .`` with full IRIs (one subject per line)."""
    line = F.col(column)
    subject = F.regexp_extract(line, r"^\s*<([^>]*)>", 1)
    rest = F.regexp_replace(line, r"^\s*<[^>]*>\s*", "")
    pairs = lines.filter(line.rlike(r"^\s*<[^>]*>\s")).select(
        subject.alias("s"), F.explode(F.regexp_extract_all(rest, F.lit(_PAIR), 0)).alias("pair"))
    nt = pairs.select(F.concat(F.lit("<"), F.col("s"), F.lit("> "), F.col("pair"), F.lit(" .")).alias("value"))
    return parse_ntriples(nt)


def read_turtle(spark: SparkSession, path: str) -> DataFrame:
    return parse_turtle_statements(spark.read.text(path))


def _xml_unescape(c):
    out = F.replace(c, F.lit("&lt;"), F.lit("<"))
    out = F.replace(out, F.lit("&gt;"), F.lit(">"))
    out = F.replace(out, F.lit("&quot;"), F.lit('"'))
    out = F.replace(out, F.lit("&#13;"), F.lit("\r"))
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


_DESCRIPTION = r'(?s)<rdf:Description rdf:about="([^"]*)">(.*?)</rdf:Description>'
_PROPERTY = (r'(?s)<(\w+):(\w+)(?: rdf:resource="([^"]*)"/>| rdf:datatype="([^"]*)">(.*?)</\1:\2>|>(.*?)</\1:\2>)')
# The opening of a property up to its '>' or '/>': name and, if any, its one attribute.
_OPENING = r'^<\w+:\w+(?: rdf:\w+="[^"]*")?'


def parse_rdfxml_documents(docs: DataFrame, column: str = "value") -> DataFrame:
    """Triples of flat RDF/XML documents (one ``rdf:Description`` per subject, one prefix for predicates).

    Each document is one row (``wholetext``), bounded in size by the writer's bucketing.
    """
    doc = F.col(column)
    # Take everything needed from the document before exploding it, so the generated rows
    # do not each carry a copy of the whole document.
    split = docs.select(
        F.regexp_extract(doc, r'xmlns:(?!rdf=)(\w+)="([^"]*)"', 2).alias("ns_iri"),
        F.regexp_extract_all(doc, F.lit(_DESCRIPTION), 0).alias("ds"))
    # What many rows need of a description or property is a generator's output, so it is worked out once for them.
    described = split.select("ns_iri", F.explode("ds").alias("d")).select("ns_iri", F.inline(F.array(F.struct(
        _xml_unescape(F.regexp_extract("d", _DESCRIPTION, 1)).alias("s"),
        F.regexp_extract_all(F.regexp_extract("d", _DESCRIPTION, 2), F.lit(_PROPERTY), 0).alias("found")))))
    props = described.select("ns_iri", "s", F.explode("found").alias("prop")).select(
        "ns_iri", "s", "prop", F.inline(F.array(F.struct(F.regexp_extract("prop", _OPENING, 0).alias("opening")))))
    tag = F.substring_index(F.substring("opening", 2, 1 << 30), " ", 1)
    name = F.substring_index(tag, ":", -1)
    attribute = F.substring_index(F.substring_index("opening", '"', 2), '"', -1)
    n = F.length("opening")
    text = F.substring(F.col("prop"), n + 2, F.length("prop") - n - F.length(tag) - 4)  # without '>' and '</tag>'
    is_iri = F.col("opening").contains(" rdf:resource=")
    is_typed = F.col("opening").contains(" rdf:datatype=")
    o = _xml_unescape(F.when(is_iri, attribute).otherwise(text))
    kind = (F.when(is_iri, F.lit("iri")).when(is_typed & (attribute == vocab.XSD_INTEGER), F.lit("integer"))
            .otherwise(F.lit("string")))
    return (
        props.select("s", F.concat("ns_iri", name).alias("p"), o.alias("o"), kind.alias("o_kind"))
        .withColumn("o_num", F.when(F.col("o_kind") == "integer", F.col("o").try_cast("long")))
        .distinct()
    )


def read_rdfxml(spark: SparkSession, path: str) -> DataFrame:
    """Load RDF/XML documents written by ``sinks.export.write_documents`` (one file per document)."""
    return parse_rdfxml_documents(spark.read.text(path, wholetext=True))
