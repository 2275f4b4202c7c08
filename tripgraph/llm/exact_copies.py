"""Groups of equal texts, found by looking at more and more of a text while it still has company.

Texts of different lengths differ, and so do texts of one length that begin differently. Only those that
are left after both tests are hashed in full. No text is ever shuffled: what travels are lengths and
hashes, and each test hands on a *sieve*, a bitmap of fixed size that tells which texts may have an
equal. If a sieve lets a text through by mistake, that costs one hash and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.groups import with_group_totals
from tripgraph.session import materialize

_SLOTS = 1 << 18  # of 64 bits each: the size of a sieve, whatever it is made from
_BEGINNING = 64  # characters that the second test looks at


def _slot(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(_SLOTS))


def _bit(*key: str) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(*key), 32), F.lit(64)).cast("int")


def _sieve(rows: DataFrame, *key: str) -> DataFrame:
    """Bitmap of the values of ``key`` that more than one of ``rows`` has."""
    several = rows.groupBy(*key).agg(F.count("*").alias("times")).filter("times > 1")
    return several.select(_slot(*key).alias("slot"), _bit(*key).alias("bit")).groupBy("slot").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))


def _sift(rows: DataFrame, sieve: DataFrame, *key: str) -> DataFrame:
    """``rows`` with ``company``: whether another row may have the same ``key``."""
    marked = rows.withColumn("slot", _slot(*key)).join(F.broadcast(sieve), "slot", "left")  # _SLOTS rows at most
    return marked.withColumn("company", F.coalesce(F.getbit("bits", _bit(*key)) == 1, F.lit(False))).drop("slot", "bits")


def group_copies(docs: DataFrame, identity: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (by default ``identity``) of every row of ``docs``, and its group of equal texts:
    ``keep_id``, the largest identity among them, ``group_size``, and ``kept``, true for the row of that identity.

    A null text equals an empty one. Rows that repeat an identity and its text count as copies and are
    all marked as kept. A null identity stands aside unless the whole group has none.
    """
    keep = keep or [identity]
    content = F.coalesce(docs[text], F.lit(""))
    measured = [F.octet_length(content).alias("_length"), F.xxhash64(F.substring(content, 1, _BEGINNING)).alias("_beginning")]
    beginnings = materialize(docs.select(*measured), "beginnings")  # one scan serves both tests
    alike = _sift(beginnings, _sieve(beginnings, "_length"), "_length").filter("company")
    sieve = materialize(_sieve(alike, "_length", "_beginning"), "sieve")

    named = docs.select(F.struct(*keep).alias("_row"), docs[identity].alias("_id"), content.alias("_text"), *measured)
    hashed = materialize(_sift(named, sieve, "_length", "_beginning").select(
        "_row", "_id", F.when(F.col("company"), F.sha2("_text", 256)).alias("_content")), "contents")
    grouped = with_group_totals(hashed.filter("_content is not null"), F.col("_content"), F.col("_id"),
                                keep_id=(F.max("_id"), F.max), group_size=(F.count("*"), F.sum))
    alone = hashed.filter("_content is null").withColumn("keep_id", F.col("_id")).withColumn("group_size", F.lit(1).cast("long"))
    return grouped.unionByName(alone).select("_row.*", "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: that of the largest identity. Of rows that
    repeat both their identity and their text, one stays."""
    keyed = docs.withColumn("_key", F.struct(docs[identity], F.xxhash64(F.coalesce(docs[text], F.lit("")))))
    kept = group_copies(keyed, identity, text, ["_key"]).filter("kept").select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
