"""Capture logs: raw ``<epoch> <s> <p> <o>`` lines to typed events, with a rejects table.

A line is split on each single space. Four fields make a timed event when the first
is epoch seconds; three fields make an untimed event. Everything else is quarantined
with a reason, so one bad line never stops a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.functions import terms

CAPTURE_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("capture_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

EVENT_SCHEMA = "seq bigint, ts timestamp, s string, p string, o string, o_kind string, o_num bigint"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_TIME = "bad_time"
REASON_EMPTY_FIELD = "empty_field"


def read_capture_table(spark: SparkSession, path: str) -> DataFrame:
    """Capture lines stored as a table (``line_id``, ``capture_file``, ``line``)."""
    return spark.read.schema(CAPTURE_LOG_SCHEMA).parquet(path)


def read_capture_text(spark: SparkSession, path: str) -> DataFrame:
    """Capture lines from text files; ``line_id`` follows file name, then position in file.

    Lines are ordered by file, split start and position within the split; the dense
    numbering is distributed (see ``operators.ordering``).
    """
    from tripgraph.operators.ordering import dense_index

    raw = (
        spark.read.text(path)
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("capture_file"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_order"))
    )
    numbered = dense_index(raw, ["capture_file", "_block", "_order"], "line_id", start=1)
    return numbered.select("line_id", "capture_file", "line")


# Epoch seconds that a timestamp can hold, with any fraction.
_TIME = r"(?=[0-9])" + terms.up_to(terms.LAST_SECOND) + r"(?:\.[0-9]+)?"
# A valid line: three non-empty fields, optionally led by epoch seconds. One regex decides validity,
# so filtering never re-splits the line.
VALID_LINE = r"^(?:" + _TIME + r" )?[^ ]+ [^ ]+ [^ ]+\z"
# A valid line that carries its time (four fields).
TIMED_LINE = "^" + _TIME + r" [^ ]+ [^ ]+ [^ ]+\z"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid event line, else why the line is rejected."""
    fields = F.split(F.col("line"), " ", -1)
    n = F.size(fields)
    reason = (
        F.when(F.col("line").rlike(VALID_LINE), F.lit(None).cast("string"))
        .when(~n.isin(3, 4), F.lit(REASON_FIELD_COUNT))
        .when((n == 4) & ~F.get(fields, 0).rlike("^" + _TIME + r"\z"), F.lit(REASON_BAD_TIME))
        .otherwise(F.lit(REASON_EMPTY_FIELD))
    )
    return lines.withColumn("reason", reason)


def _typed(valid: DataFrame) -> DataFrame:
    """Events of lines already known to be valid."""
    # The split is produced by a generator: filters on the parsed fields then stay above it
    # instead of being inlined below (which would split each line once per condition, inside
    # the scan task), and the line is split exactly once.
    split = valid.select("line_id", F.inline(F.array(F.struct(F.split(F.col("line"), " ", -1).alias("_f")))))
    f = F.col("_f")
    timed = F.size(f) == 4
    first = F.get(f, 0)
    int_part = F.substring_index(first, ".", 1).cast("long")
    frac = F.when(F.instr(first, ".") > 0, F.substring_index(first, ".", -1)).otherwise(F.lit(""))
    micros = int_part * F.lit(1_000_000) + F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long")
    return (
        split.select(
            F.col("line_id").alias("seq"),
            F.when(timed, F.timestamp_micros(micros)).alias("ts"),
            F.when(timed, F.get(f, 1)).otherwise(F.get(f, 0)).alias("s"),
            F.when(timed, F.get(f, 2)).otherwise(F.get(f, 1)).alias("p"),
            F.when(timed, F.get(f, 3)).otherwise(F.get(f, 2)).alias("o"),
        )
        .withColumn("o_kind", terms.object_kind("o"))
        .withColumn("o_num", terms.object_number("o"))
    )


def events_from_classified(classified: DataFrame) -> DataFrame:
    """Typed events of the valid lines of ``classify_lines``."""
    return _typed(classified.filter(F.col("reason").isNull()))


def parse_capture(lines: DataFrame) -> DataFrame:
    """Events (``seq, ts, s, p, o, o_kind, o_num``) of capture lines; untimed lines have NULL ``ts``."""
    return _typed(lines.filter(F.col("line").rlike(VALID_LINE)))


def keep_predicates(lines: DataFrame, predicates: list[str]) -> DataFrame:
    """Lines that may carry one of ``predicates`` (full IRIs), tested on the raw text.

    The predicate field always has a space on both sides, so a line whose predicate is
    one of these contains `` <iri> ``. This keeps a superset of the matching lines; the
    exact test runs after parsing. It lets the scan drop unneeded lines before anything
    is shuffled or split.
    """
    cond = None
    for iri in predicates:
        c = F.col("line").contains(f" {iri} ")
        cond = c if cond is None else cond | c
    return lines if cond is None else lines.filter(cond)


def capture_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not triples: ``line_id, line, reason`` (``field_count``, ``bad_time``, ``empty_field``)."""
    return (
        classify_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("line_id", "line", "reason")
    )


def ingest_capture(lines: DataFrame, events_path: str, rejects_path: str, mode: str = "overwrite") -> None:
    """Parse lines once and store the events table and the rejects table as Parquet.

    Each write is a narrow scan with no shuffle; the validity test is one regular expression.
    """
    parse_capture(lines).write.mode(mode).parquet(events_path)
    capture_rejects(lines).write.mode(mode).parquet(rejects_path)
