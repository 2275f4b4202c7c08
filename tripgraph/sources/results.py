"""Raw result files of query engines to one comparable table.

Input rows are ``path, line_no, line`` (one per line of each file; an empty file has a
single row with NULL line). Paths are ``<run>/<engine>/query<NN>.txt`` for answer-set,
CQELS and C-SPARQL engines and ``<run>/spark/Query<NN>-<epoch ms>/<file>`` for Spark
batches, where only folders holding ``_SUCCESS`` count.

Output: ``run, engine, query, window_id, terms`` with one row per solution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.functions import terms as tf

ENGINE_OUTPUT_DDL = "path string, line_no int, line string"

FACT_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*\(([A-Za-z0-9_,\-]+)\)\.$"
SPARK_ROW_PATTERN = r"^List\((.*)\)$"
SUCCESS_MARKER = "_SUCCESS"


def read_engine_outputs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENGINE_OUTPUT_DDL).parquet(path)


def with_path_parts(outputs: DataFrame) -> DataFrame:
    """Add ``run, engine, query`` and, for Spark batches, ``folder``, ``file`` and ``batch_ms``."""
    parts = F.split("path", "/", -1)
    engine = F.get(parts, 1)
    is_spark = engine == "spark"
    return outputs.select(
        "*",
        F.get(parts, 0).alias("run"),
        engine.alias("engine"),
        F.regexp_extract(F.col("path"), r"^[^/]*/[^/]*/.*?[qQ]uery([0-9]{2})", 1).alias("query"),
        F.when(is_spark, F.get(parts, 2)).alias("folder"),
        F.when(is_spark, F.get(parts, 3)).otherwise(F.get(parts, 2)).alias("file"),
        F.when(is_spark, F.regexp_extract(F.get(parts, 2), r"-([0-9]+)$", 1).try_cast("long")).alias("batch_ms"),
    )


def _answer_set_rows(asp: DataFrame) -> DataFrame:
    """Answer-set output: the line after each ``ANSWER`` (comment lines skipped) holds the facts.

    Non-comment lines are numbered densely in file order across all files (a distributed
    sort, see ``operators.ordering``), so "the next line" is an equi-join on number + 1
    and no single task walks a whole file. An answer's window id is its rank among the
    file's ``ANSWER`` lines: the same numbering over those lines, less the file's first.
    """
    from tripgraph.operators.ordering import dense_index

    body = asp.filter(F.col("line").isNotNull() & ~F.col("line").startswith("%")).select(
        "path", "line_no", "run", "engine", "query", "line")
    numbered = dense_index(body, ["path", "line_no"], "k")
    answers = numbered.filter(F.col("line").startswith("ANSWER"))
    ranked = dense_index(answers.select("path", "line_no", "run", "engine", "query", "k"), ["path", "line_no"], "a")
    first = ranked.groupBy("path").agg(F.min("a").alias("a0"))
    following = numbered.select("path", F.col("k").alias("next_k"), F.col("line").alias("facts"))
    marked = (ranked.join(first, "path")
              .withColumn("window_id", F.col("a") - F.col("a0"))
              .withColumn("next_k", F.col("k") + 1)
              .join(following, ["path", "next_k"], "left"))
    facts = marked.select("run", "engine", "query", "window_id",
                          F.explode(F.split(F.coalesce("facts", F.lit("")), " ", -1)).alias("fact"))
    return facts.filter(F.col("fact").rlike(FACT_PATTERN)).select(
        "run", "engine", "query", "window_id",
        F.split(F.regexp_extract("fact", FACT_PATTERN, 1), ",", -1).alias("terms"),
    )


def _binding_rows(rows: DataFrame) -> DataFrame:
    """CQELS and C-SPARQL output: binding lines (those naming an IRI), tab- or space-separated."""
    lines = rows.filter(F.col("line").contains("http"))
    pieces = F.when(F.col("line").contains("\t"), F.split("line", "\t", -1)).otherwise(F.split("line", " ", -1))
    kept = F.filter(pieces, lambda x: x != "")
    return lines.select(
        "run", "engine", "query", F.lit(None).cast("long").alias("window_id"),
        F.transform(kept, tf.shorten_piece).alias("terms"),
    )


def _spark_rows(spark_out: DataFrame) -> DataFrame:
    """Spark batch folders: ``List(a, b)`` lines of folders that hold ``_SUCCESS``, numbered by batch time."""
    from tripgraph.operators.ordering import rank_within

    folders = spark_out.select("run", "query", "folder", "batch_ms").dropDuplicates(["run", "query", "folder"])
    ranked = rank_within(folders, ["run", "query"], ["batch_ms", "folder"], "window_id", start=0).select(
        "run", "query", "folder", "window_id")
    done = spark_out.filter(F.col("file") == SUCCESS_MARKER).select("run", "query", "folder").dropDuplicates()
    lines = spark_out.filter((F.col("file") != SUCCESS_MARKER) & F.col("line").rlike(SPARK_ROW_PATTERN))
    inside = F.split(F.regexp_extract("line", SPARK_ROW_PATTERN, 1), ", ", -1)
    return (
        lines.join(done, ["run", "query", "folder"], "left_semi")
        .join(ranked, ["run", "query", "folder"], "inner")
        .select("run", "engine", "query", "window_id", F.transform(inside, tf.shorten_piece).alias("terms"))
    )


def normalise(outputs: DataFrame) -> DataFrame:
    """All engines' solutions as ``run, engine, query, window_id, terms``; repeats kept."""
    parts = with_path_parts(outputs)
    asp = _answer_set_rows(parts.filter(F.col("engine") == "asp"))
    bindings = _binding_rows(parts.filter(F.col("engine").isin("cqels", "csparql")))
    batches = _spark_rows(parts.filter(F.col("engine") == "spark"))
    return asp.unionByName(bindings).unionByName(batches).select("run", "engine", "query", "window_id", "terms")


def answered(outputs: DataFrame) -> DataFrame:
    """``run, query, engine`` of every engine that answered: a result file, or a Spark folder with ``_SUCCESS``."""
    parts = with_path_parts(outputs)
    files = parts.filter(F.col("engine") != "spark").select("run", "query", "engine")
    batches = parts.filter((F.col("engine") == "spark") & (F.col("file") == SUCCESS_MARKER)).select(
        "run", "query", "engine")
    return files.unionByName(batches).dropDuplicates()
