"""JSON triple messages from a broker topic (or files in its shape) to events.

A message value is a JSON array of exactly three strings ``[s, p, o]`` and carries no
event time; the broker's receive time becomes ``ts``. The same decoding runs on batch
and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripgraph.functions import terms

MESSAGE_DDL = "topic string, partition int, offset bigint, received_at timestamp, key string, value string"
EVENT_COLUMNS = ["partition", "offset", "ts", "s", "p", "o", "o_kind", "o_num"]


def read_files(spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str,
               file_glob: str | None = None) -> DataFrame:
    """Parquet files in ``path``; a table named by ``file_glob`` can be a file in it or a folder of part files."""
    if not file_glob:
        return reader.parquet(path)
    table = spark._jvm.org.apache.hadoop.fs.Path(path, file_glob)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(table) and fs.getFileStatus(table).isDirectory():
        return reader.parquet(f"{path}/{file_glob}")
    # A stream can't be pointed at a single file.
    return reader.option("pathGlobFilter", file_glob).parquet(path)


def read_messages(spark: SparkSession, path: str, file_glob: str | None = None) -> DataFrame:
    """Messages stored as Parquet (batch)."""
    return read_files(spark, spark.read.schema(MESSAGE_DDL), path, file_glob)


def read_message_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as a stream from a folder of Parquet files; new files are picked up as they land."""
    reader = spark.readStream.schema(MESSAGE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return read_files(spark, reader, path, file_glob)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Messages from a Kafka topic, in the same shape (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def stamp_arrival(msgs: DataFrame, source_time: str | None = "received_at") -> DataFrame:
    """Give untimed messages their ingestion time: the source's timestamp column when it has
    one, else the time the micro-batch (or batch query) runs."""
    if source_time and source_time in msgs.columns:
        return msgs
    return msgs.withColumn("received_at", F.current_timestamp())


def message_reason(value: str = "value"):
    """NULL for a valid triple message, else why it is rejected."""
    arr = F.from_json(F.col(value), "array<string>")
    return (
        F.when(terms.is_triple_message(value), F.lit(None).cast("string"))
        .when(F.col(value).isNull() | arr.isNull(), F.lit("not_json_array"))
        .when(F.size(arr) != 3, F.lit("wrong_length"))
        .otherwise(F.lit("not_three_strings"))
    )


def classify_messages(msgs: DataFrame) -> DataFrame:
    return msgs.withColumn("reason", message_reason("value"))


def events_from_classified(classified: DataFrame) -> DataFrame:
    """``partition, offset, ts, s, p, o, o_kind, o_num`` of the valid messages."""
    triple = terms.decode_triple("value")
    return (
        classified.filter(F.col("reason").isNull())
        .select("partition", "offset", F.col("received_at").alias("ts"), triple.alias("_t"))
        .select("partition", "offset", "ts", F.get("_t", 0).alias("s"), F.get("_t", 1).alias("p"),
                F.get("_t", 2).alias("o"))
        .withColumn("o_kind", terms.object_kind("o"))
        .withColumn("o_num", terms.object_number("o"))
    )


def decode_messages(msgs: DataFrame) -> DataFrame:
    """Events of valid messages; redelivered messages stay separate rows."""
    return events_from_classified(classify_messages(msgs))


def message_rejects(msgs: DataFrame) -> DataFrame:
    """``partition, offset, value, reason`` of messages that are not triples."""
    return classify_messages(msgs).filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
