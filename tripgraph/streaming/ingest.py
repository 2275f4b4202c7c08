"""Stateless streaming ingest: triple messages and realtime snapshots appended to tables.

Each micro-batch is written once per output to ``<table>/batch_id=<n>`` with overwrite,
so a batch replayed after a failure replaces its own files and the tables hold every
input exactly once, whatever the trigger sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgraph import vocab
from tripgraph.sources import messages, snapshots


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn).queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_message_ingest(msgs: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode a message stream; append events to ``<out_dir>/events`` and rejects to ``<out_dir>/rejects``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = messages.classify_messages(batch).persist()
        messages.events_from_classified(classified).write.mode("overwrite").parquet(
            f"{out_dir}/events/batch_id={batch_id}")
        (classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}"))
        classified.unpersist()

    return _start(msgs, write_batch, checkpoint, trigger, f"message-ingest-{abs(hash(out_dir)) % 10**8}")


def run_snapshot_ingest(snaps: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                        ns: str = vocab.DEFAULT_NS) -> StreamingQuery:
    """Extract delay and arrival events from new snapshots; append them to ``<out_dir>/events``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        snapshots.snapshot_events(batch, "both", ns).write.mode("overwrite").parquet(
            f"{out_dir}/events/batch_id={batch_id}")

    return _start(snaps, write_batch, checkpoint, trigger, f"snapshot-ingest-{abs(hash(out_dir)) % 10**8}")


FIRST_REPORT_DDL = "partition int, offset bigint, ts timestamp, s string, p string, o string, o_kind string, o_num bigint"


def _first_report(events: DataFrame) -> DataFrame:
    first = F.min(F.struct("ts", "partition", "offset", "o_kind", "o_num"))
    return events.groupBy("s", "p", "o").agg(first.alias("_first")).select(
        "_first.partition", "_first.offset", "_first.ts", "s", "p", "o", "_first.o_kind", "_first.o_num")


def run_event_dedup(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first report of each ``(s, p, o)``; append what is new to ``<out_dir>/events``.

    The state holds one report per triple, as many as the output has. A partition that lags behind may
    bring an earlier report than the one known so far; it is appended too, and ``first_reports`` tells which
    one counts. So the result doesn't depend on triggers or on the order in which partitions are read.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/events/batch_id={batch_id}")

    writer = _first_report(events).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return (writer.foreachBatch(write_batch).queryName(f"event-dedup-{abs(hash(out_dir)) % 10**8}")
            .trigger(**(trigger or {"availableNow": True})).start())


def first_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """One event per triple that ``run_event_dedup`` has seen: the earliest, by partition and offset if several are."""
    return _first_report(read_appended(spark, f"{out_dir}/events", FIRST_REPORT_DDL))


def read_appended(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows appended by one of the ingest streams (empty when nothing arrived yet)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], ddl)
    cols = [c.split()[0] for c in ddl.split(",")]
    return spark.read.parquet(path).select(*cols)
