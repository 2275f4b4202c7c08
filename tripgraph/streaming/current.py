"""Current delays: a table with the newest report of every stop time, kept up to date from the live stream.

Each micro-batch merges its newest reports into the table and stores the result as a new version, so
readers always find a whole table and a failure leaves the one before. A minute of reports touches stop
times all over the table, so there is no smaller part of it that could be replaced alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgraph import vocab

CURRENT_DDL = "stoptime string, stop string, newest struct<ts: timestamp, partition: int, offset: bigint, delay: bigint>"


def _versions(spark: SparkSession, out_dir: str) -> list[int]:
    """Complete versions of the table, oldest first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/versions/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(status.getPath().getParent().getName()) for status in found or ())


def _read(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    known = [v for v in _versions(spark, out_dir) if before is None or v < before]
    return spark.read.schema(CURRENT_DDL).parquet(f"{out_dir}/versions/{known[-1]}") if known else spark.createDataFrame([], CURRENT_DDL)


def run_current_delays(events: DataFrame, lookup: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                       ns: str = vocab.DEFAULT_NS) -> StreamingQuery:
    """Keep the table below ``out_dir`` up to date with a stream of events; read it with ``current_delays``.

    A report counts as newer by its time, then by partition and offset, whenever it is read. Nothing is
    dropped as late and nothing expires. ``lookup`` gives the stop of a stop time.
    """
    spark = events.sparkSession
    lookup.write.mode("overwrite").parquet(f"{out_dir}/stops")
    ours: list[int] = []  # versions that this run has written

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stops = spark.read.schema(lookup.schema).parquet(f"{out_dir}/stops")
        fresh = (batch.groupBy(F.col("s").alias("stoptime"))
                 .agg(F.max(F.struct("ts", "partition", "offset", F.col("o_num").alias("delay"))).alias("newest"))
                 .join(stops, "stoptime", "left").select("stoptime", "stop", "newest"))
        merged = _read(spark, out_dir, before=batch_id).unionByName(fresh).groupBy("stoptime").agg(
            F.max_by("stop", "newest").alias("stop"), F.max("newest").alias("newest"))
        # A batch that is replayed after a failure starts from the version before it again.
        merged.write.mode("overwrite").parquet(f"{out_dir}/versions/{batch_id}")
        ours.append(batch_id)
        if len(ours) > 2:  # readers may still use the one before
            old = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/versions/{ours.pop(0)}")
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    reports = events.filter((F.col("p") == ns + vocab.HAS_DELAY) & (F.col("o_kind") == "integer"))
    return (reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
            .queryName(f"current-delays-{abs(hash(out_dir)) % 10**8}").trigger(**(trigger or {"availableNow": True})).start())


def current_delays(spark: SparkSession, out_dir: str) -> DataFrame:
    """``stoptime, stop, delay, updated_at``: one row per stop time reported so far."""
    return _read(spark, out_dir).select("stoptime", "stop", "newest.delay", F.col("newest.ts").alias("updated_at"))
