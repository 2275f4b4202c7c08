"""Session helpers: building a session for jobs and tests, and locating shared scratch space."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (open windows' distinct triples) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tripgraph", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below it, so the data survives the
    loss of any executor. A session on one machine that names none gets a temporary folder; on a
    cluster that is an error, as executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="tripgraph-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def materialize(df: DataFrame, name: str = "stage", partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The plan runs once, in one job; the returned DataFrame's lineage starts at those files,
    so later stages (and a lost executor) read them instead of replaying the plan. With
    ``partition_by`` the files are split by that column, so reading one part prunes the rest.
    The files go with the enclosing ``scratch``, or else when the program ends.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Folders made by this program and not yet removed.
_made: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one job's own outputs."""
    path = f"{checkpoint_root(spark)}/tripgraph/{name}-{uuid.uuid4().hex[:12]}"
    if not _made:
        atexit.register(_remove_since, 0)
    _made.append(path)
    return path


@contextmanager
def scratch() -> Iterator[None]:
    """Remove the intermediate tables that jobs write inside this block when it ends.

    Results must be stored by then: a DataFrame that reads such a table is of no use afterwards.
    """
    since = len(_made)
    try:
        yield
    finally:
        _remove_since(since)


def _remove_since(since: int) -> None:
    spark = SparkSession.getActiveSession()
    while spark and len(_made) > since:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
