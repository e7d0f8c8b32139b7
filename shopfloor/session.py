"""Spark session construction and shared work locations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state (open sessions and windows, keys of events seen) lives on local
# disk in RocksDB, with one memory limit for all stores of an executor; each batch
# checkpoints only a changelog of what it touched. Counting the stored rows would
# cost a look-up per write.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STREAM_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
    # Up to this many keys a task gathers lists by hash before it sorts instead.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
}

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings the jobs are tuned for. Adaptive execution re-plans joins from
# runtime sizes (a small side becomes a broadcast only once its real size is
# known) and splits skewed shuffle partitions, which matters because one dairy
# item carries about a tenth of all requests.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    **STREAM_STATE_CONF,
}


def build_session(master: str | None = None, app_name: str = "shopfloor",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What is written inside sends long texts to Python workers in batches of a few megabytes.

    Spark's 10,000 rows at once take memory in the executor and again in the
    worker, which keeps much of it for later tasks. What the session sets itself stays.
    """
    unset = spark.conf.get(_BATCH_BYTES, None) is None
    if unset:
        spark.conf.set(_BATCH_BYTES, str(4 << 20))
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(_BATCH_BYTES)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, also in a session built elsewhere.

    A stream copies the settings when it starts. What the session sets itself stays.
    """
    missing = [key for key in STREAM_STATE_CONF if spark.conf.get(key, None) is None]
    for key in missing:
        spark.conf.set(key, STREAM_STATE_CONF[key])
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, snapshots written by queries and streaming checkpoints all go
    below it, so every executor can read them after a failure.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        checkpoint = spark.sparkContext.getCheckpointDir()
        configured = checkpoint if checkpoint else None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint() needs the context-level setting as well.
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/shopfloor/{purpose}/{uuid.uuid4().hex}"


def materialize(df, purpose: str, compression: str = "snappy"):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan:
    the branches then scan the written table instead of each recomputing its
    lineage, and a lost executor re-reads files instead of replaying shuffles.
    Large tables of keys and numbers take less disk with ``zstd``.
    """
    spark = df.sparkSession
    path = fresh_location(spark, purpose)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.parquet(path)
