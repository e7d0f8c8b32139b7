"""Snapshot tables: every write goes to a new folder, nothing is overwritten.

A snapshot table is a folder holding one sub-folder per version,
``v-<utc micros>-<random>``. Writers add a version; readers take the newest
committed one (Spark's commit protocol leaves ``_SUCCESS`` in a complete
version). Inputs are therefore never written over, and running a job again
replaces its outputs by a newer version instead of duplicating rows.

Streaming jobs write per micro-batch folders, ``batch-<id>-<random>``. A
replayed batch finds its committed folder and writes nothing, so a batch is
applied once even across restarts.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def is_committed(spark: SparkSession, folder: str) -> bool:
    fs, jpath = _fs(spark, folder.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(jpath))


def write_dataframe(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
                    partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if options:
        writer = writer.options(**options)
    writer.save(path)
    return path


def write_snapshot(df: DataFrame, table: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Add a new version to a snapshot table and return its folder."""
    version = f"v-{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    return write_dataframe(df, f"{table.rstrip('/')}/{version}", fmt, options)


def latest_snapshot(spark: SparkSession, table: str) -> str:
    """Folder of the newest committed version of a snapshot table."""
    root = table.rstrip("/")
    for name in reversed(list_folders(spark, root)):
        if name.startswith("v-") and is_committed(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    raise FileNotFoundError(f"no committed snapshot in {table}")


def read_snapshot(spark: SparkSession, table: str, schema: StructType | None = None,
                  fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read the newest committed version of a snapshot table."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_snapshot(spark, table))


def write_batch_once(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> str | None:
    """Write one micro-batch's rows unless that batch is already committed.

    Returns the folder written, or None when a replay found the batch done.
    """
    if committed_batch(df.sparkSession, root, batch_id) is not None:
        return None
    prefix = f"batch-{batch_id:020d}-"
    return write_dataframe(df, f"{root.rstrip('/')}/{prefix}{uuid.uuid4().hex[:8]}", partition_by=partition_by)


def committed_batch(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The committed folder of one batch, or None when it has none yet."""
    prefix = f"batch-{batch_id:020d}-"
    for name in list_folders(spark, root):
        if name.startswith(prefix) and is_committed(spark, f"{root.rstrip('/')}/{name}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def last_batch_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The committed folder of the latest batch before ``batch_id``, or None."""
    limit = f"batch-{batch_id:020d}"
    for name in reversed(list_folders(spark, root)):
        if name.startswith("batch-") and name < limit and is_committed(spark, f"{root.rstrip('/')}/{name}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """One committed folder per batch id (the first by name when replays left two)."""
    chosen: dict[str, str] = {}
    root = root.rstrip("/")
    for name in list_folders(spark, root):
        if not name.startswith("batch-"):
            continue
        batch = name.split("-")[1]
        if batch not in chosen and is_committed(spark, f"{root}/{name}"):
            chosen[batch] = f"{root}/{name}"
    return [chosen[b] for b in sorted(chosen)]


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All committed micro-batch rows written by ``write_batch_once``."""
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
