"""Readers for the input tables, always with declared schemas.

A table lives at ``<folder>/<name>.parquet``: either one Parquet file or a
folder of part files. Only the columns a query selects are read (Catalyst
prunes the scan), and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_stock_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_list")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_requests")


def read_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payment_attempts")


def read_signups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "membership_signups")


def read_roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "member_roster")


def read_edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_edits")


def read_with_arrival(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with each row's arrival position.

    ``file_path`` and ``row_index`` come from the Parquet scan metadata: the row
    index is the row's position inside its file, which is the order in which
    the rows arrived.
    """
    return (read_table(spark, folder, name)
            .select("*",
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.row_index").alias("row_index")))


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position; a wrong number of names is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def read_stock_sheet_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read an exported stock sheet (CSV with a header) as the raw ``stock_list``.

    Every field is read as text (``NA`` and friends stay text; ``is_missing``
    decides later) and columns are named by position, whatever the header
    says. ``line_no`` is the line's 1-based position in file order across all
    files, numbered by a range-partitioned sort rather than on one task.
    Quoted line breaks need ``multi_line``, which stops Spark from splitting
    a file between tasks, so it is off unless asked for. Fields missing at the
    end of a line are null; a header without exactly five columns or a line
    with more than five fields is an error.
    """
    from shopfloor.operators.ordering import with_global_position

    names = ["item_id", "item_name", "item_group", "stock", "price"]
    raw = (spark.read.options(header="true", quote='"', escape='"', emptyValue="", maxColumns=str(len(names)),
                              multiLine=str(multi_line).lower(), mode="PERMISSIVE")
           .csv(path))
    named = rename_positional(raw, names)
    placed = named.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.file_block_start").alias("_block"),
                          F.monotonically_increasing_id().alias("_pos"))
    numbered = with_global_position(placed, [F.col("_file"), F.col("_block"), F.col("_pos")], "line_no")
    return numbered.select(F.col("line_no").cast("bigint"), "item_id", "item_name", "item_group", "stock", "price")
