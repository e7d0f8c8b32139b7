"""Exact de-duplication through an extendible-hash index on shared files.

Every distinct 64-bit text hash is one index entry, holding how many rows have
it. A directory over the leading hash bits assigns entries to buckets: it
starts with one bucket, and while a bucket holds more than its share the
directory doubles and the bucket splits. A bucket is thus a range of hash
values of bounded size; one owner task writes it to the shared folder.

Rows then look up their hash. Only rows whose hash repeats keep their text:
they form the collision chain of that entry and are told apart by comparing
whole texts. Copies are counted before they are shuffled, and the lookups are
plain joins of two scanned tables, so adaptive execution can split a hash that
a large share of all rows has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text import ascii_lower, shuffle_partitions
from shopfloor.session import fresh_location, materialize


def split_directory(cells: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """Directory as (slot, bucket), one slot per value of the leading ``bits``.

    ``cells`` counts entries per slot. A bucket is named by the first slot it
    covers. Buckets over ``capacity`` split in two until they fit or cover a
    single slot.
    """
    buckets, depth = [0], 0
    final: list[tuple[int, int]] = []
    while buckets:
        width = 1 << (bits - depth)
        overfull = []
        for start in buckets:
            slots = range(start, start + width)
            if width > 1 and sum(cells.get(s, 0) for s in slots) > capacity:
                overfull.append(start)
            else:
                final += [(s, start) for s in slots]
        depth += 1
        buckets = [half for start in overfull for half in (start, start + width // 2)]
    return sorted(final)


def write_index(keys: DataFrame, key: str) -> DataFrame:
    """Write the index of ``key`` (a 64-bit hash) and return it: key, copies, bucket.

    A bucket's capacity is the mean load of half a shuffle partition, so the
    directory has a few slots per partition, whatever the number of rows.
    """
    spark = keys.sparkSession
    entries = materialize(keys.groupBy(key).agg(F.count(F.lit(1)).alias("copies")), "hash_entries")
    partitions = shuffle_partitions(spark)
    bits = max(1, (4 * partitions - 1).bit_length())
    slot = F.shiftrightunsigned(F.col(key), 64 - bits).cast("int")
    cells = {r["slot"]: r["count"] for r in entries.groupBy(slot.alias("slot")).count().collect()}
    capacity = max(1, 2 * sum(cells.values()) // partitions)
    directory = spark.createDataFrame(split_directory(cells, bits, capacity), "slot int, bucket int")
    path = fresh_location(spark, "hash_index")
    (entries.withColumn("slot", slot).join(F.broadcast(directory), "slot").drop("slot")
     .repartition(partitions, "bucket").sortWithinPartitions("bucket", key)
     .write.partitionBy("bucket").parquet(path))
    return spark.read.schema(f"{key} bigint, copies bigint, bucket int").parquet(path)


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest ``doc_id`` stays. A null id
    is smaller than any other; a group with null ids only keeps them. Rows that
    repeat an id and its text are all marked alike. Empty input gives no rows.
    Other columns of ``docs`` are not read.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), ascii_lower(F.col(text)).alias("body"))
    keyed = keyed.withColumn("hash", F.xxhash64("body"))
    index = write_index(keyed.select("hash"), "hash")
    repeated = index.where("copies > 1").select("hash", "copies")
    # Only members of a chain carry their text on.
    chained = materialize(
        keyed.join(repeated, "hash", "left")
        .select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"),
                F.when(F.col("copies").isNotNull(), F.col("body")).alias("body")), "hash_chains")
    groups = materialize(
        chained.where("body is not null").groupBy("hash", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy_groups")
    return (chained.join(groups, ["hash", "body"], "left")
            .select("doc_id",
                    F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
                    "text_sha256"))


#: The same result as one statement over a table ``documents``.
EXACT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM d
"""
