"""Removal of repeated passages by overlapping windows of three lines.

Each document is cut at line feeds, and every run of three consecutive lines
is hashed. The first place of a window (smallest document id, then smallest
line number) keeps its lines; at every later place the three lines go.
Overlapping windows cover positions together, so a repeated block of any
length disappears as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialize

WINDOW = 3


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, text (the lines that stay).

    Windows that start within three lines of their first place in the same
    document overlap it and do not count as later, so a run of equal lines
    keeps its first three. A null or empty text has one empty line. Documents
    of fewer than three lines stay whole. Rows with equal ids are one document
    for the order of windows: each of them loses what an earlier id or line
    has. A null id comes first. Other columns of ``docs`` are not read.
    """
    # A written copy gives each row a number that no later stage can change.
    rows = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
    lines = F.split("text", "\n", -1)
    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    windows = F.when(F.size("h") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("h") - (WINDOW - 1)),
        # Two hashes in different orders: 128 bits, so distinct windows never meet.
        lambda i: F.struct(*[F.xxhash64(*[F.element_at("h", (i + k).cast("int")) for k in order], F.lit(salt)).alias(name)
                             for name, order, salt in (("a", (0, 1, 2), 1), ("b", (2, 0, 1), 2))])))
    places = (rows.select("row", "doc_id", hashes.alias("h"))
              .select("row", "doc_id", F.posexplode(windows).alias("line", "w"))
              .select("row", "doc_id", (F.col("line") + 1).alias("line"), "w.a", "w.b"))
    first = materialize(
        places.groupBy("a", "b")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("places"))
        .where("places > 1").select("a", "b", "first"), "repeated_windows")
    later = (places.join(first, ["a", "b"])
             .where(~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                    | (F.col("line") >= F.col("first.line") + WINDOW))
             .groupBy("row").agg(F.collect_set("line").alias("starts")))
    # Removed stretches lie between sentinels before the first and after the last line.
    edges = F.concat(F.array(F.lit(1 - WINDOW)), F.sort_array("starts"), F.array(F.size("lines") + 1))
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size("edges") - 1), lambda i: F.slice(
        "lines", F.element_at("edges", i) + WINDOW,
        F.greatest(F.lit(0), F.element_at("edges", i + 1) - F.element_at("edges", i) - WINDOW))))
    return (rows.join(later, "row", "left")
            .select("doc_id", lines.alias("lines"), F.coalesce("starts", F.array().cast("array<int>")).alias("starts"))
            .withColumn("edges", edges).withColumn("kept", kept)
            .select("doc_id",
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
                    F.array_join("kept", "\n").alias("text")))
