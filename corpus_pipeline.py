"""Cleans and packs a corpus in five stages, each written as Parquet before the next reads it.

``python corpus_pipeline.py --tables FOLDER --out FOLDER`` runs it on ``documents``,
``labels`` and ``benchmark`` of a table folder. All stages but the last return
the columns of ``documents``; texts and ``n_chars`` change where passages go.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.decontamination import find_passages
from shopfloor.llm.exact_dedup import find_copies
from shopfloor.llm.near_duplicates import link_near_duplicates
from shopfloor.llm.packing import pack_documents
from shopfloor.llm.text import read_table
from shopfloor.llm.toxicity import score_toxicity
from shopfloor.session import build_session, materialize


def _own(column: str) -> str:
    return column if column in ("doc_id", "text") else f"own_{column}"


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id and text renamed, so that none clashes with what a stage adds."""
    return docs.withColumnsRenamed({c: _own(c) for c in docs.columns})


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their names, from rows whose columns were set aside."""
    return rows.select([F.col(_own(c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = score_toxicity(_set_aside(docs), read_table(spark, tables, "labels"))
    return _restored(scored.where("predicted = 0"), docs)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, written with a number for each row: ids can repeat with other texts or be missing."""
    return materialize(_set_aside(docs).withColumn("row_number", F.monotonically_increasing_id()), "numbered_documents")


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    return numbered.join(dropped, "row_number", "left_anti").drop("row_number")


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The row with the largest id of each group of equal texts."""
    rows = _numbered(docs)
    copies = find_copies(rows.withColumn("key", F.struct("doc_id", "row_number")), doc_id="key")
    return _restored(_without(rows, copies.where("not kept").select("doc_id.row_number")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The row with the smallest id of each group of near-duplicates; one without an id only if none has any."""
    rows = _numbered(docs)
    linked = materialize(link_near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"))
                         .select(F.col("doc_id").alias("row_number"), "component_id")
                         .join(rows.select("row_number", "doc_id"), "row_number"), "document_groups")
    kept = (linked.groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")).alias("first"))
            .select("first.row_number"))
    return _restored(_without(rows, linked.join(kept, "row_number", "left_anti").select("row_number")), docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; those with nothing left go."""
    found = find_passages(_set_aside(docs), read_table(spark, tables, "benchmark"))
    changed = F.col("clean_text").isNotNull()
    return _restored(
        found.where("clean_text is null or trim(clean_text) != ''")
        .withColumn("own_n_chars", F.when(changed, F.char_length("clean_text").cast("long")).otherwise(F.col("own_n_chars")))
        .withColumn("text", F.coalesce("clean_text", "text")), docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences as pieces of documents with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus_{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--tables", required=True, help="folder with documents, labels and benchmark")
    parser.add_argument("--out", required=True, help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(app_name="corpus"), options.tables).write.parquet(options.out)
