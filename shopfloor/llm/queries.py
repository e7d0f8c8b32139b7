"""Each document operator applied to a folder of tables, with its results in digest columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.decontamination import find_passages
from shopfloor.llm.exact_dedup import EXACT_COPIES_SQL, find_copies
from shopfloor.llm.html_text import extract_pages
from shopfloor.llm.line_dedup import drop_repeated_lines
from shopfloor.llm.near_duplicates import link_near_duplicates
from shopfloor.llm.packing import pack_documents
from shopfloor.llm.personal_data import KINDS, find_personal_data, span_list
from shopfloor.llm.quality import score_quality
from shopfloor.llm.substring_dedup import drop_repeated_passages
from shopfloor.llm.text import read_table
from shopfloor.llm.toxicity import score_toxicity

__all__ = ["EXACT_COPIES_SQL"]


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents after passages of three lines and more have gone where they repeat."""
    return drop_repeated_lines(read_table(spark, tables, "documents"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return find_copies(read_table(spark, tables, "documents"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, with a checksum of the ids."""
    return (pack_documents(read_table(spark, tables, "documents"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = score_toxicity(read_table(spark, tables, "documents").select("doc_id", "text"),
                            read_table(spark, tables, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, tables, "pages"))


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents after passages of fifty words and more have gone where they repeat, as digests."""
    return (drop_repeated_passages(read_table(spark, tables, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return link_near_duplicates(read_table(spark, tables, "documents"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold personal data: counts and digest of the known patterns, and all spans."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    known = F.filter("spans", lambda s: s["known"])
    kinds = F.transform(known, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
