"""Removal of repeated passages of fifty words and more.

Every window of fifty consecutive words has a Rabin-Karp hash. A window whose
words also start in a document with a smaller id is a repeat, and repeats that
touch or overlap go as one stretch.

Few windows can repeat, so only those are counted by hash. The smallest hash
of ten words inside a window is its anchor; equal windows have equal anchors,
and neighbouring windows mostly share theirs. Anchors that only one document
has rule out all their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.word_hashes import Words, hash_words, rolling, slices
from shopfloor.session import materialize

WINDOW = 50
ANCHOR_WORDS = 10
_NO_ID = -(1 << 63)


def window_anchors(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window, the smallest hash of ``ANCHOR_WORDS`` consecutive words inside."""
    least, width, goal = rolling(words, ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    while 2 * width <= goal:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[:len(least) - goal + width], least[goal - width:]) if goal > width else least


def inner_windows(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(row, position) of all windows that lie inside one row."""
    owners = words.owners()
    starts = np.arange(max(0, len(owners) - window + 1))
    starts = starts[owners[starts] == owners[starts + window - 1]]
    return owners[starts], starts


def _lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """One list per row from values sorted by row."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _anchor_table(docs: DataFrame) -> DataFrame:
    """Written table of id, digest of all words and distinct anchors for documents with a window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part["text"], lower=False)
                row, start = inner_windows(words)
                if not len(row):
                    continue
                anchor = window_anchors(words.hashes)[start]
                new = np.concatenate([[True], (np.diff(row) != 0) | (anchor[1:] != anchor[:-1])])
                found, digests = np.unique(row), []
                for r in found:
                    digests.append(rolling(words.hashes[words.first[r]:words.first[r + 1]], int(np.diff(words.first)[r]))[0])
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(found)), pa.array(np.array(digests, np.uint64).view(np.int64)),
                     _lists(np.searchsorted(found, row[new]), anchor[new], len(found))], ["id", "digest", "anchors"])

    return materialize(docs.mapInArrow(run, "id long, digest long, anchors array<long>"), "passage_anchors")


def _windows(docs: DataFrame) -> DataFrame:
    """Distinct (id, window hash) of windows whose anchor is in the row's ``shared`` list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part["text"], lower=False)
                row, start = inner_windows(words)
                if not len(row):
                    continue
                anchors, hashes, ids = window_anchors(words.hashes), rolling(words.hashes, WINDOW), part["id"].to_numpy()
                edges = np.searchsorted(row, np.arange(part.num_rows + 1))
                for r, shared in enumerate(part["shared"]):
                    own = start[edges[r]:edges[r + 1]]
                    chosen = own[np.isin(anchors[own], shared.values.to_numpy().view(np.uint64))]
                    found = np.unique(hashes[chosen]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), ids[r])), pa.array(found)], ["id", "window"])

    return docs.mapInArrow(run, "id long, window long")


def _remove(docs: DataFrame) -> DataFrame:
    """Drop the words of windows in ``gone``, or all if the row's digest is in ``copies``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part["text"], lower=False)
                row, start = inner_windows(words)
                hashes = rolling(words.hashes, WINDOW)
                edges = np.searchsorted(row, np.arange(part.num_rows + 1))
                kept, removed = [], []
                for r, (text, gone, copies) in enumerate(zip(part["text"], part["gone"], part["copies"])):
                    tokens = (text.as_py() or "").encode().split()
                    own, first = start[edges[r]:edges[r + 1]], words.first[r]
                    lost = np.zeros(len(tokens) + 1, dtype=np.int64)
                    if copies.is_valid and len(own):
                        digest = rolling(words.hashes[first:words.first[r + 1]], len(tokens))
                        if digest.view(np.int64)[0] in copies.as_py():
                            lost[[0, -1]] = 1, -1
                    if gone.is_valid:
                        at = own[np.isin(hashes[own], gone.values.to_numpy().view(np.uint64))] - first
                        np.add.at(lost, at, 1)
                        np.add.at(lost, at + WINDOW, -1)
                    inside = np.cumsum(lost)[:-1] > 0
                    removed.append(int(inside.sum()))
                    if removed[-1]:
                        tokens = [tokens[i] for i in np.flatnonzero(~inside)]
                    kept.append(b" ".join(tokens).decode())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["id", "n_words", "n_removed", "text"])

    return docs.mapInArrow(run, "id long, n_words long, n_removed long, text string")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, text (kept words, joined by one space).

    Words are runs of anything but ASCII white space. Null and empty texts have
    none; texts below fifty words stay whole. Rows with equal ids do not count
    as repeats of each other; a null id is smaller than all others. Windows are
    judged on the input. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")
    anchored = _anchor_table(rows)
    # Documents that repeat another from first to last word take no part in the counting.
    whole = ["digest", F.size("anchors").alias("size"), F.element_at("anchors", 1).alias("start")]
    firsts = materialize(anchored.groupBy(*whole).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").drop("n"), "copied_documents")
    marked = anchored.select("id", "anchors", *whole).join(firsts, ["digest", "size", "start"], "left")
    copies = marked.where("id > first_id").groupBy("id").agg(F.collect_set("digest").alias("copies"))
    places = marked.where("first_id is null or id = first_id").select("id", F.explode("anchors").alias("anchor")).distinct()
    shared = materialize(places.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"))
                         .where("a < b").select("anchor"), "shared_anchors")
    flagged = places.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("shared"))

    windows = materialize(_windows(rows.join(flagged, "id")), "passage_windows")
    first = materialize(windows.groupBy("window").agg(F.min("id").alias("a"), F.max("id").alias("b"))
                        .where("a < b").select("window", F.col("a").alias("first_id")), "repeated_passages")
    gone = (windows.join(first, "window").where("id > first_id")
            .groupBy("id").agg(F.collect_set("window").alias("gone")))
    changes = materialize(gone.join(copies, "id", "full"), "passages_to_remove")
    return (_remove(rows.join(changes, "id", "left").select("id", "text", "gone", "copies"))
            .select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "n_words", "n_removed", "text"))
