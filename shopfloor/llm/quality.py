"""Text quality by compression.

Two zstandard dictionaries are built from labelled text, one good and one bad.
A text is cut into short pieces so that its own repetitions help little, and
every piece is compressed with either dictionary. Text compresses better with
the dictionary of its own kind; the difference of both sizes, as a share of the
text, becomes a probability by logistic calibration on texts that the
dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.labelled import held_out, labelled_sample, logistic_fit

PIECE = 256
DICTIONARY_BYTES = 1 << 16
SAMPLE_ROWS = 6000
SAMPLE_PIECES = 40


def pieces(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]


def spread(cut: list[bytes], most: int) -> list[bytes]:
    """At most ``most`` of the pieces, evenly from the first to the last."""
    return cut if len(cut) <= most else [cut[i] for i in np.linspace(0, len(cut) - 1, most).astype(int)]


def build_dictionary(texts: list[str], sample_pieces: int = SAMPLE_PIECES) -> bytes:
    """A dictionary of ``texts``; raw text itself where there is too little to train on."""
    samples = [p for t in texts for p in spread(pieces(t), sample_pieces)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            3, write_content_size=False, write_checksum=False, write_dict_id=False)
        return [zstandard.ZstdCompressor(compression_params=parameters,
                                         dict_data=zstandard.ZstdCompressionDict(d)) for d in (self.good, self.bad)]


def size_difference(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Bytes that the good dictionary saves over the bad one, per byte of text; 0 for an empty text."""
    cut = pieces(text)
    if not cut:
        return 0.0
    return sum(len(bad.compress(p)) - len(good.compress(p)) for p in cut) / sum(map(len, cut))


def fit(texts: list[str], labels: np.ndarray, sample_pieces: int = SAMPLE_PIECES) -> CompressionModel:
    """Dictionaries from every other text, calibration on the rest."""
    first = np.arange(len(texts)) % 2 == 0
    good = build_dictionary([t for t, y, f in zip(texts, labels, first) if f and y == 1], sample_pieces)
    bad = build_dictionary([t for t, y, f in zip(texts, labels, first) if f and y == 0], sample_pieces)
    compressors = CompressionModel(good, bad, ()).compressors()
    rest = [(size_difference(t, *compressors), y) for t, y, f in zip(texts, labels, first) if not f]
    if not rest:
        return CompressionModel(good, bad, (0.0, 0.0))
    x, y = np.array(rest).T
    return CompressionModel(good, bad, tuple(logistic_fit(x[:, None], y)))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                  threshold: float = 0.7, sample_pieces: int = SAMPLE_PIECES) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher: better text), predicted.

    ``labels`` has doc_id and quality (1 good, 0 bad). The model is fitted on at
    most ``sample_rows`` labelled documents outside the held-out quarter and
    broadcast (two dictionaries of 64 KB). The dictionaries learn from at most
    ``sample_pieces`` pieces of 256 bytes of each of these documents, spread over
    its whole text; calibration and scores use every text whole. Null and
    empty texts get the score of a text without any difference. Without labels
    every score is 0.5. Ids may be null or repeated; other columns are not read.
    """
    model = fit(*labelled_sample(docs, labels, "quality", sample_rows), sample_pieces)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = model.compressors()
        slope, intercept = model.weights
        for batch in batches:
            x = np.array([size_difference(t.as_py() or "", good, bad) for t in batch["text"]], dtype=np.float64)
            probability = 1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(probability)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (rows.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
