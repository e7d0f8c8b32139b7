"""Toxicity from confirmed examples and unlabelled text.

Only some toxic texts are known, and the rest of the corpus is a mixture. With
the share of toxic text (the class prior) given, the loss of clean text can be
estimated as the loss of the mixture less that of the toxic share. Where this
estimate turns negative the model is fitting noise, and the step goes the other
way (non-negative positive-unlabelled learning). The classifier is linear over
the distinct words of a text, trained with numpy on a bounded sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopfloor.llm.labelled import held_out, labelled_sample

SAMPLE_ROWS = 12000
VOCABULARY = 5000

_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str) -> set[bytes]:
    """Distinct words: runs of ASCII letters and digits (lower-cased) and other characters."""
    return set(text.encode().translate(_WORD_BYTES).split())


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]
    intercept: float

    def score(self, text: str) -> float:
        total = self.intercept + sum(map(self.weights.__getitem__, words(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def choose_words(positive: list[str], unlabelled: list[str], limit: int) -> list[bytes]:
    """Words that toxic texts hold at least three deviations more often than chance, the clearest first."""
    toxic = Counter(w for t in positive for w in words(t))
    all_texts = Counter(w for t in unlabelled for w in words(t) & toxic.keys())
    share = len(positive) / max(1, len(unlabelled))
    excess = {w: (n - share * all_texts[w]) / np.sqrt(share * all_texts[w] + 0.1) for w, n in toxic.items() if n >= 2}
    return sorted((w for w, z in excess.items() if z >= 3), key=lambda w: (-excess[w], w))[:limit]


def fit(positive: list[str], unlabelled: list[str], prior: float, steps: int = 600, rate: float = 0.05,
        decay: float = 1e-3) -> ToxicityModel:
    """Minimise the non-negative risk with Adam on the logistic loss."""
    column = {w: i for i, w in enumerate(choose_words(positive, unlabelled, VOCABULARY))}
    texts = [np.array([column[w] for w in words(t) & column.keys()], dtype=np.int64) for t in positive + unlabelled]
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    cols = np.concatenate([*texts, np.zeros(0, dtype=np.int64)])
    toxic = np.arange(len(texts)) < len(positive)
    n_p, n_u = max(1, len(positive)), max(1, len(unlabelled))
    w, b = np.zeros(len(column)), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(column) + 1))
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[cols], minlength=len(texts)) + b
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)  # loss of calling a text clean
        clean_risk = as_clean[~toxic].sum() / n_u - prior * as_clean[toxic].sum() / n_p
        slope = np.where(toxic, -prior * p / n_p, p / n_u)
        if clean_risk >= 0:
            slope += np.where(toxic, prior * (p - 1) / n_p, 0)
        else:
            slope = -slope
        gradient = np.append(np.bincount(cols, slope[rows], minlength=len(column)) + decay * w / len(texts), slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.001 * (gradient ** 2 - moments[1])
        move = rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - float(move[-1])
    return ToxicityModel({k: float(w[i]) for k, i in column.items()}, b)


def fit_from_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out quarter.

    Toxic ones are the confirmed examples; all rows of the sample together,
    labels dropped, are the unlabelled text. The prior is the toxic share of
    the sample. Without a toxic example the model calls everything clean.
    """
    texts, toxic = labelled_sample(docs, labels, "toxic", sample_rows)
    positive = [t for t, y in zip(texts, toxic) if y == 1]
    if not positive:
        return ToxicityModel({}, -30.0)
    return fit(positive, texts, min(0.99, max(0.01, len(positive) / len(texts))))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   threshold: float = 0.3) -> DataFrame:
    """All columns of ``docs`` plus held_out, score (0 to 1, higher: toxic) and predicted.

    Every text is scored whole; null counts as empty and gets the score of a
    text without any known word. Columns of ``docs`` with these names are
    replaced. The model that is sent to the executors has at most 5,000 words.
    """
    model = fit_from_labels(docs, labels, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py() or "") for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    rows = docs.drop("held_out", "score", "predicted")
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType())])
    return (rows.mapInArrow(score, schema)
            .withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
