"""Toxicity scores: logistic regression over hashed word n-grams, fitted by FTRL-proximal.

Features are words, word beginnings, pairs of neighbours and pairs one word apart,
hashed into a fixed range.  Every weight has its own learning rate, and the L1 term
leaves most at zero, so the model that goes to the tasks is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.word_hashes import IS_PUNCTUATION, chunks, mixed, span_hashes, word_spans

#: Features are hashed to this many bits.
BITS = 20
#: Bytes of a word's beginning that count as its stem.
STEM_BYTES = 5


@dataclass(frozen=True)
class Model:
    """Non-zero weights by hashed feature, ascending, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """The probability of each feature row; a row without features gets the intercept's."""
        dense = np.zeros(1 << BITS, dtype=np.float32)
        dense[self.features] = self.weights
        margins = np.array([dense[row].sum(dtype=np.float64) for row in rows]) + self.intercept
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, its distinct hashed features; none for null or wordless texts."""
    data = [(text or "").lower().encode() for text in texts]
    for _, held in chunks(data):
        joined = np.frombuffer(b"\n".join(held), dtype=np.uint8)
        starts, ends = word_spans(joined, IS_PUNCTUATION)
        words = span_hashes(joined, starts, ends)
        stems = span_hashes(joined, starts, np.minimum(ends, starts + STEM_BYTES)) + np.uint64(1)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in held)]))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            w = words[a:b]
            pairs = [w[:-gap] * np.uint64(2 * gap + 1) + w[gap:] for gap in (1, 2) if len(w) > gap]
            every = mixed(np.concatenate([w, stems[a:b], *pairs]))
            every = np.sort((every >> np.uint64(64 - BITS)).astype(np.int32))
            yield every[np.append(True, every[1:] != every[:-1])[: len(every)]]


def fit_rows(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 0.2, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0, epochs: int = 3, seed: int = 0
) -> Model:
    """FTRL-proximal over feature rows, in a seeded random order each epoch."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = 0.0
    order = np.random.default_rng(seed)

    def weight(z, n, l1):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            zs, ns = z[at], n[at]
            w, bias = weight(zs, ns, l1), float(weight(bias_z, bias_n, 0.0))
            p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30)))
            g = p - labels[i]
            sigma = (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha
            z[at], n[at] = zs + g - sigma * w, ns + g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * bias
            bias_n += g * g
    weights = weight(z, n, l1)
    used = np.flatnonzero(weights)
    return Model(used.astype(np.int32), weights[used].astype(np.float32), float(weight(bias_z, bias_n, 0.0)))


def fit(
    documents: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", max_examples: int = 16_000
) -> Model:
    """A model from labelled documents, of which a keyed random ``max_examples`` at most are used.

    Null labels are left out.  The examples' feature numbers, not their texts, come to the driver.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(max_examples))
    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(sample, "id").select("id", "label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in features(batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], names=["id", "label", "features"])

    kind = documents.schema[id_col].dataType.simpleString()
    got = chosen.mapInArrow(run, f"id {kind}, label int, features binary").toArrow().sort_by("id")
    rows = [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in got["features"]]
    return fit_rows(rows, got["label"].to_numpy().astype(float))


def score(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score`` from 0 to 1.  Null texts count as empty."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.scores(list(features(batch.column(1).to_pylist())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["id", "score"])

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
