"""Score the toxicity of documents with logistic regression over hashed words, their beginnings, word pairs and skip-grams.

The weights are learnt with FTRL-proximal steps: each feature has its own learning rate, and an L1 penalty leaves the
weight of most features at exactly zero, so that a model is a short list of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.labels import held_out, learning_labels
from ridelake.llm.tables import slices, text_rows, texts

BITS = 20
# Words: letters, digits and bytes beyond ASCII, with A-Z in lower case; 32 stands for all other bytes.
FOLD = np.array([c if bytes([c]).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower()], np.uint8)
# A random number for each byte value at each of the first places of a word; a word's hash is their sum.
PLACES = 64
RANDOM = np.random.default_rng(7).integers(0, 2**64, (PLACES, 256), np.uint64)
# Bytes of a word's beginning, which its inflected and compound forms have in common.
STEM = 5


def word_hashes(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of all words in order, hashes of their beginnings, the document of each)."""
    raw = FOLD[np.frombuffer(b"\n".join([*documents, b""]), np.uint8)]
    edge = np.diff(np.r_[False, raw != 32].astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    sizes = ends - starts
    inside = np.flatnonzero(raw != 32)
    place = np.minimum(inside - np.repeat(starts, sizes), PLACES - 1)
    mixed = RANDOM[place, raw[inside]]
    doc = np.searchsorted(np.cumsum([len(d) + 1 for d in documents]), starts, side="right")
    if not len(starts):
        return mixed, mixed, doc
    first = np.cumsum(sizes) - sizes
    whole = np.add.reduceat(mixed, first)
    mixed[place >= STEM] = 0
    return whole, np.add.reduceat(mixed, first), doc


def features(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, the document of each): words, their beginnings, neighbouring words, and words with one between them."""
    word, stem, doc = word_hashes(documents)
    found, docs = [word, stem], [doc, doc]
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = doc[gap:] == doc[:-gap]
        found.append((word[:-gap] * np.uint64(factor) + word[gap:])[same])
        docs.append(doc[gap:][same])
    mixed = np.concatenate(found)
    mixed ^= mixed >> np.uint64(31)
    return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS), np.concatenate(docs)


class SparseModel:
    """A bias and the features that have a weight."""

    def __init__(self, bias: float, numbers: np.ndarray, weights: np.ndarray):
        self.bias, self.numbers, self.weights = bias, numbers, weights

    def score(self, documents: list[bytes]) -> np.ndarray:
        dense = np.zeros(1 << BITS)
        dense[self.numbers] = self.weights
        found, doc = features(documents)
        weight = dense[found]
        live = np.flatnonzero(weight)
        # A feature counts once in a document.
        pairs = np.unique(doc[live].astype(np.int64) << BITS | found[live].astype(np.int64))
        total = np.bincount(pairs >> BITS, dense[pairs & (1 << BITS) - 1], len(documents))
        return 1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30)))


def fit(examples: list[np.ndarray], labels: np.ndarray, passes=5, alpha=2.0, beta=1.0, l1=10.0, l2=1.0, weight=3.0) -> SparseModel:
    """FTRL-proximal over examples given as their distinct feature numbers. weight: how much an example of label 1 counts."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    rate = float((labels.sum() + 1) / (len(labels) + 2))
    bias = float(np.log(rate / (1 - rate)))
    weights = lambda i: -np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0) / ((beta + np.sqrt(n[i])) / alpha + l2)
    order = np.random.default_rng(1)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            own = examples[k]
            w = weights(own)
            slope = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - labels[k]
            slope *= weight if labels[k] else 1.0
            bias -= 0.01 * slope
            z[own] += slope - (np.sqrt(n[own] + slope**2) - np.sqrt(n[own])) / alpha * w
            n[own] += slope**2
    used = np.flatnonzero(np.abs(z) > l1)
    return SparseModel(bias, used, weights(used))


def learn(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> SparseModel:
    """Fit a model to at most `most` labelled documents; the held-out fifth is never among them."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(features([t])[0]).astype("<i4").tobytes() for t in texts(batch)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())], ["doc_id", "label", "features"])

    chosen = text_rows(docs).join(F.broadcast(learning_labels(labels, "toxic", most)), "doc_id").select("doc_id", "label", "text")
    measured = chosen.mapInArrow(measure, "doc_id bigint, label int, features binary")
    # Rows that share an id count once, which also keeps the sample within its bound.
    rows = measured.groupBy("doc_id", "label").agg(F.min("features").alias("features")).orderBy("doc_id").collect()
    return fit([np.frombuffer(r.features, "<i4") for r in rows], np.array([r.label for r in rows], float))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, most: int = 12_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) per document: the probability of toxicity, and 1 from threshold on.

    Null texts are scored as empty ones. Without labels every document scores one half.
    """
    model = learn(docs, labels, most)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(texts(batch)))], ["doc_id", "score"])

    found = text_rows(docs).select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
