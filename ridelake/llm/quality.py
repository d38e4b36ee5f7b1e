"""Score the quality of documents with gradient-boosted trees over statistics of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.boosted_trees import BoostedTrees, fit
from ridelake.llm.labels import held_out, learning_labels
from ridelake.llm.tables import plain_names, slices, text_rows, texts

# Kinds of bytes whose shares of a text are statistics.
BYTE_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:'\"-", b"!?",
              b"#$%&*@^~", b"|/\\<>[]{}()_=+", bytes(range(128, 256))]
KIND = np.zeros((256, len(BYTE_KINDS)))
for _i, _kind in enumerate(BYTE_KINDS):
    KIND[list(_kind), _i] = 1


def statistics(text: bytes) -> list[float]:
    """Length, shares of each kind of byte, and how words and lines vary and repeat."""
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(text))
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KIND / n
    distinct = len(set(words))
    return [
        float(np.log1p(len(text))),
        *kinds.tolist(),
        n / (len(words) + 1),
        distinct / (len(words) + 1),
        distinct / (len(words) + 1) ** 0.5,
        len(set(lines)) / len(lines),
        len(words) / len(lines),
    ]


def scored(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """(doc_id, score) of (doc_id, text)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.score(np.array([statistics(t) for t in texts(batch)]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def learn(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> BoostedTrees:
    """Fit a model to at most `most` labelled documents; the held-out fifth is never among them."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([statistics(t) for t in texts(batch)], pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), found], ["doc_id", "label", "statistics"])

    chosen = text_rows(docs).join(F.broadcast(learning_labels(labels, "quality", most)), "doc_id").select("doc_id", "label", "text")
    measured = chosen.mapInArrow(measure, "doc_id bigint, label int, statistics array<double>")
    # Rows that share an id count once, which also keeps the sample within its bound.
    rows = measured.groupBy("doc_id", "label").agg(F.min("statistics").alias("statistics")).orderBy("doc_id").collect()
    width = len(statistics(b""))
    return fit(np.array([r.statistics for r in rows]).reshape(-1, width), np.array([r.label for r in rows], float))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) per document: the probability of good quality, and 1 from threshold on.

    Null texts are scored as empty ones. Without labels of both kinds every document gets the same score.
    """
    found = scored(text_rows(docs), learn(docs, labels, most))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most: int = 20_000) -> DataFrame:
    """The documents that score at least threshold, with all their columns."""
    model = learn(docs, labels, most)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.score(np.array([statistics(t or b"") for t in texts(batch)]))
            yield batch.filter(pa.array(found >= threshold))

    plain = plain_names(docs)
    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)
