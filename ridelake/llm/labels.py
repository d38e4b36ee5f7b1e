"""Labelled documents for the classifiers: which may be learnt from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fifth of all, by a checksum of the id. Rows without an id are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learning_labels(labels: DataFrame, label_column: str, most: int) -> DataFrame:
    """(doc_id, label) of at most `most` documents that may be learnt from, chosen by a hash of their ids.

    Rows without an id or label are left out; an id with several labels counts with the largest.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label_column).cast("int").alias("label"))
    known = known.where("doc_id is not null and label is not null").where(~held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
