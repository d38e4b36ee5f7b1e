"""Shared steps of the corpus operators: intermediate tables, row identities and bounded Arrow batches."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.steps import released_shuffles, saved

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand rows to Python in batches of at most so many for the rest of the session: texts are long rows, and
    each task holds a batch several times over."""
    if int(spark.conf.get(BATCH_ROWS)) > rows or int(spark.conf.get(BATCH_ROWS)) <= 0:
        spark.conf.set(BATCH_ROWS, rows)


def tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that the table does not use yet (names are compared without case)."""
    used = {c.lower() for c in df.columns}
    while base in used:
        base += "_"
    return base


def plain_names(docs: DataFrame) -> DataFrame:
    """The table with other names for columns that have a dot in theirs, which Spark can't hand to Python."""
    return docs.toDF(*(free_name(docs, f"column_{i}") if "." in c else c for i, c in enumerate(docs.columns)))


def text_rows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", row: str | None = None) -> DataFrame:
    """(row, doc_id, text) of a documents table; a null text counts as empty.

    row tells repeated rows apart. It is the named column, or else counted by task: then save what holds it before
    using it twice.
    """
    short_batches(docs.sparkSession)
    return docs.select(
        (F.col(f"`{row}`") if row else F.monotonically_increasing_id()).alias("row"),
        F.col(f"`{id_column}`").cast("bigint").alias("doc_id"),
        F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"),
    )


def with_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The saved documents with a column that numbers their rows, and that column's name."""
    row = free_name(docs, "row")
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "documents"), row


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where their texts exceed most_bytes; a longer single text is a slice of its own."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, n in enumerate(sizes.tolist()):
            if total + n > most_bytes and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < batch.num_rows:
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A string column's values as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def worker_memory(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, for what its later tasks can use again."""
    home = sys.modules.setdefault("_corpus_worker_memory", types.ModuleType("_corpus_worker_memory"))
    return home.__dict__.setdefault(name, {})
