"""Exact deduplication of long documents by content-defined chunk recipes.

Texts are cut where a rolling hash of their bytes says so, so equal texts have equal chunks wherever they stand. Each
distinct chunk moves through one shuffle, which checks that chunks of one identifier have the same bytes. After that,
documents are compared by their recipes, the ordered lists of chunk identifiers, and their texts stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import released_shuffles, saved, slices, text_rows, texts, with_rows

# Mean chunk length in bytes (a power of two) and the length at which a chunk is cut in any case.
CHUNK_BYTES = 1024
LONGEST_CHUNK = 16 * CHUNK_BYTES
WHITE = b" \t\n\x0b\x0c\r"


def normalised(text: bytes) -> bytes:
    """The text with each run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * (text[0] in WHITE) + b" ".join(words) + b" " * (text[-1] in WHITE)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end: after 16 bytes whose hash has enough zero bits, or at the longest length."""
    if len(text) <= 16:
        return [len(text)] if text else []
    h = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(0x9E37)
    for step in (1, 2, 4, 8):
        h = h[:-step] * np.uint32(0x85EBCA6B) + (h[step:] ^ (h[step:] >> np.uint32(15)))
    cuts = np.flatnonzero((h * np.uint32(0xC2B2AE35)) >> np.uint32(16) & np.uint32(CHUNK_BYTES - 1) == 0) + 16
    ends, last = [], 0
    for cut in [*cuts.tolist(), len(text)]:
        while cut - last > LONGEST_CHUNK:
            last += LONGEST_CHUNK
            ends.append(last)
        if cut > last:
            ends.append(cut)
            last = cut
    return ends


def _chunks(rows: DataFrame) -> DataFrame:
    """(id, chunk) of every chunk."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen = {}
            for text in map(normalised, texts(batch)):
                start = 0
                for end in chunk_ends(text):
                    chunk = text[start:end]
                    seen[chunk] = xxhash.xxh3_128_digest(chunk)
                    start = end
            columns = [pa.array(list(seen.values()), pa.binary()), pa.array(list(seen), pa.binary())]
            yield pa.record_batch(columns, ["id", "chunk"])

    return rows.select("text").mapInArrow(cut, "id binary, chunk binary")


def ambiguous_chunks(rows: DataFrame) -> set[bytes]:
    """The 128-bit identifiers that stand for more than one chunk; none are expected in any corpus."""
    shared = _chunks(rows).distinct().groupBy("id").count().where("count > 1")
    with released_shuffles(rows.sparkSession):
        return {bytes(r.id) for r in shared.collect()}


def recipes(rows: DataFrame, ambiguous: set[bytes] = frozenset()) -> DataFrame:
    """(row, doc_id, recipe, text_sha256): the recipe joins the identifiers of the text's chunks in order.

    An ambiguous identifier is followed by the chunk's bytes, so recipes are equal only where the texts are.
    """

    def cook(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, digests = [], []
            for text in map(normalised, texts(batch)):
                start, recipe = 0, []
                for end in chunk_ends(text):
                    recipe.append(xxhash.xxh3_128_digest(text[start:end]))
                    if recipe[-1] in ambiguous:
                        recipe.append((end - start).to_bytes(8, "little") + text[start:end])
                    start = end
                found.append(b"".join(recipe))
                digests.append(hashlib.sha256(text).hexdigest())
            columns = [batch.column("row"), batch.column("doc_id"), pa.array(found, pa.binary()), pa.array(digests)]
            yield pa.record_batch(columns, ["row", "doc_id", "recipe", "text_sha256"])

    return rows.mapInArrow(cook, "row bigint, doc_id bigint, recipe binary, text_sha256 string")


def _first_of_group():
    # Rows without an id come last; repeated ids are told apart by their row number.
    return F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the SHA-256 of the normalised text.

    Of equal texts the row with the smallest doc_id stays; a row without an id stays only if no copy has one, and of
    rows that repeat an id one stays. Null texts are empty texts, and all empty texts are equal.
    """
    rows = text_rows(docs, id_column, text_column)
    cooked = saved(recipes(rows, ambiguous_chunks(rows)), "recipes")
    # Saved groups come into the join by a shuffle of their own, so that Spark can split the rows of a large group.
    groups = saved(cooked.groupBy("recipe").agg(_first_of_group(), F.count("*").alias("group_size")), "groups")
    return cooked.join(groups, "recipe").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact copies, with all their columns."""
    table, row = with_rows(docs)
    rows = text_rows(table, id_column, text_column, row)
    cooked = recipes(rows, ambiguous_chunks(rows))
    keep = cooked.groupBy("recipe").agg(_first_of_group()).select(F.col("first.row").alias(row))
    return table.join(keep, row, "left_semi").drop(row)
