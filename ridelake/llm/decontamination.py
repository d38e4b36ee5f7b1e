"""Find and remove benchmark passages in training documents.

Each slice of documents gets an FM-index of its words. All benchmark windows are searched backwards in it at once, their
places are located from sampled suffix positions, and the hit words are merged into spans. Benchmark items go through in
blocks of bounded size, each scanned against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.fm_index import FmIndex
from ridelake.llm.tables import free_name, plain_names, saved, short_batches, slices, texts

# Words are runs of these bytes after lower-casing A-Z: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
TO_WORDS = bytes(c if WORD.match(bytes([c])) else 32 for c in bytes(range(256)).lower())
# Text bytes of the benchmark items that are searched at once, and so sent to every executor.
BLOCK_BYTES = 16 << 20

FOUND = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<bigint>"


def words(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


class Phrases:
    """The distinct windows of some benchmark items as word numbers, and the items that have each."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int):
        self.number: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[start:start + window]), set()).update(() if item is None else (item,))
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.array([len(x) for x in found], np.int64)
        self.shortest = min(map(len, found), default=window)
        self.rows = np.array([(-1,) * (window - len(x)) + x for x in found], np.int64).reshape(-1, window)


def _occurrences(numbers: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, place) of each benchmark window in a sequence of word numbers (0: a word no item has)."""
    # Stretches of benchmark words shorter than the shortest window can't hold one, so the index leaves them out.
    edge = np.flatnonzero(np.diff(np.r_[0, numbers != 0, 0]))
    starts, ends = edge[::2], edge[1::2]
    long = ends - starts >= phrases.shortest
    starts, ends = starts[long], ends[long]
    sizes = ends - starts + 1  # with the 0 after each
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
    if not len(at):
        return at, at
    index = FmIndex(np.r_[numbers, 0][at])
    phrase, place = index.locate(*index.search(phrases.rows))
    return phrase, at[place]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int | None, bytes]]]:
    """The items in blocks of about block_bytes; an empty benchmark is one empty block."""
    block, size, blocks = [], 0, 0
    for item, text in benchmark.toLocalIterator():
        block.append((item, (text or "").encode()))
        size += len(block[-1][1])
        if size >= block_bytes:
            yield block
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    found_column: str = "found",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents with a column that holds n_words, the hit spans (word numbers, end excluded) and the items found.

    A window is that many consecutive words of an item, or all words of a shorter item. Null and empty texts have no
    words. Items without an id are searched but not listed; an id is listed once, however often it occurs. A benchmark of
    more than block_bytes is searched in several blocks; the documents are saved after each but the last.
    """
    short_batches(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    none = F.struct(F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
                    F.array().cast("array<bigint>").alias("items"))
    docs = docs.withColumn(found_column, none)
    schema = docs.schema
    found_at = len(docs.columns) - 1

    def scan(phrases):
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = phrases.value
            for batch in slices(batches, text=text_column):
                split = [words(t or b"") for t in texts(batch, text_column)]
                sizes = np.array([len(s) for s in split], np.int64)
                ends = np.cumsum(sizes + 1)  # one place between documents, so no window crosses them
                get = known.number.get
                numbers = np.zeros(int(ends[-1]), np.int64)
                for s, end, size in zip(split, ends.tolist(), sizes.tolist()):
                    numbers[end - size - 1:end - 1] = [get(w, 0) for w in s]
                phrase, place = _occurrences(numbers, known)
                earlier = batch.column(found_at).to_pylist()
                result = [{"n_words": n, "spans": e["spans"], "items": e["items"]} for n, e in zip(sizes.tolist(), earlier)]
                doc = np.searchsorted(ends, place, side="right")
                order = np.argsort(doc, kind="stable")
                hit_docs, bounds = np.unique(doc[order], return_index=True)
                for d, own in zip(hit_docs.tolist(), np.split(order, bounds[1:])):
                    start = place[own] - (ends[d] - sizes[d] - 1)
                    hits = [(x["start"], x["end"]) for x in result[d]["spans"]]
                    hits += zip(start.tolist(), (start + known.lengths[phrase[own]]).tolist())
                    found_items = {i for p in set(phrase[own].tolist()) for i in known.items[p]}
                    result[d]["spans"] = [{"start": a, "end": b} for a, b in merged(hits)]
                    result[d]["items"] = sorted(found_items.union(result[d]["items"]))
                columns = [*batch.columns[:found_at], pa.array(result, batch.schema.field(found_at).type)]
                yield pa.record_batch(columns, schema=batch.schema)

        return look

    phrases = None
    for block in _blocks(items, block_bytes):
        if phrases is not None:
            # One block's phrases are in the executors' memory at a time.
            docs = saved(docs, "found")
            phrases.unpersist()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(block, window))
        docs = docs.mapInArrow(scan(phrases), schema)
    return docs


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (start, end) with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between those words."""
    places = [m.span() for m in WORD.finditer(text.lower())]
    kept, last = [], 0
    for start, end in spans:
        kept.append(text[last:places[start][0]])
        last = places[end - 1][1]
    return b"".join([*kept, text[last:]])


def remove_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text", length_column: str = "n_chars"
) -> DataFrame:
    """The documents with benchmark passages cut from their texts; their lengths in characters follow if they have them."""
    names, docs = docs.columns, plain_names(docs)
    name = free_name(docs, "found")
    found = find_benchmark_text(docs, benchmark, window, text_column, name)
    text_at = found.columns.index(text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(name).field("spans").to_pylist()
            column = [cut_words(t, [(x["start"], x["end"]) for x in s]) if s else t for t, s in zip(texts(batch, text_column), spans)]
            columns = [*batch.columns]
            columns[text_at] = pa.array(column, pa.binary()).cast(batch.schema.field(text_at).type)
            yield pa.record_batch(columns, schema=batch.schema)

    clean = found.mapInArrow(cut, found.schema)
    if length_column in clean.columns:
        changed = F.size(F.col(f"{name}.spans")) > 0
        length = F.char_length(text_column).cast(clean.schema[length_column].dataType)
        clean = clean.withColumn(length_column, F.when(changed, length).otherwise(F.col(length_column)))
    return clean.select(*docs.columns).toDF(*names)
