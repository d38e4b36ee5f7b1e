"""Pack tokenised documents into fixed-length training sequences by shortest-pack-first over the length histogram.

Documents are tokenised and cut into pieces no longer than a sequence. Packing looks only at how many pieces there are
of each length: lengths are placed longest first, each into the packs with the most space left, and packs filled alike
share one pattern and a count. The patterns then say, for the n-th piece of a length, which sequence it belongs to.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import saved, slices, text_rows, worker_memory

# Letters whose lower case is one letter, then marks that never join a run of letters.
LETTERS = "A-Za-zÀ-ÖØ-Þß-öø-ÿ"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([.,;:!?*#$%&|()]*)")
# Words kept at hand by each Python worker, and the characters of the longest that is kept: at most about 150 MB.
MOST_WORDS = 300_000
LONGEST_WORD = 48


class WordTokens(dict):
    """Token ids of words (as little-endian unsigned 32-bit numbers), worked out when a word is first asked for.

    Only for tokenizers that drop white space, lower-case text and split letters from other characters: then a text's
    ids are those of its words one after another. Words of plain letters go straight to the tokenizer's merges.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        letters = filter(re.compile(f"[{LETTERS}]").match, map(chr, range(256)))
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        found = self.ids_of(word)
        if len(word) <= LONGEST_WORD:
            self[word] = found
        return found

    def ids_of(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif plain[2] or not word.islower():
            return self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            ids = [t.id for t in self.merges.tokenize(word.translate(self.spelling))]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join([self[w] for w in text.replace("\n", " ").split(" ")])


def token_pieces(rows: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Pieces of tokenised documents: each document's ids, with end_id after them, cut after every length ids.

    part and nth name the piece within its length: it is the nth piece of this length that task part wrote.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        memory = worker_memory("tokens")
        if tokenizer not in memory:
            memory[tokenizer] = WordTokens(tokenizer)
        encode = memory[tokenizer].encode
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, 4 << 20):
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) + end
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start:start + 4 * length]
                    size = len(piece) // 4
                    out.append((doc, start // 4, size, piece, len(ids) // 4, part, seen[size]))
                    seen[size] += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), TYPES)], NAMES)

    return rows.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, start bigint, length int, ids binary, doc_tokens bigint, part int, nth bigint")


NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "part", "nth"]
TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(count, lengths) of packing patterns that hold the given number of pieces of each length."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by space left
    spaces: list[int] = []  # a heap of the spaces in open_packs, the largest first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        placed: list[tuple[int, int, tuple[int, ...]]] = []
        while left:
            while spaces and not open_packs.get(-spaces[0]):
                heapq.heappop(spaces)
            space = -spaces[0] if spaces else 0
            if space < length:
                # No pack has room: new packs take as many pieces of this length as fit.
                fit = capacity // length
                full, rest = divmod(left, fit)
                placed += [(n, capacity - k * length, (length,) * k) for n, k in ((full, fit), (1, rest)) if n and k]
                break
            count, pattern = open_packs[space].pop()
            used = min(count, left)
            if used < count:
                open_packs[space].append((count - used, pattern))
            left -= used
            placed.append((used, space - length, (*pattern, length)))
            if space - length >= length:  # still roomy: it may take more of this length
                _open(open_packs, spaces, *placed.pop())
        for pack in placed:
            _open(open_packs, spaces, *pack)
    return [pack for packs in open_packs.values() for pack in packs]


def _open(open_packs, spaces, count, space, pattern) -> None:
    if not open_packs[space]:
        heapq.heappush(spaces, -space)
    open_packs[space].append((count, pattern))


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first, last, first sequence, times, offset) for each run of equal lengths in a pattern.

    The pieces first to last of a length fill the pattern's sequences, times pieces each, beginning at offset.
    """
    out, used, sequence = [], defaultdict(int), 0
    for count, pattern in patterns:
        offset = 0
        for length, run in groupby(pattern):
            times = len(list(run))
            first = used[length]
            used[length] += count * times
            out.append((length, first, used[length] - 1, sequence, times, offset))
            offset += length * times
        sequence += count
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: where its ids stand in the document and in its training sequence.

    Columns: doc_id, start (ids of the document before the piece), length, ids (little-endian unsigned 32-bit), the
    document's doc_tokens, sequence_id and offset. Null and empty texts are packed as their end_id alone. tokenizer is
    the path of a tokenizers file on every executor, of the kind WordTokens describes.
    """
    spark = docs.sparkSession
    pieces = saved(token_pieces(text_rows(docs, id_column, text_column), tokenizer, end_id, length), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    histogram = {r.length: r.pieces for r in by_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    by_part = by_part.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = pieces.join(by_part, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    # A few rows for each of the at most `length` lengths, whatever the number of documents.
    where = spark.createDataFrame(
        places(pack_histogram(histogram, length)), "length int, first bigint, last bigint, sequence bigint, times int, place int")
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(where), (ranked.length == where.length) & F.col("rank").between(F.col("first"), F.col("last"))).select(
        "doc_id", "start", ranked.length.cast("bigint").alias("length"), "ids", "doc_tokens",
        (F.col("sequence") + F.floor(nth / F.col("times"))).cast("bigint").alias("sequence_id"),
        (F.col("place") + nth % F.col("times") * ranked.length).cast("bigint").alias("offset"),
    )
