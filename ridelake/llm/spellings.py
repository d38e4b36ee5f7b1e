"""Spelling variants: frequent words that differ by one letter, each led back to its usual form.

Two words that are one edit apart have letter counts at a squared distance of one (a letter more or less) or two (a letter
replaced). Words are put into blocks by length, next to the words one letter longer, and by one half of their letters, which
an edit in the other half leaves alone. Matrix products of a block's letter counts give all its distances at once, and pairs
that are close enough are verified letter by letter. So every near pair is met in exactly one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import saved, text_rows

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# One deletion in so many words, chosen by a checksum, shows how well variants are led back.
SLIP_EVERY = 199
LETTERS = 26 + 64
# Words of a block that are compared in one product. Larger groups of words are dealt out over several blocks.
BLOCK_WORDS = 2048


def word_counts(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) of the frequent words, in lower case, after the planted slips.

    A word is a run of letters from A to Z and from À to ÿ. A slip deletes one letter of a run if the checksum of the
    document's id and the run is a multiple of SLIP_EVERY.
    """
    runs = F.explode(F.split(F.translate("text", UPPER, LOWER), "[^a-zÀ-ÿ]+"))
    rows = text_rows(docs).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), runs.alias("run")).where("run <> ''")
    h = F.crc32(F.concat_ws(":", "id", "run"))
    at = (F.col("h") % F.length("run")).cast("int")
    shorter = F.concat(F.col("run").substr(F.lit(1), at), F.col("run").substr(at + 2, F.length("run")))
    words = rows.withColumn("h", h).select(F.when(F.col("h") % SLIP_EVERY == 0, shorter).otherwise(F.col("run")).alias("word"))
    words = words.where(F.length("word") >= least_letters)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def blocks(words: DataFrame, least_letters: int) -> DataFrame:
    """(block, letters, front, within, part, word, n), sorted by block.

    letters is the length of a block's shorter words, and front says which half its words share. A group of more than
    BLOCK_WORDS words has parts; each pair of parts is a block, and within is true where both are the same.
    """

    def key(letters: Column, front: bool) -> Column:
        half = F.floor(letters / 2).cast("int")
        shared = F.substring("word", F.lit(1), half) if front else F.substring("word", half - letters, letters - half)
        return F.struct(letters.alias("letters"), F.lit(front).alias("front"), shared.alias("shared"))

    own = F.length("word")
    keys = F.filter(F.array(key(own, True), key(own, False), key(own - 1, True), key(own - 1, False)), lambda k: k.letters >= least_letters)
    rows = words.select("word", "n", F.explode(keys).alias("key"))
    large = rows.groupBy("key").count().where(F.col("count") > BLOCK_WORDS).select("key", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("parts"))
    rows = rows.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    rows = rows.select(block.alias("block"), "key.letters", "key.front", (F.col("part") == F.col("other")).alias("within"), "part", "word", "n")
    return rows.repartition("block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of one or more whole blocks, about BLOCK_WORDS / 4 words or a single block."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        block = held["block"].to_numpy()
        ends, start = np.flatnonzero(np.r_[False, block[1:] != block[:-1]]), 0
        while len(ends) and ends[-1] > start:
            end = int(ends[max(np.searchsorted(ends, start + BLOCK_WORDS // 4, side="right") - 1, np.searchsorted(ends, start, side="right"))])
            yield held.slice(start, end - start)
            start = end
        held = held.slice(start)
    if held is not None:
        yield held


def letter_codes(words: np.ndarray) -> np.ndarray:
    """The words' letters as numbers below LETTERS, one row per word; LETTERS where a word has ended."""
    points = words.view(np.uint32).reshape(len(words), -1).astype(np.int16)
    return np.where(points == 0, LETTERS, np.where(points < 128, points - ord("a"), points - 0xC0 + 26))


def near_pairs(codes: np.ndarray, sizes: np.ndarray, letters: np.ndarray, front: np.ndarray, comparable) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (a, b), a being no longer than b, of words that are one edit apart and meet in this block only."""
    counts = np.zeros((len(codes), LETTERS + 1), np.float32)
    every = np.arange(len(codes))
    for column in codes.T:
        counts[every, column] += 1
    counts = counts[:, :LETTERS]
    norms = (counts * counts).sum(axis=1)
    found = []
    for at in range(0, len(codes), BLOCK_WORDS):
        rows = slice(at, at + BLOCK_WORDS)
        distance = norms[rows, None] + norms[None] - 2 * (counts[rows] @ counts.T)
        a, b = np.nonzero((distance > 0) & (distance <= 2))
        found.append((a + at, b))
    a, b = (np.concatenate(x) for x in zip(*found))
    # The first word is the shorter one, and of equal length the one that comes first.
    ok = (sizes[a] == letters[a]) & ((sizes[b] == sizes[a] + 1) | (sizes[b] == sizes[a]) & (a < b)) & comparable(a, b)
    a, b = a[ok], b[ok]
    width, rank = codes.shape[1], np.arange(codes.shape[1])
    same = codes[a] == codes[b]
    ahead = np.where(same.all(axis=1), width, same.argmin(axis=1))
    # The same from the end: letters moved so that both words end together.
    tail = lambda i: codes[i[:, None], np.maximum(sizes[i][:, None] - 1 - rank, 0)]
    same = (tail(a) == tail(b)) & (rank < sizes[a][:, None])
    behind = np.where(same.all(axis=1), width, same.argmin(axis=1))
    short, half = sizes[a], sizes[a] // 2
    near = np.where(sizes[b] > short, ahead + behind >= short, ahead + behind == short - 1)
    here = np.where(front[a], ahead >= half, (behind >= short - half) & (ahead < half))
    return a[near & here], b[near & here]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_blocks(batches):
        if rows.num_rows < 2:
            continue
        words = np.array(rows["word"].to_pylist())
        block, part, within, n, letters, front = (rows[c].to_numpy() for c in ("block", "part", "within", "n", "letters", "front"))
        sizes = np.char.str_len(words)
        met = lambda a, b: (block[a] == block[b]) & (letters[a] == letters[b]) & (front[a] == front[b]) & (within[a] & within[b] & (part[a] == part[b]) | (part[a] != part[b]))
        a, b = near_pairs(letter_codes(words), sizes, letters, front, met)
        a, b = np.r_[a, b], np.r_[b, a]
        # Only the number of near words and the most frequent of them leave the block.
        order = np.lexsort((words[b], -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]][:len(a)])
        columns = [words[a[first]].tolist(), np.diff(np.r_[first, len(a)]), n[b[first]], words[b[first]].tolist()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "near", "form_n", "form"])


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of (word, form): root is the last form reached. Each pass doubles the steps taken."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word.

    n_near counts the frequent words one edit away. form is the most frequent of them (of equals, the first in code-point
    order) if it is at least ratio times as frequent as the word, or else null with form_n. root follows forms to the last
    one. Null texts have no words; each row of a repeated document counts.
    """
    words = saved(word_counts(docs, least_letters, least_count), "words")
    found = blocks(words, least_letters).mapInArrow(_compare, "word string, near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    words = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "words")
    led = words.join(roots(words.where("form is not null")), "word", "left")
    return led.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
