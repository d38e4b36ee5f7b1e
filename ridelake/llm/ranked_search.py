"""Ranked lexical search: the documents that match each item best, by term weights and impacts.

The index holds, for each shard of documents, which term occurs how often in which of them. To search it, the rows of the
wanted terms and the shard's documents form a grid, stored as a K2-treap: a quadtree without its empty cells, in which each
cell knows the largest impact below it. An item follows the paths of its terms' rows together. The sum of their maxima bounds
the score of a whole range of documents, so the most promising ranges are opened first, and a range that cannot reach the
worst of the best documents found so far is never opened.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import saved, slices, text_rows, texts

# Text bytes of a shard's documents; a longer document is a shard of its own.
SHARD_BYTES = 16 << 20
# Text bytes of the items that are looked up together, and so sent to every executor.
ITEM_BYTES = 4 << 20
# Ranges of documents opened at once.
STEP = 128
# All of ASCII but letters and digits parts the terms; A to Z are lower-cased.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

INDEX = ("n_docs bigint, n_terms bigint, doc_ids binary, lengths binary, terms array<binary>, starts binary, "
         "places binary, counts binary")


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One saved row per shard, which any number of searches can use.

    The documents of a shard are numbered in the order of their ids, those without one last. For each term, places and counts
    say in which documents it occurs and how often, from its start to the start of the next term.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, SHARD_BYTES):
            if held and size + batch.nbytes > SHARD_BYTES:
                yield shard(held)
                held, size = [], 0
            held.append(batch)
            size += batch.nbytes
        if held:
            yield shard(held)

    def shard(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = pa.concat_arrays([b.column("doc_id") for b in held])
        number = np.empty(len(ids), np.int32)
        number[pa.compute.array_sort_indices(ids).to_numpy()] = np.arange(len(ids))
        vocabulary, lengths = {}, np.zeros(len(ids), np.int64)
        rows, places, counts = [], [], []
        for place, text in zip(number.tolist(), (t for b in held for t in texts(b))):
            found = Counter(terms_of(text))
            lengths[place] = found.total()
            rows.append(np.fromiter((vocabulary.setdefault(t, len(vocabulary)) for t in found), np.int32, len(found)))
            counts.append(np.fromiter(found.values(), np.int32, len(found)))
            places.append(np.full(len(found), place, np.int32))
        rows, places, counts = map(np.concatenate, (rows, places, counts))
        order = np.lexsort((places, rows))
        starts = np.searchsorted(rows[order], np.arange(len(vocabulary) + 1)).astype(np.int32)
        binary = lambda a: pa.array([a.tobytes()], pa.binary())
        names = pa.array([list(vocabulary)], pa.list_(pa.binary()))
        ids = ids.take(pa.array(np.argsort(number)))
        # A null id is kept as the largest number.
        ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        columns = [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]), binary(ids), binary(lengths), names,
                   binary(starts), binary(places[order]), binary(counts[order])]
        return pa.record_batch(columns, ["n_docs", "n_terms", "doc_ids", "lengths", "terms", "starts", "places", "counts"])

    return saved(text_rows(docs, id_column, text_column).select("doc_id", "text").mapInArrow(index, INDEX), "index")


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2 ** 32, each followed by a zero bit."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class ImpactGrid:
    """A K2-treap over (row, place) cells. Nodes are numbered level by level; node 0 is an empty cell."""

    def __init__(self, rows: np.ndarray, places: np.ndarray, impacts: np.ndarray, height: int):
        self.height = height
        key = _spread(rows) << np.uint64(1) | _spread(places)
        order = np.argsort(key)
        key, most = key[order], impacts[order]
        self.most, self.children, first = [np.zeros(1, np.int64), most], [np.zeros((len(most) + 1, 4), np.int32)], 1
        for _ in range(height):
            new = np.r_[True, key[1:] >> np.uint64(2) != key[:-1] >> np.uint64(2)][:len(key)]
            below = np.zeros((int(new.sum()), 4), np.int32)
            below[np.cumsum(new) - 1, (key & np.uint64(3)).astype(np.int64)] = np.arange(first, first + len(key))
            first += len(key)
            key, most = key[new] >> np.uint64(2), np.maximum.reduceat(most, np.flatnonzero(new)) if len(most) else most
            self.most.append(most)
            self.children.append(below)
        self.most, self.children = np.concatenate(self.most), np.concatenate(self.children)

    def best(self, rows: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, scores) of the top places by the weighted sum of these rows' impacts; of equals, the smaller place."""
        if not len(rows):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        nodes = np.full((1, len(rows)), len(self.most) - 1, np.int32)
        level, place, bound = np.array([self.height]), np.zeros(1, np.int64), self.most[nodes] @ weights
        places = scores = np.empty(0, np.int64)
        least = 1
        while len(bound):
            pick = np.argpartition(-bound, STEP)[:STEP] if len(bound) > STEP else np.arange(len(bound))
            down = level[pick, None] - 1
            # Each range is halved; a row takes the upper or lower cells by its own bit.
            cell = (rows[None] >> down & 1) * 2
            opened = np.concatenate([self.children[nodes[pick], cell], self.children[nodes[pick], cell + 1]])
            own = self.most[opened] @ weights
            down = np.tile(down[:, 0], 2)
            start = np.r_[place[pick] * 2, place[pick] * 2 + 1]
            leaf = (down == 0) & (own >= least)
            places, scores = np.r_[places, start[leaf]], np.r_[scores, own[leaf]]
            if len(scores) > top:
                keep = np.lexsort((places, -scores))[:top]
                places, scores = places[keep], scores[keep]
            if len(scores) == top:
                least = max(least, int(scores.min()))
            inner, rest = (down > 0) & (own >= least), bound >= least
            rest[pick] = False
            nodes, level = np.concatenate([nodes[rest], opened[inner]]), np.r_[level[rest], down[inner]]
            place, bound = np.r_[place[rest], start[inner]], np.r_[bound[rest], own[inner]]
        keep = np.lexsort((places, -scores))
        return places[keep], scores[keep]


def _item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Lists of (item_id, distinct terms), a bounded part of the items at a time. Rows that share an id are one item."""
    text = F.array_join(F.collect_set(F.col("text").cast("string")), "\n")
    block, size = [], 0
    for row in items.groupBy("item_id").agg(text.alias("text")).toLocalIterator():
        terms = sorted(set(terms_of(row.text.encode())))
        if block and size + len(row.text) > ITEM_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, terms))
        size += len(row.text)
    if block:
        yield block


def _document_counts(index: DataFrame, names: list[bytes]) -> np.ndarray:
    """In how many documents each term occurs."""
    wanted = index.sparkSession.sparkContext.broadcast(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in zip(batch.column("terms"), batch.column("starts").to_pylist()):
                at = pa.compute.index_in(pa.array(wanted.value, pa.binary()), value_set=terms.values)
                term = np.flatnonzero(at.is_valid())
                n = np.diff(np.frombuffer(starts, np.int32))[at.drop_null().to_numpy()]
                yield pa.record_batch([pa.array(term, pa.int32()), pa.array(n, pa.int64())], ["term", "n"])

    found = index.select("terms", "starts").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(names), np.int64)
    for row in found.collect():
        counts[row.term] = row.n
    wanted.unpersist()
    return counts


def search(index: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score) of the top documents with a score above zero, for each item of (item_id, text).

    A term weighs more the fewer documents have it; its impact grows with its count in the document and shrinks with the
    document's length. Equal scores are ranked by doc_id. An item without known terms has no rows; rows that share an
    item_id are searched as one item with all their terms.
    """
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, doc_id bigint, score bigint"
    context = index.sparkSession.sparkContext
    best = index.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(items):
        names = sorted({t for _, terms in block for t in terms})
        if not names or not n_terms:
            continue
        counts = _document_counts(index, names)
        weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * c + 1))) for c in counts.tolist()], np.int64)
        number = {t: i for i, t in enumerate(names)}
        wanted = context.broadcast((names, weights, [(i, np.array([number[t] for t in terms], np.int64)) for i, terms in block]))
        best = best.unionAll(saved(index.mapInArrow(_searcher(wanted, n_docs, n_terms, top, items.schema["item_id"]), schema), "matches"))
        wanted.unpersist()
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _searcher(wanted, n_docs: int, n_terms: int, top: int, item_field):
    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(item_field.dataType)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, items = wanted.value
        for batch in batches:
            for i in range(batch.num_rows):
                yield found(batch.slice(i, 1), names, weights, items)

    def found(shard: pa.RecordBatch, names: list, weights: np.ndarray, items: list) -> pa.RecordBatch:
        numbers = lambda c, t: np.frombuffer(shard.column(c)[0].as_py(), t)
        ids, lengths, starts, places, counts = (numbers(c, t) for c, t in (
            ("doc_ids", np.int64), ("lengths", np.int64), ("starts", np.int32), ("places", np.int32), ("counts", np.int32)))
        at = pa.compute.index_in(pa.array(names, pa.binary()), value_set=shard.column("terms")[0].values)
        known = at.is_valid().to_numpy(zero_copy_only=False)
        # Rows of the grid: the known terms, the most frequent first, so that neighbours have like impacts.
        term, row = np.flatnonzero(known), at.drop_null().to_numpy()
        sizes = starts[row + 1] - starts[row]
        order = np.argsort(-sizes, kind="stable")
        term, row, sizes = term[order], row[order], sizes[order]
        own = np.full(len(names), -1)
        own[term] = np.arange(len(term))
        cells = np.repeat(starts[row] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        tf, place = counts[cells].astype(np.int64), places[cells]
        length = 50 + 50 * lengths * n_docs // n_terms
        impacts = 1_000_000_000 * tf // (1000 * tf + 20 * length[place])
        height = int(max(len(term) - 1, len(ids) - 1, 1)).bit_length()
        grid = ImpactGrid(np.repeat(np.arange(len(term)), sizes), place, impacts, height)
        out = []
        for item, terms in items:
            terms = terms[known[terms]]
            spot, score = grid.best(own[terms], weights[terms], top)
            out.append((item, ids[spot], score))
        matched = pa.array([i for i, x, _ in out for _ in range(len(x))], item_type)
        docs = np.concatenate([x for _, x, _ in out])
        docs = pa.array(docs, pa.int64(), mask=docs == np.iinfo(np.int64).max)
        return pa.record_batch([matched, docs, pa.array(np.concatenate([s for *_, s in out]), pa.int64())], ["item_id", "doc_id", "score"])

    return find
