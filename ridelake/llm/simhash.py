"""Near-duplicate detection by SimHash fingerprints of word shingles.

Fingerprints are compared through an inverted index over the values of their eight bytes. Two fingerprints that differ
in at most d bits share at least 8 - d bytes at equal positions, so each posting list holds the fingerprints that agree
in one choice of 8 - d positions: a pair meets in a list exactly when its tally of shared bytes reaches that minimum.
Each meeting pair is verified by its differing bits. A list can hold no more than 256 ** d distinct fingerprints, and
it passes on one link for each member of a cluster, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import saved, slices, text_rows, texts, with_rows
from ridelake.operators.components import connected_components

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set when more than half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[shingle_words - 1:].tolist() or [len(joined)])
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    """(row, doc_id, fingerprint as a signed 64-bit number) of (row, doc_id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in texts(batch)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), pa.array(found)], ["row", "doc_id", "fingerprint"])

    return rows.mapInArrow(sketch, "row bigint, doc_id bigint, fingerprint bigint")


def clusters(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of some fingerprints, the first one reachable over steps of at most max_bits differing bits."""
    label = np.arange(len(members))
    seen = np.zeros(len(members), bool)
    for first in range(len(members)):
        if seen[first]:
            continue
        seen[first], front = True, [first]
        while front:
            near = np.flatnonzero(~seen & (np.bitwise_count(members ^ members[front.pop()]) <= max_bits))
            seen[near], label[near] = True, first
            front += near.tolist()
    return members[label]


def similar_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) whose connected components are those of all pairs that differ in at most max_bits bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    free = list(combinations(range(8), max_bits))
    masks = [int(np.uint64(2**64 - 1 - sum(0xFF << 8 * i for i in positions)).view(np.int64)) for positions in free]
    keys = F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")).alias("shared"))
        for i, m in enumerate(masks)
    ])
    lists = distinct.select("fingerprint", F.explode(keys).alias("key")).select("key.choice", "key.shared", "fingerprint")
    lists = lists.repartition("choice", "shared").sortWithinPartitions("choice", "shared")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)])
            starts = list_starts(held)
            yield linked(held, starts)
            held = held[starts[-1]:]  # the last list may go on in the next batch
        yield linked(held, np.append(list_starts(held), len(held)))

    def list_starts(held: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.r_[len(held) > 0, (held[1:, :2] != held[:-1, :2]).any(axis=1)])

    def linked(held: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        values = np.ascontiguousarray(held[:, 2])
        a, b = [values[:0]], [values[:0]]
        for i in np.flatnonzero(np.diff(bounds) > 1):
            members = values[bounds[i]:bounds[i + 1]]
            first = clusters(members, max_bits)
            a.append(members[first != members])
            b.append(first[first != members])
        return pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return lists.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(rows: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(row, doc_id, fingerprint, component_id, first_row) of (row, doc_id, text).

    component_id is the smallest doc_id that can be reached over fingerprints differing in at most max_bits bits, null
    where no document of the component has an id; first_row is the row to keep of the component. Texts without words
    have fingerprint zero and are linked like any other.
    """
    sketched = saved(fingerprints(rows, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    distinct = saved(sketched.groupBy("fingerprint").agg(first), "fingerprints")
    nodes = connected_components(similar_fingerprints(distinct.select("fingerprint"), max_bits))
    joined = distinct.join(nodes, distinct.fingerprint == nodes.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    joined = saved(joined, "fingerprints")
    # Saved, so that both sides of the join are shuffled for it and Spark can split a large component.
    best = saved(joined.groupBy("component").agg(F.min("first").alias("first")), "fingerprints")
    reached = joined.select("fingerprint", "component").join(best, "component")
    reached = reached.select("fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row"))
    reached = saved(reached, "fingerprints")
    return sketched.join(reached, "fingerprint").select("row", "doc_id", "fingerprint", "component_id", "first_row")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, its fingerprint in 16 hexadecimal digits and its component_id."""
    found = near_duplicates(text_rows(docs), shingle_words, max_bits)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one row left of each component, with all their columns."""
    table, row = with_rows(docs)
    found = near_duplicates(text_rows(table, row=row), shingle_words, max_bits)
    keep = found.where(F.col("row") == F.col("first_row")).select(F.col("row").alias(row))
    return table.join(keep, row, "left_semi").drop(row)
