"""Remove passages that repeat byte for byte in an earlier document, by suffix order.

Documents are put into shards in the order of their ids. A document that is an exact copy of an earlier one is a repeat as
a whole and takes no further part: what it could show is in the earlier copy. Elsewhere, a window of the length that counts as a repeat is compared only
if its signature, the least hash of the short strings in it, also occurs in another document: equal windows have equal
signatures, so nothing is lost, and what remains is a small part of the text. In each shard the suffixes that begin such
windows are sorted one bucket at a time (see suffixes); neighbours with equal windows form a class. Shards then compare
their classes by digest: a window is a repeat if an earlier document of its shard, or an earlier shard, has its class.

A 96-bit digest stands for a window between shards, so among n candidate windows about n * n / 2 ** 97 false matches are
to be expected: fewer than one below 10 ** 14 windows.

A document longer than a shard is a shard of its own, cut into pieces that overlap by one byte less than a window, so that
each window lies in exactly one piece. Pieces are worked through one by one, and never count as earlier than one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.suffixes import cover_ranks, padded, same_start, sort_bucket
from ridelake.llm.tables import saved, slices, tasks, text_rows, texts

# Text bytes of a shard, and of a piece of a longer document.
SHARD_BYTES = 4 << 20
# Length of the short strings that give a window its signature.
SHORT = 20
# Buckets of suffixes that are sorted, and exchanged between the shards, one after another.
BUCKETS = 3
# Positions whose hashes are worked out together.
STRETCH = 1 << 14
# Text bytes for each slot in which shards are compared; what one task holds at once grows with it.
SLOT_BYTES = 64 << 20


SHARDS = "shard bigint, piece bigint, nth int, doc_id bigint, text binary"


def sharded(rows: DataFrame, length: int) -> DataFrame:
    """(shard, piece, nth, doc_id, text): documents in the order of their ids, those without one last.

    piece is where a piece of a longer document starts in it, 0 for whole documents.
    """
    order = [F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")]
    shard_bytes = SHARD_BYTES

    def rows_of(shard: int, piece: int, ids: pa.Array, parts: list[bytes]) -> pa.RecordBatch:
        n = len(parts)
        columns = [pa.array([shard] * n, pa.int64()), pa.array([piece] * n, pa.int64()), pa.array(range(n), pa.int32()), ids, pa.array(parts, pa.binary())]
        return pa.record_batch(columns, ["shard", "piece", "nth", "doc_id", "text"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        for shard, batch in zip(count(first), slices(batches, shard_bytes)):
            parts, ids = texts(batch), batch.column("doc_id")
            if len(parts) > 1 or len(parts[0]) <= shard_bytes:
                yield rows_of(shard, 0, ids, parts)
                continue
            for at in range(0, len(parts[0]) - length + 1, shard_bytes):
                yield rows_of(shard, at, ids, [parts[0][at:at + shard_bytes + length - 1]])

    ordered = rows.repartitionByRange(tasks(rows.sparkSession), *order).sortWithinPartitions(*order)
    return ordered.mapInArrow(number, SHARDS)


def _name(shard: pa.Table) -> tuple[int, int]:
    return shard["shard"][0].as_py(), shard["piece"][0].as_py()


def _joined(shard: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A shard's rows in order, its bytes one after another, and where each document ends."""
    shard = shard.sort_by("nth")
    parts = shard["text"].to_pylist()
    return shard, np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts], dtype=np.int64)


def digests(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of 64 and of 32 bits of the length (at least eight) bytes from each start on. text: with eight spare bytes."""
    eight = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
    first, second = np.full(len(starts), 0x9E3779B97F4A7C15, np.uint64), np.full(len(starts), 0xD6E8FEB86659FD93, np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        word = eight[starts + at]
        first = (first ^ word) * np.uint64(0xBF58476D1CE4E5B9)
        first ^= first >> np.uint64(32)
        second = (second + word) * np.uint64(0x94D049BB133111EB)
        second ^= second >> np.uint64(29)
    return first * np.uint64(0x9FB21C651E98DF25), (second * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)).astype(np.uint32)


def rolling_hash(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the length bytes from each position on."""
    n = max(0, len(text) - length + 1)
    size, power, out, done = 1, text.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15), None, 0
    while True:
        if length & size:
            part = power[done:done + n]
            if out is None:
                out = part.copy()
            else:
                out *= np.uint64(0xD6E8FEB86659FD93)
                out ^= out >> np.uint64(32)
                out += part
            done += size
        if 2 * size > length:
            return out * np.uint64(0x9FB21C651E98DF25)
        left = power[:-size] * np.uint64(0xBF58476D1CE4E5B9)
        left ^= left >> np.uint64(29)
        power = left + power[size:]
        size *= 2


def signatures(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, signature) of each window within a document."""
    whole = np.ones(max(0, len(text) - length + 1), bool)
    for end in ends[:-1].tolist():
        whole[max(0, end - length + 1):end] = False
    starts = np.flatnonzero(whole)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    least = [_least_hash(text[at:at + STRETCH + length - 1], length) for at in range(0, len(whole), STRETCH)]
    # The least hashes are small numbers; the factor spreads them over the whole range again.
    return starts, np.concatenate(least)[whole] * np.uint64(0xC2B2AE3D27D4EB4F)


def _least_hash(text: np.ndarray, length: int) -> np.ndarray:
    """The least hash of the short strings in each window."""
    least, width, span = rolling_hash(text, SHORT), 1, length - SHORT + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(least) - span + width], least[span - width:])


def _slots(shard: tuple[int, int], keys: np.ndarray, more: np.ndarray, starts: np.ndarray, slots: int) -> Iterator[tuple]:
    """Rows (shard, piece, slot, keys, more, starts) that share keys out by their leading bits. more and starts may be empty."""
    order = np.argsort(keys)
    keys = keys[order]
    more, starts = (x[order] if len(x) else x for x in (more, starts.astype(np.int32)))
    bounds = np.r_[0, np.searchsorted(keys, np.array([(i << 64) // slots for i in range(1, slots)], np.uint64)), len(keys)]
    for slot in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[slot], bounds[slot + 1])
        yield *shard, slot, keys[own].tobytes(), more[own].tobytes(), starts[own].tobytes()


SENT = "shard bigint, piece bigint, slot int, keys binary, more binary, starts binary"
SENT_ROWS = pa.schema([("shard", pa.int64()), ("piece", pa.int64()), ("slot", pa.int32()), ("keys", pa.binary()), ("more", pa.binary()), ("starts", pa.binary())])
NONE = np.empty(0, np.uint32)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _grouped(keys: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where in it each key begins. more: further bits of the keys, or none."""
    order = np.argsort(keys)
    new = np.r_[True, keys[order[1:]] != keys[order[:-1]]][:len(keys)]
    if len(more):
        other = np.r_[True, more[order[1:]] != more[order[:-1]]][:len(keys)]
        if (other & ~new).any():
            order = np.lexsort((more, keys))
            new = np.r_[True, (keys[order[1:]] != keys[order[:-1]]) | (more[order[1:]] != more[order[:-1]])]
    return order, np.flatnonzero(new)


def _met(sent: DataFrame) -> DataFrame:
    """Compare the keys that shards sent out, slot by slot.

    Keys that come with starts are looked for in earlier shards, and the starts of those found go back. Keys without are
    looked for in any other shard, and go back themselves. Starts without keys pass through.
    """

    def compare(slot: pa.Table) -> pa.Table:
        shards = slot["shard"].to_numpy()
        parts = [np.frombuffer(k, np.uint64) for k in slot["keys"].to_pylist()]
        values = np.concatenate(parts)
        order, first = _grouped(values, np.frombuffer(b"".join(slot["more"].to_pylist()), np.uint32))
        sizes = np.diff(np.r_[first, len(order)])
        owner = np.repeat(shards, [len(p) for p in parts])[order]
        least, most = (f.reduceat(owner, first) if len(first) else owner for f in (np.minimum, np.maximum))
        later, several = np.empty(len(values), bool), np.empty(len(values), bool)
        later[order], several[order] = owner > np.repeat(least, sizes), np.repeat(most > least, sizes)
        out, at = [], 0
        for shard, piece, keys, starts in zip(shards.tolist(), slot["piece"].to_pylist(), parts, slot["starts"].to_pylist()):
            own = (later if starts else several)[at:at + len(keys)]
            at += len(keys)
            if not len(keys):
                out.append((shard, piece, 0, b"", b"", starts))
            elif own.any():
                found = (b"", b"", np.frombuffer(starts, np.int32)[own].tobytes()) if starts else (keys[own].tobytes(), b"", b"")
                out.append((shard, piece, 0, *found))
        return _table(out, SENT_ROWS)

    return sent.groupBy("slot").applyInArrow(compare, SENT)


def _signature_keys(docs: DataFrame, length: int, slots: int) -> DataFrame:
    """Each shard's distinct window signatures, and in slots of their own the digests of its whole documents.

    Shards were written row after row, so they are read as they come, without a shuffle. If a shard is split between two
    tasks, both parts are sent in its name.
    """

    def send(rows: list[tuple[int, bytes]], shard: tuple[int, int]) -> pa.RecordBatch:
        nth, parts = zip(*rows)
        _, found = signatures(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts], dtype=np.int64), length)
        found = np.unique(found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found)
        whole = [xxhash.xxh3_128_intdigest(t) for t in parts]
        keys, more = np.array([w >> 64 for w in whole], np.uint64), np.array([w & 0xFFFFFFFF for w in whole], np.uint32)
        documents = _slots(shard, keys, more, np.array(nth), slots)
        sent = [*_slots(shard, found, NONE, NONE, slots), *((n, p, slots + i, *rest) for n, p, i, *rest in documents)]
        return _table(sent, SENT_ROWS).combine_chunks().to_batches()[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, now = [], None
        for batch in batches:
            for shard, piece, nth, text in zip(*(batch.column(c).to_pylist() for c in ("shard", "piece", "nth", "text"))):
                if rows and now != (shard, piece):
                    yield send(rows, now)
                    rows = []
                now = shard, piece
                rows.append((nth, text))
        if rows:
            yield send(rows, now)

    return docs.mapInArrow(read, SENT)


REGION = pa.schema([("shard", pa.int64()), ("piece", pa.int64()), ("doc", pa.int32()), ("start", pa.int32()), ("text", pa.binary()), ("starts", pa.binary())])


def _regions(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """(shard, piece, doc, start, text, starts): the stretches of text whose windows may repeat in another document.

    A row without text has the starts of windows that are repeats already: those that cover copies of whole documents.
    """

    def cut(shard: pa.Table, shared: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return _table([], REGION)
        shard, text, ends = _joined(shard)
        starts, found = signatures(text, ends, length)
        doc = np.searchsorted(ends, starts, side="right")
        change = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])]) if len(found) else starts
        values, docs_of = found[change], doc[change]
        elsewhere = np.unique(np.concatenate([values[:0], *(np.frombuffer(k, np.uint64) for k in shared["keys"].to_pylist())]))
        elsewhere = np.isin(values, elsewhere)
        # Copies of earlier documents, here or (if all their signatures occur there too) in earlier shards.
        seen, copy = {}, np.zeros(len(ends), bool)
        for i in np.concatenate([np.empty(0, np.int32), *(np.frombuffer(s, np.int32) for s in shared["starts"].to_pylist())]):
            copy[i] = True
        copy[docs_of[~elsewhere]] = False
        for i, t in enumerate(shard["text"].to_pylist()):
            copy[i] |= seen.setdefault(t, i) != i
        name, rows, begins = _name(shard), [], np.r_[0, ends[:-1]]
        for i in np.flatnonzero(copy & (ends - begins >= length)):
            cover = np.r_[np.arange(begins[i], ends[i] - length, length), ends[i] - length].astype(np.int32)
            rows.append((*name, int(i), int(begins[i]), None, cover.tobytes()))
        # Signatures that two of the other documents of this shard have.
        order = np.lexsort((docs_of, values))
        order = order[~copy[docs_of[order]]]
        again = (values[order[1:]] == values[order[:-1]]) & (docs_of[order[1:]] != docs_of[order[:-1]])
        within = np.isin(values, np.unique(values[order[1:]][again]))
        sizes = np.diff(np.r_[change, len(found)])
        maybe = starts[np.repeat((elsewhere | within) & ~copy[docs_of], sizes)]
        for start, end in spans(maybe, length, ends):
            rows.append((*name, int(np.searchsorted(ends, start, side="right")), start, text[start:end].tobytes(), b""))
        return _table(rows, REGION)

    return docs.groupBy("shard", "piece").cogroup(shared.groupBy("shard", "piece")).applyInArrow(
        cut, "shard bigint, piece bigint, doc int, start int, text binary, starts binary")


def spans(starts: np.ndarray, length: int, ends: np.ndarray) -> list[tuple[int, int]]:
    """What windows of a length cover, as maximal runs (start, end) within documents."""
    starts = np.sort(starts)
    doc = np.searchsorted(ends, starts, side="right")
    new = np.r_[True, (np.diff(starts) > length) | (doc[1:] != doc[:-1])][:len(starts)]
    return list(zip(starts[new].tolist(), (starts[np.r_[new[1:], True][:len(starts)]] + length).tolist()))


def thinned(starts: np.ndarray, length: int) -> np.ndarray:
    """Fewer windows that cover the same bytes: from each run of neighbouring starts, its ends and every length-th."""
    starts = np.sort(starts)
    inner = np.r_[False, np.diff(starts) == 1]
    inner &= np.r_[inner[1:], False]
    return starts[~inner | (starts % length == 0)]


def _classes(regions: DataFrame, length: int, slots: int, bucket: int) -> DataFrame:
    """Sort one bucket of each shard's candidate suffixes, and send out their classes.

    Windows that an earlier document of the shard has are repeats already: their starts come without keys.
    """

    def classify(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("start")
        parts = shard["text"].to_pylist()
        sizes = np.array([len(p) for p in parts], np.int64)
        ends = np.cumsum(sizes)
        raw = np.frombuffer(b"".join(parts), np.uint8)
        text = padded(raw)
        # The first four bytes of a suffix say which bucket it belongs to.
        starts = np.flatnonzero(sum(text[i:len(raw) + i] for i in range(4)) % BUCKETS == bucket)
        part_of = np.repeat(np.arange(len(ends)), sizes)
        starts = starts[starts + length <= ends[part_of[starts]]]
        order = sort_bucket(text, cover_ranks(text, length), starts)
        name, rows = _name(shard), []
        if len(order):
            part = part_of[order]
            doc = shard["doc"].to_numpy()[part]
            first = np.flatnonzero(~same_start(text, order, length))
            least = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.r_[first, len(order)]))
            place = (order + (shard["start"].to_numpy() - (ends - sizes))[part]).astype(np.int32)
            later = doc > least
            rows = [(*name, hash(name) % slots, b"", b"", thinned(place[later], length).tobytes())]
            # Read in text order, which is faster than in suffix order.
            nth = np.empty(len(raw), np.int32)
            nth[starts] = np.arange(len(starts), dtype=np.int32)
            keys, more = (d[nth[order[~later]]] for d in digests(text.astype(np.uint8), starts, length))
            rows += _slots(name, keys, more, place[~later], slots)
        return _table(rows, SENT_ROWS)

    return regions.groupBy("shard", "piece").applyInArrow(classify, SENT)


def slot_count(shards: DataFrame) -> int:
    """As many slots as tasks, and more where a slot would get too large."""
    size = shards.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    return max(tasks(shards.sparkSession), -(-size // SLOT_BYTES))


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, kept, removed) per document: its UTF-8 bytes without repeats, and the removed runs (start, end).

    A byte is removed if it lies in a string of length bytes that also starts in an earlier document; all documents are
    compared as they were given. Earlier means a smaller id. Documents without an id come after all others, and of those
    that share an id each counts as earlier than the next. Null texts are empty.
    """
    if length < SHORT:
        raise ValueError(f"length must be at least {SHORT} bytes")
    shards = saved(sharded(text_rows(docs, id_column, text_column), length), "shards")
    slots = slot_count(shards)
    regions = saved(_regions(shards, _met(_signature_keys(shards, length, slots)), length), "regions")
    repeats = regions.where("text is null").select("shard", "piece", "starts")
    regions = regions.where("text is not null")
    for bucket in range(BUCKETS):
        repeats = repeats.unionAll(saved(_met(_classes(regions, length, slots, bucket)).select("shard", "piece", "starts"), "repeats"))

    def cut(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        shard = shard.sort_by([("piece", "ascending"), ("nth", "ascending")])
        parts, ids = shard["text"].to_pylist(), shard["doc_id"]
        if shard.num_rows and shard["piece"][-1].as_py():
            parts, ids = [b"".join([parts[0], *(p[length - 1:] for p in parts[1:])])], ids[:1]
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        found = zip(repeats["piece"].to_pylist(), repeats["starts"].to_pylist())
        starts = np.concatenate([np.empty(0, np.int64), *(np.frombuffer(s, np.int32) + np.int64(p) for p, s in found)])
        removed = [[] for _ in parts]
        for start, end in spans(starts, length, ends):
            doc = int(np.searchsorted(ends, start, side="right"))
            begin = int(ends[doc - 1]) if doc else 0
            removed[doc].append({"start": start - begin, "end": end - begin})
        kept = []
        for raw, runs in zip(parts, removed):
            edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
        runs = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.table([ids, pa.array(kept, pa.binary()), runs], ["doc_id", "kept", "removed"])

    return shards.groupBy("shard").cogroup(repeats.groupBy("shard")).applyInArrow(
        cut, "doc_id bigint, kept binary, removed array<struct<start:bigint,end:bigint>>")
